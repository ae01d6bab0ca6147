"""Deduplicate repeated runs of lines using content-defined chunking. No Python runs on the executors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hailgrid.llm.arrays import drop_last, let
from hailgrid.llm.documents import (
    DOC_KEY,
    salted_join,
    join_sparse,
    with_doc_key,
    restore_input_columns,
)
from hailgrid.workspace import materialize, scratch_scope


def remove_repeated_chunks(docs: DataFrame, *, least_lines: int = 2) -> DataFrame:
    """Remove every passage of at least ``least_lines`` lines that exactly duplicates an earlier one in the corpus.

    A window of ``least_lines`` lines slides over each text, with chunk boundaries at the transitions between new and
    duplicate windows. Overlapping duplicate windows are removed as one chunk, so a duplicate passage is removed in
    full regardless of the surrounding text.

    Replaces ``text`` and adds ``n_lines`` (before removal), ``n_removed_lines`` and ``n_removed_chunks``. The first
    occurrence of a passage is kept, including within a single document, except for parts that are themselves
    duplicates. Whitespace-only chunks are also kept, as are texts that are null, empty or shorter than
    ``least_lines``. A text becomes empty if all its chunks are removed.

    Windows are counted by rolling hash, and only those with a repeated hash are shuffled for exact byte comparison.
    """
    if least_lines < 2:
        raise ValueError("A chunk must span at least 2 lines")
    rows = with_doc_key(docs)
    with scratch_scope() as keep:
        candidates = materialize(_candidate_windows(rows, least_lines))
        duplicate_windows = _duplicate_windows(
            join_sparse(rows, candidates, "inner"), least_lines
        )
        duplicate_chunks = keep(_repeated_chunks(duplicate_windows, least_lines))

    def drop_duplicate_chunks(lines: Column) -> Column:
        removed_indices = flatten(
            zip_with(
                "starts",
                "lengths",
                lambda start, length: sequence(start, start + length - 1),
            )
        )
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    return restore_input_columns(
        docs,
        join_sparse(rows, duplicate_chunks, "left"),
        text=when(col("starts").isNull(), col("text")).otherwise(
            let(_lines(), drop_duplicate_chunks)
        ),
        n_lines=coalesce(array_size(_lines()), lit(0)).cast("long"),
        n_removed_lines=coalesce(
            aggregate("lengths", lit(0), lambda a, b: a + b), lit(0)
        ).cast("long"),
        n_removed_chunks=coalesce(array_size("starts"), lit(0)).cast("long"),
    )


def _lines() -> Column:
    return split("text", "\n")


def _rolling_hashes(window_size: int) -> Column:
    """Hash each window of ``window_size`` lines. Windows are indexed by their first line."""

    def hash_windows(line_hashes: Column) -> Column:
        def hash_window(first_hash: Column, line: Column) -> Column:
            return reduce(
                Column.bitwiseXOR,
                (
                    _rotate_left(line_hashes[line + offset], offset)
                    for offset in range(1, window_size)
                ),
                first_hash,
            )

        return transform(drop_last(line_hashes, window_size - 1), hash_window)

    return let(transform(_lines(), _fingerprint), hash_windows)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _fingerprint(line: Column) -> Column:
    return xxhash64(line)


def _candidate_windows(rows: DataFrame, window_size: int) -> DataFrame:
    """Return the indices (``numbers``) of each document's windows whose hash occurs more than once in the corpus."""
    window_hashes = materialize(
        rows.select(
            *DOC_KEY,
            posexplode(_rolling_hashes(window_size)).alias("number", "fingerprint"),
        )
    )
    duplicate_hashes = materialize(
        window_hashes.groupBy("fingerprint").count().filter("count > 1")
    )
    candidates = salted_join(
        window_hashes, duplicate_hashes, "fingerprint", spread=[*DOC_KEY, "number"]
    )
    return candidates.groupBy(*DOC_KEY).agg(collect_set("number").alias("numbers"))


def _duplicate_windows(candidates: DataFrame, window_size: int) -> DataFrame:
    """Return ``DOC_KEY``, ``number`` and ``has_text`` for candidate windows that exactly duplicate an earlier one."""

    def extract_windows(lines: Column) -> Column:
        def build_window(index: Column) -> Column:
            content = array_join(F.slice(lines, index + 1, window_size), "\n")
            return struct(index.alias("number"), content.alias("content"))

        return transform("numbers", build_window)

    window_key = [*DOC_KEY, "number"]
    occurrences = materialize(
        candidates.select(*DOC_KEY, inline(let(_lines(), extract_windows)))
    )
    first_occurrences = (
        occurrences.groupBy("content")
        .agg(F.min(struct(*window_key)).alias("first"))
        .select("first.*")
    )
    windows = occurrences.select(
        *window_key, col("content").rlike(r"\S").alias("has_text")
    )
    return windows.join(first_occurrences, window_key, "left_anti")


def _repeated_chunks(duplicate_windows: DataFrame, window_size: int) -> DataFrame:
    """Merge overlapping windows into chunks and return their ``starts`` and ``lengths`` in lines for each document.

    Whitespace-only chunks are excluded.
    """
    windows = col("windows")

    def is_boundary(index: Column) -> Column:
        gap = get(windows, index)["number"] - get(windows, index - 1)["number"]
        return gap.isNull() | (gap >= window_size)

    def split_at_boundaries(boundaries: Column) -> Column:
        return transform(
            drop_last(boundaries, 1),
            lambda start, index: F.slice(
                windows, start + 1, boundaries[index + 1] - start
            ),
        )

    runs = let(
        F.filter(sequence(lit(0), size(windows)), is_boundary), split_at_boundaries
    )
    return (
        duplicate_windows.groupBy(*DOC_KEY)
        .agg(sort_array(collect_set(struct("number", "has_text"))).alias("windows"))
        .select(
            *DOC_KEY,
            F.filter(runs, lambda run: array_contains(run["has_text"], True)).alias(
                "runs"
            ),
        )
        .select(
            *DOC_KEY,
            transform("runs", lambda run: run[0]["number"]).alias("starts"),
            transform(
                "runs",
                lambda run: array_max(run["number"]) + window_size - run[0]["number"],
            ).alias("lengths"),
        )
    )
