"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

A suffix array of the whole corpus would not fit on one machine, so the sliding windows are first partitioned into
small blocks, with identical windows in the same block:

1. A window's anchor (its minimizer) is the minimum hash of its short substrings. Identical windows have the same
   anchor, so a window whose anchor occurs only once is unique.
2. Each repeated anchor is assigned a partition key, ``home``, identifying one of the text segments that contain it.
   Adjacent anchors usually get the same key, so their windows are shuffled together as a single passage.
3. The distinct passages with the same ``home`` form a block. Identical windows are adjacent in its suffix array, and
   all but the first occurrence are duplicates.

A skewed block, such as that of a passage quoted by a third of all documents, is salted into parts. The first
occurrences within each part go through the three steps again, with the whole window as the anchor.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from hailgrid.llm.batches import (
    chunk_bounds,
    split_batches,
    key_changes,
    mixed,
    concat_ranges,
    run_lengths,
    rebatch_by_group,
)
from hailgrid.llm.documents import (
    DOC_KEY,
    salted_join,
    with_doc_key,
    text_bytes,
    restore_input_columns,
)
from hailgrid.llm.suffix_array import END, build_suffix_arrays
from hailgrid.operators.lookup import Lookup
from hailgrid.workspace import materialize, release, scratch_scope

# A text span holds the bytes `data` at offset `start` of a document, and represents every window it contains.
_POSITION_KEY = [*DOC_KEY, "start"]
_BLOCK_KEY = ["home", "part"]

_WINDOWS_PER_CHUNK = 1 << 16
_SEGMENTS_PER_BLOCK = 32
_SYMBOLS_PER_SORT = 1 << 21
_COMPARISON_BATCH_SIZE = 1 << 14


def remove_repeated_substrings(
    docs: DataFrame, window: int = 100, block_bytes: int = 1 << 16
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also starts earlier in the corpus.

    Earlier means in a preceding document or at a lower offset in the same one. Substrings never span documents, may
    overlap, and are matched against the original input. Adds ``n_bytes``, ``removed`` (the maximal removed byte ranges,
    as ``start`` and ``end``) and ``kept_bytes``. The kept bytes may contain partial characters, which are dropped from
    the updated ``text``. Null, empty and shorter-than-window texts are unchanged, and null counts as zero bytes.
    """
    if window < 1 or block_bytes < _SEGMENTS_PER_BLOCK * window:
        raise ValueError(
            f"A window must have a byte, and a block room for {_SEGMENTS_PER_BLOCK} windows"
        )
    keyed_docs = with_doc_key(docs)
    segment_bytes = block_bytes // _SEGMENTS_PER_BLOCK
    with scratch_scope() as keep:
        spans, anchor, duplicates = (
            _overlapping_chunks(keyed_docs, window),
            max(1, window // 3),
            [],
        )
        for iteration in itertools.count():
            passages = _candidate_passages(spans, window, anchor, segment_bytes)
            ranges = _find_duplicate_ranges(passages, window, block_bytes, iteration)
            release(passages)
            duplicates.append(ranges.filter("data IS NULL"))
            spans, anchor = ranges.filter("data IS NOT NULL").drop("end"), window
            if spans.isEmpty():
                break
        removed = keep(_merge_ranges(reduce(DataFrame.union, duplicates)))

    joined = keyed_docs.join(removed.hint("merge"), DOC_KEY, "left").withColumn(
        "removed", coalesce("removed", array())
    )
    return restore_input_columns(
        docs,
        joined.withColumn(
            "left",
            arrow_udf(_remove_ranges, "bytes binary, text string")(
                text_bytes(), "removed"
            ),
        ),
        text=when(size("removed") == 0, col("text")).otherwise(col("left.text")),
        n_bytes=F.length(text_bytes()).cast("long"),
        removed=col("removed"),
        kept_bytes=col("left.bytes"),
    )


def _overlapping_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded length, so that each window falls in exactly one chunk."""
    texts = docs.select(*DOC_KEY, text_bytes().alias("data")).filter(
        F.length("data") >= window
    )
    starts = sequence(lit(0), F.length("data") - window, lit(_WINDOWS_PER_CHUNK))
    chunk = _slice_windows(col("start"), lit(_WINDOWS_PER_CHUNK), window)
    return texts.withColumn("start", explode(starts)).select(
        *_POSITION_KEY, chunk.alias("data")
    )


def _slice_windows(offset: Column, n_windows: Column, window: int) -> Column:
    return substring("data", offset + 1, n_windows + (window - 1))


def _candidate_passages(
    spans: DataFrame, window: int, anchor: int, segment_bytes: int
) -> DataFrame:
    """Materialize the passages whose windows have repeated anchors with the same ``home`` key."""
    with scratch_scope() as keep:
        schema = (
            "_id long, _variant long, start int, offset int, windows int, anchor long"
        )
        runs = materialize(
            spans.mapInArrow(
                partial(_anchor_batches, window=window, anchor=anchor), schema
            )
        )
        home_key = F.min(
            xxhash64(*DOC_KEY, floor((col("start") + col("offset")) / segment_bytes))
        ).alias("home")
        repeated_anchors = materialize(
            runs.groupBy("anchor")
            .agg(count("*").alias("count"), home_key)
            .filter("count > 1")
        )

        # Gaps and islands: offset minus the running window count is constant within a passage and grows at a gap.
        by_home = Window.partitionBy(*_POSITION_KEY, "home").orderBy("offset")
        n_preceding = F.sum("windows").over(by_home) - col("windows")
        passage_bounds = (
            salted_join(
                runs, repeated_anchors, "anchor", spread=[*_POSITION_KEY, "offset"]
            )
            .repartition(*_POSITION_KEY)
            .dropDuplicates([*_POSITION_KEY, "home", "offset", "windows"])
            .withColumns(
                {
                    "passage": col("offset") - n_preceding,
                    "lap": floor(n_preceding / (2 * segment_bytes)),
                }
            )
            .groupBy(*_POSITION_KEY, "home", "passage", "lap")
            .agg(
                F.min("offset").alias("offset"),
                F.sum("windows").cast("int").alias("windows"),
            )
        )
        start = col("start") + col("offset")
        data = _slice_windows(col("offset"), col("windows"), window)
        joined = spans.join(
            materialize(passage_bounds.drop("passage", "lap")).hint("merge"),
            _POSITION_KEY,
        )
        release(runs, repeated_anchors)
        return keep(
            joined.select(*DOC_KEY, start.alias("start"), "home", data.alias("data"))
        )


def _anchor_batches(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "data"):
        row_runs = [
            anchor_runs(data, window, anchor) for data in batch["data"].to_pylist()
        ]
        keys = batch.select(_POSITION_KEY).take(
            np.arange(len(batch)).repeat([len(runs[0]) for runs in row_runs])
        )
        yield pa.record_batch(
            [*keys.columns, *map(np.concatenate, zip(*row_runs))],
            [*_POSITION_KEY, "offset", "windows", "anchor"],
        )


def anchor_runs(
    data: bytes, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, length and anchor hash of each run of windows sharing an ``anchor``-byte minimizer position.

    The minimizer has a different relative offset in each window, so all windows in a run are distinct.
    """
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    for shift in _doubling_shifts(anchor):
        hashes = mixed(hashes[:-shift]) + hashes[shift:]
    min_hashes = hashes = mixed(hashes).view(np.int64)
    for shift in _doubling_shifts(window - anchor + 1):
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
    is_run_end = (min_hashes[:-1] != min_hashes[1:]) | (
        min_hashes[:-1] == hashes[: len(min_hashes) - 1]
    )
    offsets = np.concatenate(([True], is_run_end)).nonzero()[0]
    return (
        offsets.astype(np.int32),
        run_lengths(offsets, len(min_hashes)).astype(np.int32),
        min_hashes[offsets],
    )


def _doubling_shifts(length: int) -> list[int]:
    """Return the shifts that grow a range from 1 to ``length`` by repeatedly merging it with a shifted copy."""
    return [
        min(1 << power, length - (1 << power))
        for power in range((length - 1).bit_length())
    ]


def _find_duplicate_ranges(
    passages: DataFrame, window: int, block_bytes: int, iteration: int
) -> DataFrame:
    """Materialize ``start, end`` ranges of duplicate windows (null ``data``) and unresolved ones (with ``data``)."""
    with scratch_scope() as keep:
        first = F.min(struct(*_POSITION_KEY)).alias("first")
        distinct = materialize(
            passages.groupBy("home", "data")
            .agg(first)
            .select("first.*", "home", "data")
        )
        ranges = passages.withColumns(
            {"end": col("start") + F.length("data"), "data": lit(None).cast("binary")}
        )
        duplicates = ranges.join(
            distinct.select(_POSITION_KEY).hint("merge"), _POSITION_KEY, "left_anti"
        ).drop("home")

        part_counts = distinct.groupBy("home").agg(
            ceil(F.sum(F.length("data")) / block_bytes).alias("parts")
        )
        blocks = (
            Lookup(materialize(part_counts.filter("parts > 1")), ["home"])
            .join(distinct, how="left")
            .withColumn(
                "part",
                coalesce(
                    pmod(xxhash64(*_POSITION_KEY, lit(iteration)), "parts") + 1, lit(0)
                ),
            )
            .withColumn(
                "bytes", F.sum(F.length("data")).over(Window.partitionBy(*_BLOCK_KEY))
            )
            # Suffix sorting a batch takes as many steps as its longest block, so batch blocks of similar size.
            .sortWithinPartitions("bytes", *_BLOCK_KEY, *_POSITION_KEY)
            .select(*_BLOCK_KEY, *_POSITION_KEY, "data")
        )
        schema = "_id long, _variant long, start int, end int, data binary"
        return keep(
            blocks.mapInArrow(
                partial(_find_duplicates_in_batches, window=window), schema
            ).unionByName(duplicates)
        )


def _find_duplicates_in_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, block_starts in rebatch_by_group(
        batches, partial(key_changes, keys=_BLOCK_KEY), 4 * _SYMBOLS_PER_SORT
    ):
        block_sizes = np.add.reduceat(
            pc.binary_length(batch["data"]).to_numpy(), block_starts
        )
        bounds = np.append(block_starts, len(batch))
        for start, end in chunk_bounds(block_sizes, _SYMBOLS_PER_SORT):
            yield from _find_duplicates_in_blocks(
                batch[bounds[start] : bounds[end]], window
            )


def _find_duplicates_in_blocks(
    passages: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicates by suffix sorting blocks whose passages are in corpus order. Part 0 marks an unsplit block."""
    texts = passages["data"].to_pylist()
    lengths = np.array([len(text) for text in texts])
    # A separator follows each passage. Unless it terminates a block its value is irrelevant, as no window covers it.
    data = b"\0".join([*texts, b""])
    offsets = (lengths + 1).cumsum() - lengths - 1
    symbols = np.frombuffer(data, np.uint8).astype(np.int16) + 1
    symbols[offsets[key_changes(passages, _BLOCK_KEY)] - 1] = END

    # The END sentinel sorts first in its block, which separates the windows of adjacent blocks.
    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets, lengths - window + 1)] = True
    order = build_suffix_arrays(symbols)
    order = order[(is_window | (symbols == END))[order]]
    is_run_start = (
        ~_equals_previous(data + bytes(window), order, window)
        | ~is_window[order]
        | np.roll(~is_window[order], 1)
    )
    is_earliest = np.zeros(len(data), bool)
    is_earliest[np.minimum.reduceat(order, is_run_start.nonzero()[0])] = True

    def mask_to_ranges(mask: np.ndarray, with_data: bool) -> pa.RecordBatch:
        edges = np.diff(mask & is_window, prepend=False).nonzero()[0]
        starts = edges[0::2]
        ends = edges[1::2] + window - 1
        row_indices = offsets.searchsorted(starts, "right") - 1
        shifts = passages["start"].to_numpy()[row_indices] - offsets[row_indices]
        contents = [
            data[start:end] if with_data else None
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        bounds = (
            pa.array(positions + shifts, pa.int32()) for positions in (starts, ends)
        )
        columns = [
            *passages.select(DOC_KEY).take(row_indices).columns,
            *bounds,
            pa.array(contents, pa.binary()),
        ]
        return pa.record_batch(columns, [*_POSITION_KEY, "end", "data"])

    yield mask_to_ranges(~is_earliest, with_data=False)
    yield mask_to_ranges(
        is_earliest & (passages["part"].to_numpy() > 0).repeat(lengths + 1),
        with_data=True,
    )


def _equals_previous(data: bytes, order: np.ndarray, window: int) -> np.ndarray:
    """Return whether the window at each position in ``order`` has the same bytes as the previous one."""
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))
    is_equal = np.zeros(len(order), bool)
    for start in range(0, len(order), _COMPARISON_BATCH_SIZE):
        batch = windows[order[start : start + _COMPARISON_BATCH_SIZE + 1]]
        is_equal[start + 1 : start + len(batch)] = batch[1:] == batch[:-1]
    return is_equal


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted ``removed`` array per document."""
    by_doc = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn(
            "follows_gap", coalesce(col("start") > prev_max_end, lit(True))
        )
        .withColumn("range", count_if("follows_gap").over(by_doc))
        .groupBy(*DOC_KEY, "range")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )


def _remove_ranges(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict]) -> tuple[bytes, str]:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        parts = [text[start:end] for start, end in zip(starts, ends)]
        return b"".join(parts), (
            "".join(part.decode(errors="ignore") for part in parts) if spans else None
        )

    remaining = (
        remove_from_text(text.as_py(), spans.as_py())
        for text, spans in zip(texts, removed)
    )
    return pa.array(remaining, pa.struct({"bytes": pa.binary(), "text": pa.string()}))
