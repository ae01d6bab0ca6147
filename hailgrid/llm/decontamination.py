"""Detect benchmark contamination in documents in a single scan with an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    transform,
    xxhash64,
)

from hailgrid.llm.documents import with_doc_key, text_bytes, restore_input_columns
from hailgrid.workspace import materialize, release

# Word delimiters, matched after lowercasing A to Z.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

_NORMALISED = re.sub(SEPARATOR.encode(), b" ", bytes(range(256)).lower())
_SPAN = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)
_FINDING = pa.struct(
    {"n_words": pa.int64(), "item_ids": pa.list_(pa.string()), "spans": pa.list_(_SPAN)}
)
_FINDING_TYPE = (
    "struct<n_words long, item_ids array<string>, "
    "spans array<struct<first_word long, end_word long, start long, end long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 13,
    min_hit_percent: int = 5,
    bytes_per_automaton: int = 1 << 19,
) -> DataFrame:
    """Find the words in each document that are part of an n-gram of ``window`` words shared with a benchmark item.

    ``benchmark`` has an ``item_id`` and the ``text_columns``, such as a question and an answer. A benchmark text with
    fewer than ``window`` words must match in full, and one with no words never matches. ASCII case and punctuation are
    ignored. Rows with the same ``item_id`` count as one item. An item with a null id still matches but is not listed.

    Adds ``n_words``, ``n_hit``, the sorted ``item_ids`` as strings, the ``spans`` of matched words (``start`` and
    ``end`` are code point offsets in the original text), and ``contaminated``, which is true if at least one word and
    at least ``min_hit_percent`` percent of all words match. A null or empty text has no words and is not contaminated.

    An automaton uses up to 500 times the size of its texts in memory on each worker. A benchmark larger than
    ``bytes_per_automaton`` is therefore hash-partitioned into shards of about that size, with one scan per shard.
    """
    texts = explode(array(*(col(name).cast("binary") for name in text_columns)))
    items = (
        benchmark.select(col("item_id").cast("string"), texts.alias("text"))
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    num_shards = max(1, math.ceil(total_bytes / bytes_per_automaton))

    df = with_doc_key(docs).withColumn("found", lit(None).cast(_FINDING_TYPE))
    materialized_dfs = []
    for shard_id in range(num_shards):
        if shard_id:
            df = materialize(df)
            release(*materialized_dfs)
            materialized_dfs = [df]
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_shards) == shard_id
        )
        df = df.withColumn("found", _scan_for_items(shard_items, window))

    scan_result = col("found")
    span_lengths = transform(
        scan_result["spans"], lambda span: span["end_word"] - span["first_word"]
    )
    n_hit = aggregate(
        span_lengths, lit(0).cast("long"), lambda total, length: total + length
    )
    return restore_input_columns(
        docs,
        df,
        n_words=scan_result["n_words"],
        n_hit=n_hit,
        item_ids=scan_result["item_ids"],
        spans=scan_result["spans"],
        contaminated=(n_hit > 0)
        & (100 * n_hit >= min_hit_percent * scan_result["n_words"]),
    )


def _scan_for_items(items: DataFrame, window: int) -> Column:
    """Return an expression that merges the matches for ``items`` into the ``found`` column."""
    # Workers cache broadcast values across tasks, so an automaton stored in the value is built only once per worker.
    broadcast_state = items.sparkSession.sparkContext.broadcast(
        {"items": [tuple(item) for item in items.collect()]}
    )

    @arrow_udf(_FINDING_TYPE)
    def scan(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "automaton" not in state:
            state["automaton"] = _build_automaton(state["items"], window)
        rows = zip(texts, previous_results.to_pylist())
        return pa.array(
            [
                _scan_text(text.as_py(), state["automaton"], previous or {})
                for text, previous in rows
            ],
            _FINDING,
        )

    return scan(text_bytes(), "found")


def _to_automaton_key(words: Iterable[bytes]) -> str:
    """Format words for the automaton, with one character per byte and a space on both sides of every word."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(
    items: Iterable[tuple[str | None, bytes]], window: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its word count and the ids of the items that contain it."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := text.translate(_NORMALISED).split():
            for start in range(max(1, len(words) - window + 1)):
                item_ids_by_ngram[_to_automaton_key(words[start : start + window])].add(
                    item_id
                )
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton, previous_result: dict
) -> dict:
    normalised = text.translate(_NORMALISED)
    words = normalised.split()
    search_text = _to_automaton_key(words)
    item_ids = set(previous_result.get("item_ids", ()))
    hits = [
        (span["first_word"], span["end_word"])
        for span in previous_result.get("spans", ())
    ]
    offset = words_read = 0
    for match_end, (length, matched_item_ids) in (
        automaton.iter(search_text) if len(automaton) else ()
    ):
        words_read += search_text.count(" ", offset, match_end)
        offset = match_end
        hits.append((words_read - length, words_read))
        item_ids.update(matched_item_ids)
    return {
        "n_words": len(words),
        "item_ids": sorted(item_ids),
        "spans": _merge_hit_spans(normalised, hits) if hits else [],
    }


def _merge_hit_spans(
    normalised: bytes, hits: Sequence[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge word ranges and add their code point offsets in the original text. Normalisation preserves byte offsets."""
    data = np.frombuffer(normalised, np.uint8)
    word_starts, word_ends = _true_run_bounds(data != ord(" "))
    is_hit = np.zeros(len(word_starts), bool)
    for first_word, end_word in hits:
        is_hit[first_word:end_word] = True
    span_starts, span_ends = _true_run_bounds(is_hit)
    continuation_bytes = ((data & 0xC0) == 0x80).nonzero()[0]
    char_offsets = (
        byte_offsets - continuation_bytes.searchsorted(byte_offsets)
        for byte_offsets in (word_starts[span_starts], word_ends[span_ends - 1])
    )
    return list(
        zip(*(column.tolist() for column in (span_starts, span_ends, *char_offsets)))
    )


def _true_run_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.diff(mask, prepend=False, append=False).nonzero()[0]
    return boundaries[0::2], boundaries[1::2]
