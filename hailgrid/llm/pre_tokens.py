"""Pack pre-tokens into lossless 16-byte keys and find the most frequent ones in a corpus without a shuffle."""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc

from hailgrid.llm.batches import split_batches, release_memory
from hailgrid.llm.documents import text_bytes
from hailgrid.llm.word_tokenizer import PUNCTUATION
from hailgrid.workspace import materialize, scratch_scope

# A key packs a pre-token's bytes and length into two 64-bit halves, so the second half is never 0.
KEY_COLUMNS = ["head", "tail"]

_KEY_BYTES = 15
_SUMMARY_SCHEMA = "head long, tail long, count long"
_SUMMARIES_PER_MERGE = 32
_ROWS_PER_MERGE = 1 << 20

_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SPACE, _OTHER, _LETTER, _MARK = range(4)
_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, _SPACE),
    **dict.fromkeys(string.ascii_letters, _LETTER),
    **dict.fromkeys(PUNCTUATION, _MARK),
}
_BYTE_CLASS_TABLE = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))


def frequent_pre_tokens(docs: DataFrame, entries: int) -> DataFrame:
    """Return the ``word`` and key of at most ``entries`` frequent pre-tokens of up to 15 bytes, across the corpus.

    Each task builds a Misra-Gries summary of that size. The summaries are materialized and merged 32 at a time.
    """
    if entries < 1:
        raise ValueError("There must be room for at least one pre-token")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_counts(
            (
                _count_keys(batch["data"].to_pylist())
                for batch in split_batches(batches, "data")
            ),
            entries,
        )

    @arrow_udf("binary")
    def unpack_keys(heads: pa.Array, tails: pa.Array) -> pa.Array:
        keys = np.column_stack([heads, tails]).astype("<i8").view(np.uint8)
        return pa.array([key[: key[_KEY_BYTES]].tobytes() for key in keys], pa.binary())

    merge = partial(_merge_counts, entries=entries)
    with scratch_scope() as persist:
        summaries = materialize(
            docs.select(text_bytes().alias("data")).mapInArrow(
                summarize, _SUMMARY_SCHEMA
            )
        )
        while (
            n_partitions := math.ceil(
                summaries.count() / (_SUMMARIES_PER_MERGE * entries)
            )
        ) > 1:
            summaries = materialize(
                summaries.coalesce(n_partitions).mapInArrow(merge, _SUMMARY_SCHEMA)
            )
        # Sort by frequency so that the hottest hash table rows are contiguous and stay in the CPU cache.
        sorted_counts = materialize(
            summaries.coalesce(1)
            .mapInArrow(merge, _SUMMARY_SCHEMA)
            .sortWithinPartitions(desc("count"))
        )
        return persist(
            sorted_counts.select(
                *KEY_COLUMNS, unpack_keys(*KEY_COLUMNS).cast("string").alias("word")
            )
        )


def split_pre_tokens(texts: Iterable[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Concatenate the texts, each preceded by a space, and return the buffer with pre-token start and end offsets."""
    data = b" ".join([b"", *texts, b" " * _KEY_BYTES])
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_split = (prev_class == _LETTER) & (next_class == _MARK)
    starts = (is_split | (prev_class == _SPACE) & (next_class != _SPACE)).nonzero()[
        0
    ] + 1
    return (
        data,
        starts,
        (is_split | (prev_class != _SPACE) & (next_class == _SPACE)).nonzero()[0] + 1,
    )


def pack_keys(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pre-tokens into keys. An oversized pre-token gets length 16, so it never matches a key in a lookup table."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = np.minimum(ends - starts, _KEY_BYTES + 1)
    heads = uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    tails = uint64_view[starts + 8] & _PREFIX_MASKS[(lengths - 8).clip(0, 7)]
    return heads.view(np.int64), tails.view(np.int64) | lengths << 56


def _count_keys(texts: Iterable[bytes]) -> pa.RecordBatch:
    data, starts, ends = split_pre_tokens(texts)
    fits_in_key = ends - starts <= _KEY_BYTES
    heads, tails = pack_keys(data, starts[fits_in_key], ends[fits_in_key])
    return pa.record_batch({"head": heads, "tail": tails, "count": np.ones_like(heads)})


def _merge_counts(
    batches: Iterable[pa.RecordBatch], entries: int
) -> Iterator[pa.RecordBatch]:
    """Sum the counts by key, then decrement all sums just enough that at most ``entries`` remain positive."""

    def merge_and_prune(input_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        sums = (
            pa.Table.from_batches(input_batches)
            .group_by(KEY_COLUMNS, use_threads=False)
            .aggregate([("count", "sum")])
        )
        counts = sums["count_sum"].to_numpy()
        if len(counts) > entries:
            counts = counts - np.partition(counts, -entries - 1)[-entries - 1]
        columns = [*(sums[name].to_numpy() for name in KEY_COLUMNS), counts]
        return pa.record_batch(
            [column[counts > 0] for column in columns], [*KEY_COLUMNS, "count"]
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > entries + _ROWS_PER_MERGE:
            buffer = [merge_and_prune(buffer)]
    if buffer:
        yield merge_and_prune(buffer)
    release_memory()
