"""Exact token counts without a shuffle, using a lookup table for frequent pre-tokens and a cache for the rest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length
from tokenizers import Tokenizer

from hailgrid.llm.batches import chunk_bounds, mixed, lengths_to_offsets
from hailgrid.llm.documents import text_bytes, with_struct_fields
from hailgrid.llm.pre_tokens import (
    KEY_COLUMNS,
    frequent_pre_tokens,
    pack_keys,
    split_pre_tokens,
)
from hailgrid.llm.word_tokenizer import TOKEN_ID_DTYPE, encode_words, id_bytes
from hailgrid.workspace import scratch_scope

_MAX_CACHED_WORD_LENGTH = 64


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    table_entries: int = 1 << 18,
    cache_entries: int = 1 << 19,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching ``tokenizer`` on the whole text with no special tokens added.

    Both are 0 for null or empty text. Token counts for up to ``table_entries`` frequent pre-tokens are broadcast,
    at 34 to 68 bytes each, and each worker caches up to ``cache_entries`` others. These limits affect only
    performance.
    """
    with scratch_scope():
        token_count = (
            (length(id_bytes("word", tokenizer)) / TOKEN_ID_DTYPE.itemsize)
            .cast("int")
            .alias("tokens")
        )
        table = _build_hash_table(
            frequent_pre_tokens(docs, table_entries)
            .select(*KEY_COLUMNS, token_count)
            .toArrow()
        )
    # Workers reuse broadcast values across tasks, so the two dictionaries act as a per-worker cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, table, [{}, {}])
    )

    def count_chunk_tokens(texts: list[bytes]) -> np.ndarray:
        worker_tokenizer, worker_table, cache = broadcast_state.value
        data, starts, ends = split_pre_tokens(texts)
        counts = _lookup_token_counts(worker_table, *pack_keys(data, starts, ends))
        misses = (counts < 0).nonzero()[0]
        words = [
            data[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        counts[misses] = _cached_counts(words, worker_tokenizer, cache, cache_entries)
        return np.diff(
            lengths_to_offsets(counts)[
                starts.searchsorted(
                    lengths_to_offsets([len(text) + 1 for text in texts])
                )
            ]
        )

    @arrow_udf("n_bytes long, n_tokens long")
    def count_bytes_and_tokens(texts: pa.Array) -> pa.Array:
        n_bytes = pc.binary_length(texts).to_numpy().astype(np.int64)
        n_tokens = np.zeros_like(n_bytes)
        for start, end in chunk_bounds(n_bytes):
            n_tokens[start:end] = count_chunk_tokens(texts[start:end].to_pylist())
        return pa.StructArray.from_arrays([n_bytes, n_tokens], ["n_bytes", "n_tokens"])

    return with_struct_fields(docs, count_bytes_and_tokens(text_bytes()))


def _initial_probe_slots(
    heads: np.ndarray, tails: np.ndarray, capacity: int
) -> np.ndarray:
    return (
        mixed(mixed(heads.view(np.uint64)) + tails.view(np.uint64)) >> np.uint64(32)
    ).view(np.int64) & capacity - 1


def _build_hash_table(entries: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an open-addressing hash table (key heads, key tails, token counts) with a load factor of at most 0.5."""
    heads, tails, counts = (
        entries[name].to_numpy() for name in (*KEY_COLUMNS, "tokens")
    )
    capacity = 2 << max(len(entries) - 1, 0).bit_length()
    row_ids = np.full(capacity, -1)
    pending = np.arange(len(entries))
    slots = _initial_probe_slots(heads, tails, capacity)
    while len(pending):
        is_free = row_ids[slots] < 0
        row_ids[slots[is_free]] = pending[is_free]
        is_collision = row_ids[slots] != pending
        pending = pending[is_collision]
        slots = slots[is_collision] + 1 & capacity - 1
    return (
        np.append(heads, 0)[row_ids],
        np.append(tails, 0)[row_ids],
        np.append(counts, 0).astype(np.uint8)[row_ids],
    )


def _lookup_token_counts(
    table: tuple[np.ndarray, np.ndarray, np.ndarray],
    heads: np.ndarray,
    tails: np.ndarray,
) -> np.ndarray:
    """Return the token count for each key, or -1 if the key is not in the table."""
    table_heads, table_tails, table_counts = table
    counts = np.full(len(heads), -1)
    pending = np.arange(len(heads))
    slots = _initial_probe_slots(heads, tails, len(table_heads))
    while len(pending):
        probed_tails = table_tails[slots]
        is_match = (probed_tails == tails[pending]) & (
            table_heads[slots] == heads[pending]
        )
        counts[pending[is_match]] = table_counts[slots[is_match]]
        is_collision = ~is_match & (probed_tails != 0)
        pending = pending[is_collision]
        slots = slots[is_collision] + 1 & len(table_heads) - 1
    return counts


def _cached_counts(
    words: list[bytes], tokenizer: Tokenizer, cache: list[dict], entries: int
) -> list[int]:
    """Return each word's token count, using a generational cache that evicts entries unused for two generations."""
    young_gen, old_gen = cache
    counts = {word: young_gen.get(word, old_gen.get(word)) for word in words}
    misses = [word for word, count in counts.items() if count is None]
    counts.update(zip(misses, map(len, encode_words(tokenizer, misses))))
    for word, count in counts.items():
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if 2 * len(cache[0]) >= entries:
                cache[:] = {}, cache[0]
            cache[0][word] = count
    return [counts[word] for word in words]
