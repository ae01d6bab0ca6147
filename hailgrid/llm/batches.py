"""NumPy and Arrow helpers for code that runs in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def chunk_bounds(
    sizes: np.ndarray, target_size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split items into ``(start, end)`` chunks. A chunk may exceed ``target_size`` by less than its last item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // target_size).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices holding about 1 MiB of the given string or binary column."""
    for batch in batches:
        for start, end in chunk_bounds(pc.binary_length(batch[column]).to_numpy()):
            yield batch[start:end]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start.nonzero()[0]


def run_lengths(starts: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the length of each run, given the start indices and the total row count."""
    return np.concatenate((starts, [n_rows]))[1:] - starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return an offsets array: zero, followed by the cumulative sum of ``lengths``."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing hash to unsigned 64-bit integers."""
    product = values * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(29))


def key_changes(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal numeric ``keys``."""
    return run_starts(*(rows[key].to_numpy() for key in keys))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
    min_bytes: int = 0,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group spans two batches, and yield each batch with its group start indices.

    Rows are buffered until their size reaches ``min_bytes``.
    """
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        starts = find_group_starts(batch)
        buffered_bytes += batch.nbytes
        if len(starts) and starts[-1] and buffered_bytes >= min_bytes:
            output_batch = pa.concat_batches([*buffered_batches, batch[: starts[-1]]])
            yield output_batch, find_group_starts(output_batch)
            buffered_batches = [batch[starts[-1] :]]
            buffered_bytes = 0
        elif len(batch):
            buffered_batches.append(batch)
    if buffered_batches:
        output_batch = pa.concat_batches(buffered_batches)
        yield output_batch, find_group_starts(output_batch)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
