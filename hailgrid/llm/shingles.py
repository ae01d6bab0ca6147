"""Word shingle sets, their bottom-k sketches, and the two Jaccard similarity tests for near-duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from hailgrid.llm.batches import mixed, lengths_to_offsets, concat_ranges, run_starts

# Takes the row indices of a query and its candidates within a block, and returns a mask of the similar candidates.
Test = Callable[[int, np.ndarray], np.ndarray]

_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` percent over shingles of ``words`` words.

    A sketch holds the ``sketch_size`` smallest hashes of a set. Sketch tests use a relaxed threshold, so the
    probability of a false negative is at most ``miss_rate``.
    """

    words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100 or self.least_shared < 1:
            raise ValueError(
                "Shingles need a word, and sketches enough values to find pairs of this similarity"
            )

    @cached_property
    def least_shared(self) -> int:
        """Lower bound on the shared hashes in a similar pair's union sketch, with confidence ``1 - miss_rate``."""
        k = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(k, hits) * threshold**hits * (1 - threshold) ** (k - hits)
            for hits in range(k)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return a text's sorted, distinct 64-bit shingle hashes. A text with too few words forms a single shingle."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        n_shingles = max(len(words) - self.words + 1, min(len(words), 1))
        shingles = np.zeros(n_shingles, np.uint64)
        for start in range(min(self.words, len(words))):
            shingles = mixed(shingles + word_hashes[start : start + n_shingles])
        shingles = np.sort(shingles.view(np.int64))
        return shingles[run_starts(shingles)]

    def sketch_test(self, block: pa.RecordBatch) -> Test:
        """Build an approximate test on ``sketch`` and ``n_shingles`` that counts shared hashes in the union sketch."""
        k = self.sketch_size
        min_shared = self.least_shared
        sizes = block["n_shingles"].to_numpy()
        sketches = np.full((len(block), k), _PADDING)
        sketches[np.arange(k) < sizes[:, None]] = block["sketch"].flatten().to_numpy()

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            mask = self._suffices(
                np.minimum(sizes[query], sizes[candidates]),
                sizes[query] + sizes[candidates],
            )
            merged = np.empty((mask.sum(), 2 * k), np.int64)
            merged[:, :k], merged[:, k:] = sketches[query], sketches[candidates[mask]]
            merged.sort()
            is_valid = merged[:, 1:] != _PADDING
            is_duplicate = merged[:, 1:] == merged[:, :-1]
            n_distinct = 1 + (is_valid & ~is_duplicate).cumsum(axis=1)
            n_shared = (is_valid & is_duplicate & (n_distinct <= k)).sum(axis=1)
            mask[mask] = n_shared * k >= min_shared * np.minimum(n_distinct[:, -1], k)
            return mask

        return is_similar

    def exact_test(self, block: pa.RecordBatch) -> Test:
        """Build an exact Jaccard test on the full shingle set of each ``text``."""
        shingle_sets = [self.shingles(text) for text in block["text"].to_pylist()]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        # A shingle unique to one document cannot be in an intersection, which prunes most pairs before comparison.
        is_shared = doc_freqs[shingle_ids] > 1
        shared_ids = shingle_ids[is_shared]
        offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
        n_shared = np.diff(offsets)
        in_query = np.zeros(len(doc_freqs), bool)

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            mask = self._suffices(
                np.minimum(n_shared[query], n_shared[candidates]),
                sizes[query] + sizes[candidates],
            )
            candidates = candidates[mask]
            query_shingles = shared_ids[offsets[query] : offsets[query + 1]]
            in_query[query_shingles] = True
            hits = lengths_to_offsets(
                in_query[
                    shared_ids[concat_ranges(offsets[candidates], n_shared[candidates])]
                ]
            )
            in_query[query_shingles] = False
            mask[mask] = self._suffices(
                np.diff(hits[lengths_to_offsets(n_shared[candidates])]),
                sizes[query] + sizes[candidates],
            )
            return mask

        return is_similar

    def _suffices(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )
