"""Brute-force Python reference implementations of the corpus operators. Documents are ``(doc_id, text)`` tuples."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each match of the three fixed secret patterns."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag fixed-rule failures."""
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    fails_rules = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        fails_rules,
    )


def remove_duplicate_substrings(
    docs, window: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Map each document ID to its maximal removed byte ranges and its remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return results


def tokens(tokenizer, text: str | None) -> tuple[list[int], bytes, str]:
    """Return the library tokenizer's token IDs, their little-endian uint32 bytes and the decoded text."""
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        token_ids,
        np.array(token_ids, "<u4").tobytes(),
        tokenizer.decode(token_ids, skip_special_tokens=False),
    )


def cluster_near_duplicates(
    docs, shingle_size: int, threshold_percent: int
) -> list[tuple[int, int, int, bool]]:
    """Cluster documents into connected components by all-pairs Jaccard similarity.

    Return each document's ID, shingle count, cluster ID (the lowest ID in the cluster) and whether the two IDs match.
    """
    shingles_by_doc = {}
    for doc_id, text in sorted(docs):
        words = re.findall(WORD_PATTERN, (text or "").translate(LOWER))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles_by_doc[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    cluster_ids = {doc_id: doc_id for doc_id in shingles_by_doc}
    for left_id, left_shingles in shingles_by_doc.items():
        for right_id, right_shingles in shingles_by_doc.items():
            if (
                left_id < right_id
                and cluster_ids[left_id] != cluster_ids[right_id]
                and (overlap := len(left_shingles & right_shingles))
            ):
                if 100 * overlap >= threshold_percent * (
                    len(left_shingles) + len(right_shingles) - overlap
                ):
                    min_id, max_id = sorted(
                        (cluster_ids[left_id], cluster_ids[right_id])
                    )
                    cluster_ids = {
                        doc_id: min_id if label == max_id else label
                        for doc_id, label in cluster_ids.items()
                    }
    return [
        (doc_id, len(shingles), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, shingles in shingles_by_doc.items()
    ]


def detect_contamination(
    docs, items, window: int = 13
) -> list[tuple[int, int, int, list[str], bool]]:
    """Return each document's ID, word count, matched word count, matched item IDs and contamination flag."""

    def split_words(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc_id, text in sorted(docs):
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[words[start : start + length]]
        sorted_item_ids = sorted(map(str, item_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted_item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results
