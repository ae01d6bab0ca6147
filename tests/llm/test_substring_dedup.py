"""Tests for suffix arrays and substring deduplication, checked against naive sorting and sliding-window matching."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailgrid.llm import queries
from hailgrid.llm.substring_dedup import anchor_runs, remove_repeated_substrings
from hailgrid.llm.suffix_array import END, build_suffix_arrays
from tests.llm import brute_force
from tests.llm.corpora import BLANK_TEXTS, assert_columns_preserved, corpus, random_text
from tests.support.session import collect_sorted_tuples


def assert_matches_brute_force(spark, docs, window: int = 100, **options) -> None:
    result = remove_repeated_substrings(corpus(spark, docs), window, **options)
    actual = {
        doc_id: (removed, kept_bytes)
        for doc_id, removed, kept_bytes in collect_sorted_tuples(
            result, "doc_id", "removed", "kept_bytes"
        )
    }
    assert actual == brute_force.remove_duplicate_substrings(docs, window)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 1, 2, 3, 256]), max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_equal_sorted_suffixes(blocks):
    symbols, expected = [], []
    for block in blocks:
        expected += [
            len(symbols) + start
            for start in sorted(range(len(block) + 1), key=lambda start: block[start:])
        ]
        symbols += [*block, END]
    assert build_suffix_arrays(np.array(symbols, np.int16)).tolist() == expected


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=12, max_size=200), st.integers(1, 12))
def test_identical_windows_share_an_anchor_but_not_a_run(text, anchor_length):
    _, run_lengths, anchors = anchor_runs(text.encode(), 12, anchor_length)
    windows = [text[start : start + 12] for start in range(len(text) - 11)]
    assert len(set(zip(windows, anchors.repeat(run_lengths), strict=True))) == len(
        set(windows)
    )
    assert len(
        set(zip(windows, np.arange(len(run_lengths)).repeat(run_lengths)))
    ) == len(windows)


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    expected = brute_force.remove_duplicate_substrings(sample_docs, 100)
    sizes = [len(text.encode()) for _, text in sample_docs]
    assert collect_sorted_tuples(queries.repeated_substrings(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed),
            brute_force.digest(kept_bytes),
        )
        for size, (doc_id, (removed, kept_bytes)) in zip(sizes, expected.items())
    ]


def test_handles_boundaries_overlaps_and_long_texts(spark):
    shared = random_text(0, 40, "abcdefgh")
    texts = [
        shared[:100],
        f"<{shared[:99]}>",
        f"[{shared[:100]}]",
        shared[100:150],
        shared[150:200],
        shared[100:200],
    ]
    texts += [
        "a" * 100,
        "b" * 101,
        "\0" * 150,
        "xyz" * 100_000,
        random_text(1, 30_000) + shared + random_text(1, 15_000),
    ]
    assert_matches_brute_force(spark, list(enumerate([*texts, *BLANK_TEXTS], start=-3)))


@pytest.mark.parametrize("window", [1, 12])
def test_handles_block_overflow_with_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    docs = [
        (doc_id, "".join(rng.choices("aab", k=rng.randrange(120))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, docs, window, block_bytes=1024)


def test_deduplicates_passage_shared_by_all_documents(spark):
    passage = random_text(0, 60)
    texts = [
        f"{random_text(seed, 20)} {passage[seed % 50 :]} {random_text(-seed - 0.5, 20)}"
        for seed in range(400)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), block_bytes=8192)


def test_handles_edge_case_rows(spark):
    text_a = random_text(1, 30, "abc")
    text_b = random_text(2, 30, "def")
    docs = [
        (None, text_a),
        *[(5, text_a + "é")] * 2,
        (6, text_a + "è!"),
        (7, text_b + "1"),
        (7, text_b + "2"),
        (8, None),
    ]
    result = remove_repeated_substrings(corpus(spark, docs))
    actual = collect_sorted_tuples(result, "doc_id", "text", "kept_bytes")
    assert actual[:4] == [
        (None, "", b""),
        *[(5, text_a + "é", f"{text_a}é".encode())] * 2,
        (6, "!", b"\xa8!"),
    ]
    assert sorted(len(text) for _, text, _ in actual[4:6]) == [
        1,
        len(text_b) + 1,
    ] and actual[6] == (8, None, b"")
    assert_columns_preserved(result, "n_bytes", "removed", "kept_bytes")
