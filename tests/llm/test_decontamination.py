"""Tests for contamination detection, checked against a brute-force n-gram lookup. Benchmark items are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from hailgrid.llm import queries
from hailgrid.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpora import BLANK_TEXTS, assert_columns_preserved, corpus, random_text
from tests.support.session import frame, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def test_matches_brute_force_on_sample(spark, sample_dir, sample_docs):
    items = zip(*pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values())
    expected = brute_force.detect_contamination(sample_docs, items)
    assert collect_sorted_tuples(
        queries.benchmark_contamination(spark, sample_dir)
    ) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.digest(",".join(item_ids)),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in expected
    ]
    assert any(is_contaminated for *_, is_contaminated in expected)


@pytest.mark.parametrize("bytes_per_automaton", [1 << 19, 150])
def test_overlapping_ngrams_in_random_text_match_brute_force(
    spark, bytes_per_automaton
):
    rng = random.Random(1)

    def generate_noisy_text(n_fragments: int) -> str:
        return "".join(
            rng.choices(
                ["a", "A", "é", "É", "1", " ", " ", "_", ".\n", "\0"], k=n_fragments
            )
        )

    items = [
        (item_id, generate_noisy_text(rng.randint(12, 30)))
        for item_id in (*range(1, 15), 3, None)
    ]
    items += [(20, None), (21, "?")]
    docs = list(
        enumerate(
            [
                *BLANK_TEXTS,
                *(generate_noisy_text(400) for _ in range(150)),
                items[-3][1],
            ]
        )
    )
    result = find_contamination(
        corpus(spark, docs),
        frame(spark, ITEM_SCHEMA, items),
        window=3,
        bytes_per_automaton=bytes_per_automaton,
    )
    assert collect_sorted_tuples(
        result, "doc_id", *RESULT_COLUMNS
    ) == brute_force.detect_contamination(docs, items, window=3)


def test_span_offsets_refer_to_original_text(spark):
    text = "Ünï 😀 -- WHAT is,\n two+two? Well: forty-two; fortytwo"
    items = frame(
        spark,
        "item_id string, question string, answer string",
        [("q", "What is two two", "Forty two")],
    )
    (row,) = find_contamination(
        corpus(spark, [(1, text)]), items, ["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is,\n two+two",
        "forty-two",
    ]
    assert (row.n_hit, row.item_ids) == (6, ["q"])


def test_handles_null_ids_duplicates_and_threshold_boundary(spark):
    item_text = random_text(0.5, 13)
    doc_lengths = [(None, 300_000), (1, 260), (1, 260), (1, 261)]
    docs = [
        (doc_id, f"{random_text(1, n_words - 13)} {item_text}")
        for doc_id, n_words in doc_lengths
    ]
    result = find_contamination(
        corpus(spark, docs),
        frame(spark, ITEM_SCHEMA, [(10, item_text), (9, item_text), (9, item_text)]),
    )
    expected = [
        (doc_id, n_words, 13, ["10", "9"], n_words == 260)
        for doc_id, n_words in doc_lengths
    ]
    assert collect_sorted_tuples(result, "doc_id", *RESULT_COLUMNS) == expected
    assert_columns_preserved(result, *RESULT_COLUMNS, "spans")


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        corpus(spark, [(1, "some words")]), frame(spark, ITEM_SCHEMA, [])
    )
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == [(2, 0, [], False)]
