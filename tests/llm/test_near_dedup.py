"""Tests for near-duplicate clustering, checked against brute-force pairwise similarity."""

from __future__ import annotations

import random

import pytest

from hailgrid.llm import queries
from hailgrid.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from hailgrid.llm.shingles import Similarity
from tests.llm import brute_force
from tests.llm.corpora import BLANK_TEXTS, assert_columns_preserved, corpus, random_text
from tests.support.session import collect_sorted_tuples


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = str(rng.randrange(3))
    return " ".join(words)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{index}" for index in range(start, stop))


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    actual = collect_sorted_tuples(queries.near_duplicates(spark, sample_dir))
    assert actual == brute_force.cluster_near_duplicates(sample_docs, 3, 85)
    assert not all(kept for *_, kept in actual)


def test_threshold_boundaries_transitive_matches_and_short_texts(spark):
    at_threshold = [numbered_words(0, 22), numbered_words(0, 19)]
    below_threshold = [numbered_words(100, 128), numbered_words(100, 124)]
    long_pair = [numbered_words(1000, 101_002), numbered_words(1000, 86_002)]
    chain = [numbered_words(200 + 5 * step, 300 + 5 * step) for step in range(30)]
    short_texts = [
        "Two words",
        " two\tWORDS\n",
        "two",
        "two words too",
        "École",
        "école",
        "two words",
        *BLANK_TEXTS * 2,
    ]
    docs = list(
        enumerate([*at_threshold, *below_threshold, *long_pair, *chain, *short_texts])
    )
    actual = collect_sorted_tuples(
        find_near_duplicate_clusters(corpus(spark, docs), Similarity(3, 85))
    )
    assert actual == brute_force.cluster_near_duplicates(docs, 3, 85)
    assert [component for _, _, component, _ in actual[:36]] == [
        0,
        0,
        2,
        3,
        4,
        4,
        *[6] * 30,
    ]


def test_clusters_near_duplicates_exceeding_block_size(spark):
    rng = random.Random(1)
    original = random_text(1, 150)
    variants = [apply_random_edits(original, rng.randrange(9), rng) for _ in range(200)]
    texts = [
        *variants,
        *(apply_random_edits(variant, 2, rng) for variant in variants),
        *[original] * 250,
    ]
    rng.shuffle(texts)
    actual = collect_sorted_tuples(
        find_near_duplicate_clusters(corpus(spark, enumerate(texts)), block_members=40)
    )
    assert actual == brute_force.cluster_near_duplicates(list(enumerate(texts)), 5, 80)
    assert 30 < sum(kept for *_, kept in actual) < 200


def test_handles_edge_case_rows(spark, either_join):
    text_a, text_b, text_c, text_d = (random_text(seed, 100) for seed in range(4))
    blank_docs = [*enumerate(BLANK_TEXTS), (2, BLANK_TEXTS[2])]
    docs = [
        (None, text_a),
        (None, text_d),
        *[(5, text_a)] * 3,
        (6, text_a + " more"),
        (7, text_b),
        (7, text_c),
        *blank_docs,
    ]
    result = drop_near_duplicates(corpus(spark, docs))
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (None, text_d),
        *blank_docs,
        (5, text_a),
        *sorted([(7, text_b), (7, text_c)]),
    ]
    assert_columns_preserved(result)


def test_clusters_rows_with_null_and_duplicate_ids(spark):
    docs = [(None, "a b"), (None, "c"), (3, "a b"), (3, "a b"), (4, "A B")]
    actual = collect_sorted_tuples(find_near_duplicate_clusters(corpus(spark, docs)))
    assert actual == [
        (None, 1, None, True),
        (None, 1, 3, False),
        *[(3, 1, 3, True)] * 2,
        (4, 1, 3, False),
    ]


@pytest.mark.parametrize(
    "settings", [{"words": 0}, {"percent": 0}, {"percent": 10}, {"sketch_size": 4}]
)
def test_rejects_settings_that_cause_false_negatives(settings):
    with pytest.raises(ValueError):
        Similarity(**settings)
