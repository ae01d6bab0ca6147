"""Tests for heuristic quality metrics and the likelihood-ratio filter. The low-quality texts are synthetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from hailgrid.llm import queries
from hailgrid.llm.documents import load
from hailgrid.llm.quality import (
    QualityModel,
    assess_quality,
    fit_quality_model,
    select_trusted_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import BLANK_TEXTS, assert_columns_preserved, corpus, random_text
from tests.support.session import frame, collect_sorted_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_sample_metrics_match_brute_force(spark, sample_dir, sample_docs):
    actual = collect_sorted_tuples(
        queries.quality_verdicts(spark, sample_dir), "doc_id", *METRIC_COLUMNS, "kept"
    )
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in sample_docs
    ]
    assert [row[:-1] for row in actual] == expected
    assert {row[-2:] for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_model_drops_held_out_low_quality_docs_that_pass_heuristics(spark, sample_dir):
    docs = load(spark, sample_dir)
    labels = load(spark, sample_dir, "labels")
    model = fit_quality_model(
        select_trusted_documents(docs, labels.filter("doc_id % 4 > 0")), docs
    )
    scored_rows = (
        assess_quality(docs.join(labels, "doc_id"), model)
        .filter("NOT base_failed")
        .collect()
    )
    assert (
        np.mean(
            [
                row.kept
                for row in scored_rows
                if row.quality == 1 and row.doc_id % 4 == 0
            ]
        )
        > 0.97
    )
    assert np.mean([row.kept for row in scored_rows if row.quality == 0]) < 0.1


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "😀", "#<", " ", " ", "\n", "\r\n", "\x0b", "\xa0"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)
    ]
    boundary_texts = [
        random_text(2, 49),
        random_text(2, 50),
        "a " * 25 + random_text(2, 25),
        "a " * 26 + random_text(2, 24),
        "a a a",
        "a a a a",
    ]
    docs = [
        (None, random_text(3, 80_000) + "\nagain and again" * 30_000),
        *enumerate([*BLANK_TEXTS, *fuzzed_texts, *boundary_texts]),
    ]
    docs.append(docs[-1])
    result = assess_quality(corpus(spark, docs), QualityModel((0,), threshold=0.0))
    expected_metrics = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in docs
    ]
    assert collect_sorted_tuples(result, "doc_id", *METRIC_COLUMNS, "kept") == [
        (*row, not row[-1]) for row in expected_metrics
    ]
    assert_columns_preserved(result, *METRIC_COLUMNS, "score", "kept")


def test_score_is_averaged_over_ngrams(spark):
    docs = corpus(
        spark, enumerate([None, "one", random_text(1, 60), random_text(1, 6000)])
    )
    actual = collect_sorted_tuples(
        assess_quality(docs, QualityModel((-250,), threshold=-0.2)),
        "doc_id",
        "score",
        "kept",
    )
    assert actual == [
        (0, 0, False),
        *((doc_id, pytest.approx(-0.25), False) for doc_id in (1, 2, 3)),
    ]


def test_trusted_documents_have_no_low_quality_or_toxic_labels(spark):
    label_rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    docs = corpus(spark, enumerate("abcdef"))
    labels = frame(spark, "doc_id long, quality int, toxic int", label_rows)
    assert collect_sorted_tuples(select_trusted_documents(docs, labels), "doc_id") == [
        (0,),
        (1,),
    ]
    assert select_trusted_documents(docs, labels, most_documents=1).count() == 1


def test_falls_back_to_heuristics_without_trusted_documents(spark):
    docs = corpus(spark, [(1, random_text(1, 80))])
    assert fit_quality_model(docs.limit(0), docs, buckets=4) == QualityModel(
        (0, 0, 0, 0), -math.inf
    )
