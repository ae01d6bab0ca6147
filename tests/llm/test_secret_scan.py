"""Tests for secret detection. All credentials in this file are fake."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql.functions import lit

from hailgrid.llm import queries
from hailgrid.llm.documents import load
from hailgrid.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    build_training_tokens,
)
from tests.llm import brute_force
from tests.llm.corpora import BLANK_TEXTS, assert_columns_preserved, corpus
from tests.support.session import frame, collect_sorted_tuples

SAMPLE_SCHEMA = "token string, is_random boolean"
IDENTIFIERS = (
    *(
        "getUserAccountBalance",
        "MAXIMUM_RETRY_INTERVAL",
        "internationalization",
        "parse_configuration_file",
    ),
    *(
        "AbstractSingletonFactoryBean",
        "content-security-policy",
        "usr/local/share/documents",
        "Donaudampfschifffahrt",
    ),
    *("quarterly-report-2019-final", "convertStringToBase64", "-" * 40),
)


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_secret_model(
        build_training_tokens(load(spark, sample_dir), sample_documents=100)
    )


def get_pattern_spans(secrets) -> list[tuple]:
    return [tuple(span) for span in secrets if span.kind != "random"]


def test_sample_findings_match_brute_force(spark, sample_dir, sample_docs):
    actual = collect_sorted_tuples(queries.secret_findings(spark, sample_dir))
    for (doc_id, text), (*row, spans, n_random) in zip(
        sample_docs, actual, strict=True
    ):
        expected = brute_force.secret_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in expected]
        kind_counts = [
            sum(span[0] == kind for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert row == [
            doc_id,
            *kind_counts,
            brute_force.digest(",".join(serialized_spans)),
        ]
        assert [
            span for span in spans.split(",") if span and "random" not in span
        ] == serialized_spans
        assert bool(n_random) == bool(expected)


def test_pattern_spans_match_brute_force_on_fuzzed_text(spark, model):
    fragments = ["token", "API_key", "paſſword", "Passwd", "=", ": ", '"', "'", " "]
    fragments += ["AKIA", "Q7" * 6, "0f" * 8, "😀é", "\n"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(200)] + [
        "token=token: abcdefgh",
        "a" * 32,
    ]
    actual = collect_sorted_tuples(
        find_secrets(corpus(spark, enumerate(texts)), model), "doc_id", "secrets"
    )
    assert [get_pattern_spans(secrets) for _, secrets in actual] == list(
        map(brute_force.secret_spans, texts)
    )
    assert {span.kind for _, secrets in actual for span in secrets} == {
        "assign",
        "access",
        "hex",
        "random",
    }


def test_detects_unseen_random_strings_and_ignores_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.digits + letters
        for letters in (string.ascii_letters + "+/", string.ascii_uppercase, "ABCDEF")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=28))
        for alphabet in alphabets
        for _ in range(100)
    ]
    docs = corpus(spark, enumerate(f"é {token}." for token in (*IDENTIFIERS, *keys)))
    actual = [
        secrets
        for _, secrets in collect_sorted_tuples(
            find_secrets(docs, model), "doc_id", "secrets"
        )
    ]
    assert not any(actual[: len(IDENTIFIERS)])
    assert actual.count([("random", 2, 30)]) >= 0.97 * len(keys)


def test_model_scores_reflect_training_labels(spark):
    samples = [
        ("abab" * 50, True),
        ("aabb" * 50 + " é", False),
        (None, True),
        ("abab", None),
    ]
    trained, untrained = (
        fit_secret_model(frame(spark, SAMPLE_SCHEMA, rows)) for rows in (samples, [])
    )
    scores = [
        trained.score(lit("ababab")),
        untrained.score(lit("ababab")),
        trained.score(lit("aaabbb")),
    ]
    high, neutral, low = spark.range(1).select(scores).first()
    assert high > neutral == 0 > low


def test_handles_edge_case_rows(spark, model):
    long_text = "secret = abcdefgh\n" * 30_000 + "0123456789abcdef" * 20_000
    result = find_secrets(
        corpus(
            spark, [(None, long_text), *enumerate(BLANK_TEXTS), *[(9, "f" * 32)] * 2]
        ),
        model,
    )
    actual = [
        get_pattern_spans(secrets)
        for _, secrets in collect_sorted_tuples(result, "doc_id", "secrets")
    ]
    assert actual == [
        brute_force.secret_spans(long_text),
        [],
        [],
        [],
        [("hex", 0, 32)],
        [("hex", 0, 32)],
    ]
    assert_columns_preserved(result, "secrets")
