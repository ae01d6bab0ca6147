"""Tests for language identification on held-out documents and synthetic languages."""

from __future__ import annotations

import numpy as np
import pytest

from hailgrid.llm import queries
from hailgrid.llm.documents import load
from hailgrid.llm.language_id import (
    build_codebook,
    decoding_distances,
    fit_language_model,
    identify_languages,
    least_distance,
)
from tests.llm.corpora import BLANK_TEXTS, assert_columns_preserved, corpus, random_text
from tests.support.session import frame, collect_sorted_tuples

LABELLED_SCHEMA = "text string, lang string"
# Neighbouring alphabets share half their letters.
ALPHABETS = {
    f"l{index}": "abcdefghijklmnopqrstuvwxyzαβγδежзи"[3 * index : 3 * index + 6]
    for index in range(9)
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(seed, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(12)
    ]
    invalid_rows = [(None, "l0"), ("123", "digits"), (random_text(0, 60), None)]
    return fit_language_model(
        frame(spark, LABELLED_SCHEMA, rows + [rows[0]] * 100 + invalid_rows),
        documents_per_language=10,
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    predictions = (
        queries.predicted_languages(spark, sample_dir)
        .join(load(spark, sample_dir), "doc_id")
        .collect()
    )
    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == load(spark, sample_dir).count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
    assert (
        all(0 <= row.score <= 1 for row in predictions)
        and np.mean([row.ambiguous for row in predictions]) < 0.01
    )


def test_identifies_nine_languages_from_short_texts(spark, model):
    texts = [random_text(99, 6, alphabet).upper() for alphabet in ALPHABETS.values()]
    result = identify_languages(corpus(spark, enumerate(texts)), model)
    assert model.languages == list(ALPHABETS)
    assert collect_sorted_tuples(result, "doc_id", "lang_pred", "ambiguous") == [
        (*row, False) for row in enumerate(ALPHABETS)
    ]
    assert_columns_preserved(result, "lang_pred", "score", "ambiguous")


def test_handles_blank_numeric_long_and_duplicate_documents(spark, model):
    long_text = (
        random_text(1, 60_000, ALPHABETS["l0"])
        + " "
        + random_text(2, 200_000, ALPHABETS["l5"])
    )
    docs = [
        *enumerate([*BLANK_TEXTS, "12 + 3 = ²"]),
        (None, long_text),
        *[(9, random_text(3, 9, ALPHABETS["l2"]))] * 2,
    ]
    predictions = collect_sorted_tuples(
        identify_languages(corpus(spark, docs), model),
        "doc_id",
        "lang_pred",
        "score",
        "ambiguous",
    )
    assert predictions[0][:2] == (None, "l5") and predictions[-1] == predictions[-2]
    assert predictions[1:5] == [(doc_id, "und", 0, True) for doc_id in range(4)]


def test_unseen_script_is_ambiguous(spark, model):
    assert (
        identify_languages(corpus(spark, [(1, "東京大阪京都札幌福岡")]), model)
        .first()
        .ambiguous
    )


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [([], ("und", 0, True)), ([("abc", "only")], ("only", 1, False))],
)
def test_handles_fewer_than_two_languages(spark, labelled, expected):
    result = identify_languages(
        corpus(spark, [(1, "xyz")]),
        fit_language_model(frame(spark, LABELLED_SCHEMA, labelled)),
    )
    assert collect_sorted_tuples(result, "lang_pred", "score", "ambiguous") == [
        expected
    ]


@pytest.mark.parametrize("languages", [4, 6, 7, 100])
def test_decoding_corrects_bit_errors(languages):
    codebook = build_codebook(languages)
    correctable_bits = int(least_distance(codebook) - 1) // 2
    assert correctable_bits >= 1
    for language_index, codeword in enumerate(codebook):
        margins = np.concatenate(
            [-codeword[:correctable_bits], codeword[correctable_bits:]]
        )
        assert (
            decoding_distances(margins, codebook, np.ones_like(codebook)).argmin()
            == language_index
        )


def test_decoding_downweights_unreliable_classifier():
    codebook = np.array([[1, 1], [-1, -1]])
    margins = np.array([1, -3])
    assert decoding_distances(margins, codebook, np.full((2, 2), 0.5)).argmin() == 1
    assert (
        decoding_distances(margins, codebook, np.array([[0.9, 0.1]] * 2)).argmin() == 0
    )
