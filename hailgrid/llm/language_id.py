"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Every language has a codeword. One logistic classifier over hashed byte n-grams predicts each bit, and loss-weighted
decoding (Escalera, Pujol and Radeva, 2010) picks the codeword nearest to those predictions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    row_number,
)

from hailgrid.llm.documents import uniform_hash, text_or_empty, with_struct_fields
from hailgrid.workspace import materialize, scratch_scope, create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_FEATURE_BITS = 16
# Bit masks and odd hash multipliers for n-grams of two, three and four bytes.
_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA6B], [0xC2B2AE35]], np.uint32)
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_SECTION_CHARS = 1 << 18

_DOCUMENTS_PER_SHARD = 1000
_EPOCHS = 3
_LEARNING_RATE = 0.5
_WEIGHT_UNIT = 2.0**-20


@dataclass(frozen=True)
class LanguageModel:
    """Trained language identification model.

    ``codes`` (+1 or -1) and ``trust`` (classifier reliability) have one row per language, and ``weights`` has one row
    per hashed n-gram. All three have one column per codeword bit.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, documents_per_language: int = 2000
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``documents_per_language`` distinct texts per language.

    Rows with a null ``lang`` or no letters in the text are ignored. If no rows remain, the model has no languages.
    Each task trains all classifiers on a shard of the sample, and the weights are averaged across shards.
    """
    spark = labelled_docs.sparkSession
    valid_docs = labelled_docs.select(make_valid_utf8("text").alias("text"), "lang")
    valid_docs = valid_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    # Count distinct texts so that a heavily duplicated text does not lower the sampling fraction.
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    codes = build_codebook(len(lang_counts))
    num_shards = max(
        1,
        math.ceil(
            sum(min(count, documents_per_language) for _, count in lang_counts)
            / _DOCUMENTS_PER_SHARD
        ),
    )
    sample_fractions = [
        (lang, label, 1.2 * documents_per_language / count)
        for label, (lang, count) in enumerate(lang_counts)
    ]

    with scratch_scope():
        sample = materialize(
            valid_docs.join(
                broadcast(
                    create_small_df(
                        spark, sample_fractions, "lang string, label int, share double"
                    )
                ),
                "lang",
            )
            .filter(uniform_hash("text") < col("share"))
            .select("label", "text")
            .distinct()
            .withColumn(
                "place",
                row_number().over(
                    Window.partitionBy("label").orderBy(uniform_hash("text"))
                ),
            )
            .filter(col("place") <= documents_per_language)
        )
        by_shard = (
            sample.withColumn("shard", col("place") % num_shards)
            .repartition(4 * num_shards, "shard")
            .groupBy("shard")
        )
        shard_weights = by_shard.applyInArrow(
            lambda shard: _train_shard(shard, codes), "slot int, weight long"
        )
        weight_sums = (
            shard_weights.groupBy("slot").agg(F.sum("weight").alias("weight")).toArrow()
        )
        weights = np.zeros((1 << _FEATURE_BITS, codes.shape[1]), np.float32)
        weights.flat[weight_sums["slot"].to_numpy()] = weight_sums[
            "weight"
        ].to_numpy() * (_WEIGHT_UNIT / num_shards)
        return LanguageModel(
            [lang for lang, _ in lang_counts],
            codes,
            weights,
            _classifier_reliability(sample, codes, weights),
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, using the full text as the only input.

    A prediction is ambiguous if its score exceeds the second-best score by less than ``min_score_gap``. Ties go to the
    language that sorts first. A text that is null or has no letters is labelled ``und``, scored 0 and marked ambiguous.
    The same applies to every text if the model has no languages.
    """
    languages = model.languages
    codes = model.codes
    reliability = model.trust
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    # The bits in which two codewords differ all estimate the same odds, so scale them to count only once in total.
    inverse_temperature = codes.shape[1] / least_distance(codes)

    def predict(text: str) -> tuple[str, float, bool]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        distances = decoding_distances(
            _margins(text, weights.value), codes, reliability
        )
        odds = np.exp(inverse_temperature * (distances.min() - distances))
        second_best, best = np.sort(np.append(odds / odds.sum(), 0.0))[-2:]
        return (
            languages[distances.argmin()],
            float(best),
            bool(best - second_best < min_score_gap),
        )

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
        )
        return pa.array([predict(text.as_py()) for text in texts], result_type)

    return with_struct_fields(docs, predict_batch(make_valid_utf8(text_or_empty())))


def build_codebook(num_languages: int) -> np.ndarray:
    """Build one codeword per language: an exhaustive code for up to six languages, else the best of 100 random codes."""
    if num_languages < 2:
        return np.ones((num_languages, 1))
    if num_languages <= 6:
        columns = [
            (1, *signs)
            for signs in itertools.product((1, -1), repeat=num_languages - 1)
        ]
        return np.array(columns[1:], float).T
    balanced_codes = np.where(np.arange(num_languages) % 2, 1.0, -1.0)[:, None].repeat(
        math.ceil(10 * math.log2(num_languages)), 1
    )
    rng = np.random.default_rng(0)
    return max(
        (rng.permuted(balanced_codes, axis=0) for _ in range(100)), key=least_distance
    )


def least_distance(codes: np.ndarray) -> float:
    """Return the minimum Hamming distance between any two codewords."""
    num_bits = codes.shape[1]
    return ((num_bits - codes @ codes.T) / 2 + num_bits * np.eye(len(codes))).min(
        initial=num_bits
    )


def decoding_distances(
    margins: np.ndarray, codes: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Return the logistic loss of the margins for each codeword, weighted by per-language classifier reliability."""
    return (reliability * np.logaddexp(0, -codes * margins)).sum(axis=1)


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of a text and the square roots of their relative frequencies.

    The square root prevents a single repeated word from dominating the features.
    """
    padded = b" " + text.lower().encode().translate(_LETTER_TRANSLATION_TABLE) + b"   "
    byte_windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    hashes = ((byte_windows & _MASKS) * _MULTIPLIERS) >> (32 - _FEATURE_BITS)
    feature_ids, counts = np.unique(hashes, return_counts=True)
    return feature_ids, np.sqrt(counts / hashes.size, dtype=np.float32)


def _split_sections(text: str) -> Iterator[str]:
    """Split a text into sections whose n-grams fit in memory."""
    return (
        text[start : start + _SECTION_CHARS]
        for start in range(0, len(text), _SECTION_CHARS)
    )


def _margins(text: str, weights: np.ndarray) -> np.ndarray:
    """Compute each bit classifier's margin for a text. Positive predicts +1, and the magnitude indicates confidence."""
    margins = np.zeros(weights.shape[1])
    for section in _split_sections(text):
        feature_ids, values = _extract_features(section)
        margins += (
            values @ weights.take(feature_ids, axis=0) * (len(section) / len(text))
        )
    return margins


def _training_examples(text: str) -> Iterator[str]:
    """Split a text into consecutive chunks of 1, 2, 4, ... words so the classifiers also train on short texts."""
    for words in map(str.split, _split_sections(text)):
        for power in range(len(words).bit_length()):
            yield " ".join(words[(1 << power) - 1 : (2 << power) - 1])


def _train_shard(shard: pa.Table, codes: np.ndarray) -> pa.Table:
    """Fit all classifiers to one shard with AdaGrad. Weights are quantized to integers so they sum exactly."""
    rows = shard.sort_by([("place", "ascending"), ("label", "ascending")]).to_pylist()
    examples = [
        (*_extract_features(chunk), codes[row["label"]])
        for row in rows
        for chunk in _training_examples(row["text"])
    ]
    weights = np.zeros((1 << _FEATURE_BITS, codes.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-3)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        rng.shuffle(examples)
        for feature_ids, values, target_bits in examples:
            active_weights = weights.take(feature_ids, axis=0)
            errors = (target_bits - np.tanh(values @ active_weights / 2)) / 2
            grad = values[:, None] * errors.astype(np.float32)
            squared_grad_sums[feature_ids] = updated_sums = (
                squared_grad_sums.take(feature_ids, axis=0) + grad * grad
            )
            weights[feature_ids] = active_weights + _LEARNING_RATE * grad / np.sqrt(
                updated_sums
            )
    quantized_weights = np.rint(weights.ravel() / _WEIGHT_UNIT).astype(np.int64)
    nonzero_indices = quantized_weights.nonzero()[0].astype(np.int32)
    return pa.table(
        {"slot": nonzero_indices, "weight": quantized_weights[nonzero_indices]}
    )


def _classifier_reliability(
    sample: DataFrame, codes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each classifier's training accuracy on each language, normalised to sum to 1 per language."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)
    partition_counts = sample.mapInArrow(
        partial(_count_correct_bits, codes=codes, weights=broadcast_weights),
        "slot long, right long",
    )
    correct_counts = np.ones_like(codes)
    for index, count in partition_counts.groupBy("slot").sum("right").collect():
        correct_counts.flat[index] += count
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _count_correct_bits(
    batches: Iterator[pa.RecordBatch], codes: np.ndarray, weights: Broadcast
) -> Iterator[pa.RecordBatch]:
    correct_counts = np.zeros(codes.shape, np.int64)
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            correct_counts[label] += (
                _margins(text.as_py(), weights.value) * codes[label] > 0
            )
    yield pa.record_batch(
        {"slot": np.arange(correct_counts.size), "right": correct_counts.ravel()}
    )
