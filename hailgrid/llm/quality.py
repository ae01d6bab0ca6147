"""Quality filtering with heuristic rules and the likelihood ratio of hashed n-grams (based on Xie et al., 2023).

No Python runs on the executors and no text is shuffled. The model is a literal lookup table in the query plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hailgrid.llm.arrays import drop_last, int_array_literal, let
from hailgrid.llm.documents import (
    bounded_sample,
    alias_input_columns,
    text_or_empty,
    with_struct_fields,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_UNITS_PER_NAT = 1000
_PSEUDO_COUNT = 5


@dataclass(frozen=True)
class QualityModel:
    """The log-likelihood ratio of each bucket, in thousandths of a nat, and the minimum passing score."""

    ratios: tuple[int, ...]
    threshold: float


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, most_documents: int = 1_000_000
) -> DataFrame:
    """Return documents whose ``labels`` rows all have ``quality`` 1 and are never ``toxic``. Null labels are ignored.

    At most ``most_documents`` ids are selected, which bounds the broadcast size.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    trusted_ids = doc_labels.filter(
        "doc_id IS NOT NULL AND quality = 1 AND coalesce(toxic, 0) = 0"
    ).select("doc_id")
    return docs.join(
        broadcast(bounded_sample(trusted_ids, most_documents)), "doc_id", "left_semi"
    )


def fit_quality_model(
    trusted: DataFrame, raw: DataFrame, buckets: int = 1 << 16, iqr_factor: float = 3.0
) -> QualityModel:
    """Fit multinomials over the hashed unigrams and bigrams of all ``trusted`` texts and of all ``raw`` texts.

    The threshold is ``iqr_factor`` interquartile ranges below the first quartile of the trusted scores (Tukey's outer
    fence), capped at 0, where both corpora are equally likely. Scoring a text with counts that include it inflates its
    score, so the threshold uses two folds of trusted texts, each scored with the other's counts. If no trusted text
    has at least ``MIN_WORDS`` words, every score passes.
    """
    trusted = trusted.select(pmod(xxhash64("text"), 2).alias("half"), "text")
    fold_counts, (corpus_counts,) = _bucket_counts(
        trusted, col("half"), 2, buckets
    ), _bucket_counts(raw, lit(0), 1, buckets)
    fold0_ratios, fold1_ratios = (
        _log_ratios(counts, corpus_counts) for counts in fold_counts
    )

    def held_out_score(words: Column) -> Column:
        score = when(col("half") == 0, _score(words, fold1_ratios)).otherwise(
            _score(words, fold0_ratios)
        )
        return when(size(words) >= MIN_WORDS, floor(score * _UNITS_PER_NAT))

    score_counts = (
        trusted.groupBy(let(_words(), held_out_score).alias("score")).count().collect()
    )
    histogram = sorted(
        (score / _UNITS_PER_NAT, count)
        for score, count in score_counts
        if score is not None
    )
    threshold = -math.inf
    if histogram:
        q1 = _quantile(histogram, 0.25)
        q3 = _quantile(histogram, 0.75)
        threshold = min(0.0, q1 - iqr_factor * (q3 - q1))
    return QualityModel(
        _log_ratios([a + b for a, b in zip(*fold_counts)], corpus_counts), threshold
    )


def assess_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add each text's heuristic metrics, its model ``score``, and a ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once in the text). A text is
    ``base_failed`` if it has fewer than 50 words or more than half of them are repeated. Otherwise it is kept if its
    score, the mean log-likelihood ratio of its n-grams, is at or above the model's threshold. A null or empty text gets
    0 for all metrics and the score, and is not kept.
    """
    text, words = text_or_empty(), col("words")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": let(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _repeated_words(words, col("hashed_runs")),
    }
    metric_cols = [count.cast("long").alias(name) for name, count in counts.items()]

    def add_flags(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * metrics["n_words"]
        )
        failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics["score"] >= model.threshold)
        )

    # Extract words and sort trigram hashes in separate columns so that they use codegen, which lambdas do not.
    tokenized = alias_input_columns(docs, words=_words()).withColumn(
        "hashed_runs", _sorted_trigram_hashes(words)
    )
    return with_struct_fields(
        docs,
        let(
            struct(*metric_cols, _score(words, model.ratios).alias("score")), add_flags
        ),
        tokenized,
    )


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD), 0)


def _bucket(buckets: int, *words: Column) -> Column:
    return pmod(F.hash(*words), buckets)


def _bucket_counts(
    docs: DataFrame, fold: Column, n_folds: int, buckets: int
) -> list[list[int]]:
    """Count the n-grams in each hash bucket, for each fold of the documents."""
    word = col("word")
    next_word = get("words", col("place") + 1)
    ngram_buckets = [
        when(ngram[-1].isNotNull(), _bucket(buckets, *ngram))
        for ngram in ([word], [word, next_word])
    ]
    counts_df = (
        docs.select(fold.cast("int").alias("part"), _words().alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .select("part", explode(array(*ngram_buckets)).alias("bucket"))
        .dropna()
        .groupBy("part", "bucket")
        .count()
    )
    counts = [[0] * buckets for _ in range(n_folds)]
    for fold_id, bucket, count in counts_df.collect():
        counts[fold_id][bucket] = count
    return counts


def _log_ratios(
    target_counts: Sequence[int], corpus_counts: Sequence[int]
) -> tuple[int, ...]:
    """Compute log ratios, smoothing both multinomials equally toward uniform so that low-count buckets are near 0."""
    scale = sum(target_counts) / max(sum(corpus_counts), 1)
    return tuple(
        round(
            _UNITS_PER_NAT
            * math.log(
                (target_count + _PSEUDO_COUNT) / (scale * corpus_count + _PSEUDO_COUNT)
            )
        )
        for target_count, corpus_count in zip(target_counts, corpus_counts)
    )


def _score(words: Column, ratios: Sequence[int]) -> Column:
    table = int_array_literal(ratios)
    buckets = len(ratios)
    unigrams = transform(words, lambda word: _bucket(buckets, word))
    bigrams = transform(
        drop_last(words, 1), lambda word, pos: _bucket(buckets, word, words[pos + 1])
    )
    total = aggregate(
        concat(unigrams, bigrams),
        lit(0).cast("long"),
        lambda acc, bucket: acc + table[bucket],
    )
    return total / (greatest(2.0 * size(words) - 1, lit(1.0)) * _UNITS_PER_NAT)


def _quantile(histogram: Sequence[tuple[float, int]], q: float) -> float:
    cumulative_counts = list(accumulate(count for _, count in histogram))
    return next(
        value
        for (value, _), total in zip(histogram, cumulative_counts)
        if total >= q * cumulative_counts[-1]
    )


def _sorted_trigram_hashes(words: Column) -> Column:
    """Pack each trigram's hash and position into a long, and sort so that equal hashes are adjacent."""

    def pack_trigram(word: Column, pos: Column) -> Column:
        return (
            shiftleft(F.hash(word, words[pos + 1], words[pos + 2]).cast("long"), 32)
            + pos
        )

    return sort_array(transform(drop_last(words, 2), pack_trigram))


def _repeated_words(words: Column, trigram_hashes: Column) -> Column:
    """Count words in repeated trigrams, comparing strings only where hashes repeat. O(n log n) in the worst case."""

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            array_join(F.slice(words, pos + 1, 3), " ").alias("words"),
            pos.alias("place"),
        )

    candidates = transform(
        _adjacent_duplicates(trigram_hashes, lambda packed: shiftright(packed, 32)),
        unpack_trigram,
    )
    repeated = let(
        sort_array(candidates),
        lambda trigrams: _adjacent_duplicates(
            trigrams, lambda trigram: trigram["words"]
        ),
    )
    positions = transform(
        repeated, lambda trigram: sequence(trigram["place"], trigram["place"] + 2)
    )
    return size(array_distinct(flatten(positions)))


def _adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        return key(element).isin(
            key(get(sorted_array, index - 1)), key(get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, is_duplicate)
