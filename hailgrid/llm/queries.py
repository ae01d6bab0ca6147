"""Queries that run each corpus operator with its production settings, as functions of ``(spark, data_dir)``.

Each query reads all of ``documents`` and returns one row per document. Long outputs are reduced to digests so that
runs are cheap to compare; call the operators directly for texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from hailgrid.llm import bpe
from hailgrid.llm.decontamination import find_contamination
from hailgrid.llm.documents import load, text_bytes, use_small_batches
from hailgrid.llm.language_id import fit_language_model, identify_languages
from hailgrid.llm.line_dedup import remove_repeated_chunks
from hailgrid.llm.near_dedup import find_near_duplicate_clusters
from hailgrid.llm.quality import (
    assess_quality,
    fit_quality_model,
    select_trusted_documents,
)
from hailgrid.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    build_training_tokens,
)
from hailgrid.llm.sharding import assign_shards
from hailgrid.llm.shingles import Similarity
from hailgrid.llm.substring_dedup import remove_repeated_substrings
from hailgrid.llm.token_counts import count_tokens
from hailgrid.llm.word_tokenizer import load_tokenizer

CONTEXT_TOKENS = 2048


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language. A quarter of the documents are ``held_out`` from training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = load(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, and report how much was removed from each text."""
    return remove_repeated_chunks(_load_texts(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count for each regex, a digest of those matches, and all ``spans``, including the model's."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = _load_texts(spark, data_dir)
    return find_secrets(docs, fit_secret_model(build_training_tokens(docs))).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != "random")),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans("random"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's quality metrics and flags, using the documents approved in ``labels`` as the trusted set."""
    docs = _load_texts(spark, data_dir)
    model = fit_quality_model(
        select_trusted_documents(docs, load(spark, data_dir, "labels")), docs
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assess_quality(docs, model).select(
        "doc_id", *metric_cols, "base_failed", "kept", "score"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each text is covered by 100-byte substrings seen earlier, with a digest of the remainder."""
    return remove_repeated_substrings(_load_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count, with digests of the token ids and of the decoded text."""
    use_small_batches(spark)
    tokenizer = load_tokenizer()
    encoded = bpe.encode(_load_texts(spark, data_dir), tokenizer)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    hashed = encoded.select(
        "doc_id", "ids", n_tokens, sha2("id_bytes", 256).alias("ids_sha256")
    )
    decoded = bpe.decode(hashed, tokenizer)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster texts whose three-word shingles have a Jaccard similarity of at least 85%."""
    return find_near_duplicate_clusters(
        _load_texts(spark, data_dir), Similarity(words=3, percent=85)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 byte-balanced shards. Adding shards requires recomputing the layout."""
    docs = _load_texts(spark, data_dir).withColumn("text_crc32", crc32(text_bytes()))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, shards=16).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts = count_tokens(_load_texts(spark, data_dir), load_tokenizer())
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each text that overlap a ``benchmark`` item, with a digest of the matched item ids."""
    return find_contamination(
        _load_texts(spark, data_dir), load(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).select("doc_id", "text")
