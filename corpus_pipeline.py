"""A five-stage pipeline that converts raw documents to token ids.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``
and ``benchmark`` tables. Every stage but the last preserves the columns of ``docs``, and all accept empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from hailgrid.llm import bpe
from hailgrid.llm.decontamination import find_contamination
from hailgrid.llm.documents import (
    load,
    alias_input_columns,
    use_small_batches,
    restore_input_columns,
)
from hailgrid.llm.language_id import fit_language_model, identify_languages
from hailgrid.llm.line_dedup import remove_repeated_chunks
from hailgrid.llm.near_dedup import drop_near_duplicates
from hailgrid.llm.shingles import Similarity
from hailgrid.llm.word_tokenizer import load_tokenizer
from hailgrid.workspace import materialize, release, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` column and drop documents whose language is ambiguous.

    Null texts and texts with no letters are dropped. A null ``lang`` only excludes a row from training, but if no
    rows are labelled, the model has no languages and every document is dropped.
    """
    use_small_batches(spark)
    classified_df = identify_languages(
        alias_input_columns(docs), fit_language_model(docs)
    )
    return restore_input_columns(docs, classified_df.filter("NOT ambiguous"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    is_changed = col("n_removed_chunks") > 0
    deduped_df = remove_repeated_chunks(alias_input_columns(docs)).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return restore_input_columns(docs, deduped_df)
    n_chars = when(is_changed, length("text")).otherwise(
        deduped_df[docs.columns.index("n_chars")]
    )
    return restore_input_columns(docs, deduped_df, n_chars=n_chars)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of texts that share 80% of their five-word shingles. Texts with no words are kept."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, at a threshold of 5% of their words. Texts with no words are kept."""
    use_small_batches(spark)
    flagged_df = find_contamination(
        alias_input_columns(docs), load(spark, sf_dir, "benchmark")
    )
    return restore_input_columns(docs, flagged_df.filter("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, token ``ids`` and ``decoded`` text per row. Null text is treated as empty."""
    use_small_batches(spark)
    tokenizer = load_tokenizer()
    # Materialize the ids so each task needs only one Python worker. A second would hold memory through all later jobs.
    decoded_df = bpe.decode(
        materialize(bpe.encode(docs, tokenizer).drop("id_bytes")), tokenizer
    )
    return decoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is stored as Parquet until the next stage has read it."""
    docs, previous_dfs = load(spark, sf_dir), []
    for _, stage in STAGES:
        with scratch_scope() as materialize_result:
            docs = materialize_result(stage(spark, docs, sf_dir))
        release(*previous_dfs)
        previous_dfs = [docs]
    return docs


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), options.data_dir
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
