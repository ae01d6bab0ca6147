"""Column conventions and sampling and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from hailgrid.operators.lookup import fits_broadcast, parallelism, row_bytes

# Composite key that identifies a document and defines corpus order. Both columns are non-null.
DOC_KEY = ["_id", "_variant"]

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Memory needed to build and send a broadcast hash table, as a multiple of the size of its rows.
_BROADCAST_OVERHEAD = 3
_MAX_SKEWED_KEYS = 10_000
_ROWS_PER_SALT = 200


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the ``documents``, ``labels`` (doc_id, quality, toxic) or ``benchmark`` (item_id, text) table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    Spark's 64 MB default uses hundreds of megabytes of off-heap memory, which executors and workers do not release.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "2m")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def alias_input_columns(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Add ``extra_cols`` and alias all input columns except ``doc_id`` and ``text`` to avoid name collisions."""
    return docs.select("*", *extra_cols.values()).toDF(
        *_internal_column_names(docs), *extra_cols
    )


def with_doc_key(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Apply ``alias_input_columns`` and add the ``DOC_KEY`` columns."""
    non_null_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return alias_input_columns(
        docs, **extra_cols, _id=non_null_id, _variant=xxhash64("text")
    )


def restore_input_columns(
    docs: DataFrame, rows: DataFrame, **results: Column
) -> DataFrame:
    """Restore the input columns on ``rows``, which derives from ``alias_input_columns(docs)``, and add ``results``."""
    overwritten = {name.lower() for name in docs.columns} & results.keys()
    input_cols = (
        (
            results[name.lower()].alias(name.lower())
            if name.lower() in overwritten
            else col(internal_name).alias(name)
        )
        for name, internal_name in zip(docs.columns, _internal_column_names(docs))
    )
    return rows.select(
        *input_cols,
        *(
            value.alias(name)
            for name, value in results.items()
            if name not in overwritten
        ),
    )


def with_struct_fields(
    docs: DataFrame, struct_col: Column, rows: DataFrame | None = None
) -> DataFrame:
    """Add each field of ``struct_col`` to the documents. The struct is computed from ``text``, or from ``rows``.

    The struct is wrapped in a generator expression so the optimizer does not recompute it for each downstream filter.
    """
    rows = (rows or alias_input_columns(docs)).withColumn(
        "_result", explode(array(struct_col))
    )
    fields = rows.schema["_result"].dataType.names
    return restore_input_columns(
        docs, rows, **{name: col("_result")[name] for name in fields}
    )


def _internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"_input_{index}"
        for index, name in enumerate(docs.columns)
    ]


def uniform_hash(*columns: str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows. Only about twice that many rows are sorted."""
    row_hash = uniform_hash(*rows.columns)
    return (
        rows.filter(row_hash * rows.count() < 2 * max_rows)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def join_sparse(rows: DataFrame, annotations_df: DataFrame, how: str) -> DataFrame:
    """Join keyed documents to the materialized ``annotations_df``, which has at most one row per ``DOC_KEY``.

    Measures the annotations and broadcasts them if they fit, which avoids shuffling the texts. Otherwise both sides
    are shuffled for a sort-merge join.
    """
    size_bytes = annotations_df.selectExpr(
        f"coalesce(sum({row_bytes(annotations_df)}), 0)"
    ).first()[0]
    can_broadcast = fits_broadcast(
        annotations_df.sparkSession, _BROADCAST_OVERHEAD * size_bytes
    )
    return rows.join(
        annotations_df.hint("broadcast" if can_broadcast else "merge"), DOC_KEY, how
    )


def salted_join(
    rows: DataFrame,
    key_counts: DataFrame,
    join_key: str,
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join ``rows`` to a materialized table that has one row per ``join_key`` with that key's row ``count``.

    Rows with the 10,000 most frequent keys are salted by hashing the ``spread`` columns, so an unsalted key accounts
    for at most one row in 10,000. ``how`` must be inner or left.
    """
    num_salts = least(
        ceil(col("count") / _ROWS_PER_SALT), lit(4 * parallelism(rows.sparkSession))
    )
    skewed_keys = (
        key_counts.filter(col("count") > _ROWS_PER_SALT)
        .groupBy(xxhash64(join_key).alias("_busy"))
        .agg(F.max("count").alias("count"))
        .orderBy(desc("count"), "_busy")
        .limit(_MAX_SKEWED_KEYS)
        .select("_busy", num_salts.cast("int").alias("_salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_busy", xxhash64(join_key)).join(
            broadcast(skewed_keys), "_busy", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    salts_per_key = coalesce("_salts", lit(1))
    left = add_salt(rows, pmod(xxhash64(*spread), salts_per_key).cast("int"))
    right = add_salt(key_counts, explode(sequence(lit(0), salts_per_key - 1)))
    return left.join(right.hint("merge"), [join_key, "_salt"], how).drop("_salt")
