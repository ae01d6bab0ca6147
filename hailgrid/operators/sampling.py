"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, xxhash64

from hailgrid.operators.lookup import Lookup
from hailgrid.workspace import materialize


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    one_in: int,
    seed: int = 0,
    rows_per_lot: int = 1_000_000,
) -> DataFrame:
    """Sample exactly ``k = ceil(c / one_in)`` rows from each stratum of ``c`` rows, adding ``weight = c / k``.

    Rows are selected by a hash of their unique ``key``, so the sample is reproducible. To avoid sorting an entire
    stratum, it is hashed into buckets of roughly ``rows_per_lot`` rows at most. The bucket sizes determine each
    bucket's quota, and only buckets that contribute rows are ranked. The ``strata`` columns must not contain nulls.
    """
    columns = df.columns
    df = materialize(df.withColumn("_ticket", xxhash64(key, lit(seed))))
    stratum_sizes = materialize(df.groupBy(*strata).agg(expr("count(*) AS _size")))
    bucketed = (
        Lookup(stratum_sizes, strata)
        .join(df)
        .selectExpr("*", f"pmod(_ticket, ceil(_size / {rows_per_lot})) AS _lot")
    )
    sample_size = f"((_size + {one_in - 1}) div {one_in})"
    preceding_count = F.sum("count").over(
        Window.partitionBy(*strata).orderBy("_lot")
    ) - col("count")
    bucket_quotas = materialize(
        bucketed.groupBy(*strata, "_size", "_lot")
        .count()
        .select(*strata, "_lot", (expr(sample_size) - preceding_count).alias("_wanted"))
        .filter("_wanted > 0")
    )
    return (
        Lookup(bucket_quotas, [*strata, "_lot"])
        .join(bucketed)
        .withColumn(
            "_turn",
            row_number().over(
                Window.partitionBy(*strata, "_lot").orderBy("_ticket", key)
            ),
        )
        .filter("_turn <= _wanted")
        .selectExpr(*columns, f"_size / {sample_size} AS weight")
    )
