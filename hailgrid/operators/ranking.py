"""Row numbering, top-k selection and deduplication without shuffling a whole table into one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hailgrid.functions.expressions import ColumnOrName
from hailgrid.workspace import materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID in the high bits.
_ROW_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str = "place"
) -> DataFrame:
    """Add a 1-based global row number sorted by ``order_by``, which should have no ties.

    Rows are range-partitioned and numbered within each partition. Only partition sizes are collected to the driver.
    """
    numbered = materialize(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    partition_id = f"int(shiftright(_id, {_ROW_BITS}))"
    partition_sizes = dict(numbered.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}] + (_id & {(1 << _ROW_BITS) - 1})"
    return numbered.selectExpr("* EXCEPT (_id)", f"{row_number} AS {output_column}")


def get_top_k_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with their 1-based rank in ``place``.

    Each task keeps only its local top ``k`` (per group) before the shuffle.
    """
    if not by:
        # The top k rows end up sorted in a single partition, so the generated ID is their row index.
        return (
            df.orderBy(*order_by)
            .limit(k)
            .selectExpr("*", "int(monotonically_increasing_id() + 1) AS place")
        )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k}")


def get_latest_versions(
    df: DataFrame,
    *extra_aggs: Column,
    key: str = "trip_id",
    version: str = "received_at",
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version`` and adding any ``extra_aggs``.

    Rows with the same key and version must be exact duplicates. Using an aggregation rather than a window lets
    partial aggregation reduce a skewed key to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (key, version)]
    latest_values = [
        expr(f"max_by({name}, {version}) AS {name}") for name in value_columns
    ]
    return df.groupBy(key).agg(
        expr(f"max({version}) AS {version}"), *latest_values, *extra_aggs
    )
