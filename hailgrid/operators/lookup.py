"""Skew-resistant equi-joins using broadcasting or key salting."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from hailgrid.functions.expressions import sql_double
from hailgrid.workspace import materialize

BROADCAST_BYTES_CONF = "spark.hailgrid.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

MIN_PAIRS_PER_TASK_CONF = "spark.hailgrid.minPairsPerTask"
DEFAULT_MIN_PAIRS_PER_TASK = 1_000_000

_SALT_COLUMNS = ["_left_salt", "_right_salt"]


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that are compute-heavy relative to their input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(spark: SparkSession, size_bytes: float) -> bool:
    """Check whether a table's measured size is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def row_bytes(rows: DataFrame) -> str:
    """Build a SQL expression that estimates a row's size in a hash table, in bytes."""
    return " + ".join(
        [
            "16L",
            *(_value_bytes(f"`{field.name}`", field.dataType) for field in rows.schema),
        ]
    )


def _value_bytes(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(_value_bytes(f"{value}.`{f.name}`", f.dataType) for f in data_type),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _value_bytes("element", data_type.elementType)
        return f"24 + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_bytes}), 0)"
    return "8"


class Lookup:
    """A lookup table to join on ``keys`` with inputs that may be much larger and heavily skewed.

    The table size is measured up front, unless ``size_bytes`` gives an upper bound. If it fits within
    ``spark.hailgrid.broadcastBytes``, the table is broadcast and the probe side is not shuffled. Otherwise both
    sides are shuffled, and each skewed key is salted in proportion to its share of the row pairs. AQE skew
    handling can't do this because it considers partition size in bytes, not join output cardinality.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], size_bytes: float | None = None
    ):
        self.rows = rows
        self.keys = list(keys)
        if size_bytes is None:
            size_bytes = rows.selectExpr(
                f"coalesce(sum({row_bytes(rows)}), 0)"
            ).first()[0]
        self.is_small = fits_broadcast(rows.sparkSession, size_bytes)

    def join(
        self, probe_df: DataFrame, condition: Column | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join ``probe_df`` (the left side) to the lookup table; ``how`` is inner, left, left_semi or left_anti.

        The join keys must be the only columns the two sides share. ``condition`` may reference both sides.
        """
        if self.is_small:
            return _join(
                probe_df, self.rows.hint("broadcast"), self.keys, condition, how
            )
        probe_df = materialize(probe_df)
        lookup_df = materialize(self.rows)
        splits = broadcast(
            _skewed_key_splits(
                probe_df, lookup_df, self.keys, split_right=how == "inner"
            )
        )
        left, right = _salt_both_sides(
            probe_df,
            lookup_df,
            self.keys,
            lambda df: _join(df, splits, self.keys, None, "left"),
        )
        return _join(
            left, right.hint("merge"), self.keys + _SALT_COLUMNS, condition, how
        ).drop(*_SALT_COLUMNS)


def salted_cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], bucket_size: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames with salting to limit group size, for operations cheaper than a pairwise join.

    Each key's rows are hashed into salt buckets of about ``bucket_size`` rows. Every combination of a left and
    a right bucket forms one group.
    """
    left = materialize(left)
    right = materialize(right)
    bucket_counts = (
        f"greatest(ceil({side}_rows / {bucket_size}), 1) AS {side}_parts"
        for side in ("_left", "_right")
    )
    skewed_keys = _rows_per_key(left, right, keys).where(
        f"greatest(_left_rows, _right_rows) > {bucket_size}"
    )
    splits = Lookup(materialize(skewed_keys.selectExpr(*keys, *bucket_counts)), keys)
    left, right = _salt_both_sides(
        left, right, keys, lambda df: splits.join(df, how="left")
    )
    return left.groupBy(*keys, *_SALT_COLUMNS).cogroup(
        right.groupBy(*keys, *_SALT_COLUMNS)
    )


def _skewed_key_splits(
    left: DataFrame, right: DataFrame, keys: Sequence[str], split_right: bool
) -> DataFrame:
    """Compute the number of salt buckets on each side for every skewed key.

    A key is skewed if it accounts for more than ``1 / target_tasks`` of the total join cost, so there are fewer
    than ``target_tasks`` such keys and the result is safe to broadcast.
    """
    spark = left.sparkSession
    target_tasks = 4 * parallelism(spark)
    min_pairs = int(
        spark.conf.get(MIN_PAIRS_PER_TASK_CONF, str(DEFAULT_MIN_PAIRS_PER_TASK))
    )
    key_counts = materialize(_rows_per_key(left, right, keys))
    join_cost = "(_left_rows + 1D) * (_right_rows + 1D)"
    cost_per_task = key_counts.selectExpr(
        f"greatest(sum({join_cost}) / {target_tasks}, {min_pairs})"
    ).first()[0]
    # Equal bucket sizes on both sides minimise replication. An outer join must not replicate its left side.
    balanced_left_buckets = (
        "least(_parts, ceil(sqrt(_parts * (_left_rows + 1D) / (_right_rows + 1D))))"
    )
    return (
        key_counts.selectExpr(
            "*", f"ceil({join_cost} / {sql_double(cost_per_task)}) AS _parts"
        )
        .where("_parts > 1")
        .selectExpr(
            "*", f"{balanced_left_buckets if split_right else '_parts'} AS _left_parts"
        )
        .selectExpr(*keys, "_left_parts", "ceil(_parts / _left_parts) AS _right_parts")
    )


def _rows_per_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    combined = left.selectExpr(*keys, "true AS _is_left").unionByName(
        right.selectExpr(*keys, "false AS _is_left")
    )
    count_exprs = [
        expr("count_if(_is_left) AS _left_rows"),
        expr("count_if(NOT _is_left) AS _right_rows"),
    ]
    return combined.groupBy(*keys).agg(*count_exprs)


def _salt_both_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    with_splits: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a salt bucket on its own side and replicate it across the other side's buckets.

    Both inputs must be file-backed. The partition count is fixed so that AQE doesn't coalesce the small
    partitions and undo the salting.
    """

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Hashing the file name and row index separates even exact duplicates and, unlike rand(), is
        # deterministic across task retries.
        hashed = df.selectExpr(
            "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS _spread"
        )
        # Rows with a null join key never match, so they can go to any partition.
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        salted = with_splits(hashed).selectExpr(
            *(f"`{name}`" for name in df.columns),
            f"if({has_null_key}, _spread, pmod(_spread, coalesce({side}_parts, 1))) AS {side}_salt",
            f"explode(sequence(0, coalesce({other_side}_parts, 1) - 1)) AS {other_side}_salt",
        )
        return salted.repartition(parallelism(df.sparkSession), *keys, *_SALT_COLUMNS)

    return add_salt(left, "_left", "_right"), add_salt(right, "_right", "_left")


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    condition: Column | None,
    how: str,
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    on = expr(" AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items()))
    joined = left.join(
        right.withColumnsRenamed(key_aliases),
        on if condition is None else on & condition,
        how,
    )
    return joined.drop(*key_aliases.values())
