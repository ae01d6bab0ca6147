"""The space-time permutation scan statistic (Kulldorff et al., 2005)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from hailgrid.operators.grid import Grid
from hailgrid.operators.lookup import Lookup, parallelism
from hailgrid.workspace import materialize, scratch_scope, create_small_df

_WINDOW = "x int, y int, reach int, first_day int, day_count int, pickups bigint, expected double, score double"
_CANDIDATES_PER_PASS = 20_000


def find_top_scan_windows(
    cube: DataFrame, grid: Grid, k: int, max_reach: int = 2, max_days: int = 7
) -> DataFrame:
    """Return the ``k`` highest-scoring non-overlapping windows of excess ``pickups`` in a materialized ``x, y, day`` cube.

    A window covers the locations within ``reach`` of a grid location for ``day_count`` days from ``first_day``.
    Its ``expected`` count comes from the spatial and temporal marginal totals, which adjusts for locations and days
    that are busy overall. Windows are selected greedily by descending score, collecting candidates in bounded batches.
    """
    selected = []
    with scratch_scope():
        windows = materialize(_score_excess_windows(cube, grid, max_reach, max_days))
        while len(selected) < k:
            non_overlapping = windows.filter(
                " AND ".join(["true", *map(_no_overlap_sql, selected)])
            )
            candidates = non_overlapping.orderBy(
                desc("score"), "reach", "day_count", "x", "y", "first_day"
            ).take(_CANDIDATES_PER_PASS)
            for window in candidates:
                if len(selected) < k and not any(
                    _windows_overlap(window, other) for other in selected
                ):
                    selected.append(window)
            if len(candidates) < _CANDIDATES_PER_PASS:
                break
    rows = [(rank, *window) for rank, window in enumerate(selected, start=1)]
    return create_small_df(cube.sparkSession, rows, f"place int, {_WINDOW}")


def _score_excess_windows(
    cube: DataFrame, grid: Grid, max_reach: int, max_days: int
) -> DataFrame:
    """Return the windows with more pickups than expected, with their log-likelihood ratio as ``score``."""
    spatial_keys = ["x", "y", "reach"]
    total = cube.selectExpr("coalesce(sum(pickups), 1)").first()[0]
    daily_window_counts = (
        cube.selectExpr("*", f"explode(sequence(0, {max_reach})) AS reach")
        .withColumn("x", expr("explode(sequence(x - reach, x + reach))"))
        .withColumn("y", expr("explode(sequence(y - reach, y + reach))"))
        .filter(grid.holds())
        .repartition(parallelism(cube.sparkSession), *spatial_keys)
        .groupBy(*spatial_keys, "day")
        .agg(expr("sum(pickups) AS pickups"))
        .withColumn(
            "on_all_days", F.sum("pickups").over(Window.partitionBy(*spatial_keys))
        )
    )
    daily_totals = cube.groupBy("day").agg(expr("sum(pickups) AS pickups"))
    period_totals = materialize(
        _aggregate_by_period(daily_totals, max_days).withColumnRenamed(
            "pickups", "everywhere"
        )
    )
    outside_count = f"({total}L - pickups)"
    score = f"pickups * ln(pickups / expected) + {outside_count} * ln({outside_count} / ({total}L - expected))"
    return (
        Lookup(period_totals, ["first_day", "day_count"])
        .join(_aggregate_by_period(daily_window_counts, max_days))
        # Use exact decimal products so that rounding cannot flag a window whose count equals its expected value.
        .filter(
            f"pickups::decimal(19) * {total}L > on_all_days::decimal(19) * everywhere"
        )
        .withColumn("expected", expr(f"double(on_all_days) * everywhere / {total}L"))
        .withColumn("score", expr(score))
        .select(*spatial_keys, "first_day", "day_count", "pickups", "expected", "score")
    )


def _aggregate_by_period(daily_counts: DataFrame, max_days: int) -> DataFrame:
    """Sum ``pickups`` over every period of ``day_count`` days starting at ``first_day``, omitting empty periods."""
    keys = daily_counts.drop("day", "pickups").columns
    period_sums = (
        f"named_struct('day_count', {day_count}, 'pickups', sum(pickups) FILTER (WHERE day < first_day + {day_count}))"
        for day_count in range(1, max_days + 1)
    )
    return (
        daily_counts.selectExpr(
            "*", f"explode(sequence(day - {max_days - 1}, day)) AS first_day"
        )
        .groupBy(*keys, "first_day")
        .agg(expr(f"array({', '.join(period_sums)}) AS periods"))
        .selectExpr(*keys, "first_day", "inline(periods)")
        .filter("pickups > 0")
    )


def _windows_overlap(a: Row, b: Row) -> bool:
    overlaps_spatially = max(abs(a.x - b.x), abs(a.y - b.y)) <= a.reach + b.reach
    return overlaps_spatially and -a.day_count < a.first_day - b.first_day < b.day_count


def _no_overlap_sql(window: Row) -> str:
    """Return a SQL predicate matching windows that do not overlap ``window``."""
    spatially_disjoint = (
        f"greatest(abs(x - {window.x}), abs(y - {window.y})) > reach + {window.reach}"
    )
    return f"({spatially_disjoint} OR first_day - {window.first_day} NOT BETWEEN 1 - day_count AND {window.day_count - 1})"
