"""Local statistics on a cube: Getis-Ord Gi*, its significance, local Moran's I and Mann-Kendall trends.

These operators scan the cube more than once, so it should be a stored or materialized table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, try_divide, when

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.statistics import (
    SIGNIFICANT_SCORE,
    gi_star_score,
    two_sided_p_value,
)
from hailgrid.operators.grid import (
    Grid,
    fill_empty_cells,
    grid_moments,
    neighbor_sums,
    with_moments,
)
from hailgrid.operators.lookup import parallelism
from hailgrid.operators.ranking import get_top_k_rows, add_global_row_number


def gi_star(
    cube: DataFrame,
    grid: Grid,
    by: Sequence[str] = (),
    value: str = "pickups",
    include_empty: bool = False,
    edge_correction: bool = False,
) -> DataFrame:
    """Add ``neighbor_sum``, the neighbourhood size ``neighbors`` and the Gi* ``score`` to each cell.

    By default, only non-empty cells are scored and every neighbourhood is assumed to be full size, which
    underestimates scores at the boundary. ``include_empty`` scores all cells, and ``edge_correction`` uses the
    actual size of each neighbourhood.
    """
    cells = fill_empty_cells(cube, grid, by, value) if include_empty else cube
    sums = neighbor_sums(cells, grid, by, value)
    return (
        with_moments(sums, grid_moments(cube, grid, by, value), by)
        .withColumn(
            "neighbors", grid.block_size() if edge_correction else lit(grid.full_block)
        )
        .withColumn(
            "score",
            gi_star_score(
                "neighbor_sum", "grid_mean", "grid_sd", grid.cells, "neighbors"
            ),
        )
        .drop("grid_mean", "grid_sd")
    )


def is_hot() -> Column:
    """Return a predicate that checks whether ``score`` is significantly high. Null scores evaluate to false."""
    return expr(f"coalesce(score >= {sql_double(SIGNIFICANT_SCORE)}, false)")


def hotspot_sort_order(grid: Grid) -> list[Column | str]:
    """Return sort keys for descending uncorrected score, breaking ties by ascending cell index.

    Sorts on the integer ``neighbor_sum`` rather than the floating-point score.
    """
    return [desc("neighbor_sum"), *grid.axes]


def hottest_cells(
    cube: DataFrame,
    grid: Grid,
    k: int = 50,
    by: Sequence[str] = (),
    value: str = "pickups",
) -> DataFrame:
    """Return the top ``k`` non-empty cells by Gi*, with ``place``, indexes, value, ``neighbor_sum`` and ``score``."""
    top_cells = get_top_k_rows(
        gi_star(cube, grid, by, value), hotspot_sort_order(grid), k, by
    )
    return top_cells.select(*by, "place", *grid.axes, value, "neighbor_sum", "score")


def classify_hotspots(
    scored: DataFrame, num_tests: int, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Add a ``verdict`` (hot, cold or neither) using the Benjamini-Hochberg procedure for ``num_tests`` tests."""
    fdr = sql_double(false_discovery_rate)
    candidates = scored.select(
        F.abs("score").alias("strength"), two_sided_p_value("score").alias("p")
    )
    ranked = add_global_row_number(candidates.filter(f"p <= {fdr}"), [desc("strength")])
    score_threshold = (
        ranked.filter(f"p <= {fdr} * place / {num_tests}")
        .selectExpr("min(strength)")
        .scalar()
    )
    label = expr("if(score > 0, 'hot', 'cold')")
    return scored.withColumn(
        "verdict", when(F.abs("score") >= score_threshold, label).otherwise("neither")
    )


def local_moran(cube: DataFrame, grid: Grid) -> DataFrame:
    """Compute local Moran's I (Anselin, 1995) for every cell, using the mean of its neighbours.

    ``neighbor_lag`` is the spatial lag: the neighbours' mean deviation from the grid mean. ``quadrant`` labels
    the cell, then its neighbours, as high or low: HH and LL are clusters, HL and LH are outliers.
    """
    cells = neighbor_sums(fill_empty_cells(cube, grid), grid)
    neighbor_mean = try_divide(expr("neighbor_sum - pickups"), grid.block_size() - 1)
    return (
        with_moments(cells, grid_moments(cube, grid))
        .withColumn("neighbor_lag", neighbor_mean - col("grid_mean"))
        .selectExpr(
            *grid.axes,
            "pickups",
            "neighbor_lag",
            "try_divide((pickups - grid_mean) * neighbor_lag, grid_sd * grid_sd) AS local_i",
            "if(pickups > grid_mean, 'H', 'L') || if(neighbor_lag > 0, 'H', 'L') AS quadrant",
        )
    )


def time_series(cube: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per non-empty location, with total ``pickups`` and a ``series`` of counts per time step."""
    return (
        cube.repartition(parallelism(cube.sparkSession), "x", "y")
        .groupBy("x", "y")
        .agg(
            expr("sum(pickups) AS total"),
            expr("map_from_entries(collect_list((z, pickups))) AS counts"),
        )
        .selectExpr(
            "x",
            "y",
            "total AS pickups",
            f"transform(sequence({grid.z.first}, {grid.z.last}), z -> coalesce(counts[z], 0)) AS series",
        )
    )


def mann_kendall(cube: DataFrame, grid: Grid) -> DataFrame:
    """Test each non-empty location for a monotonic trend along the time axis, with correction for ties.

    Returns the statistic ``trend_s``, its z-score ``trend_z``, and ``trend``: rising, falling or none.
    """
    num_steps = grid.z.size
    sign_sum = "aggregate(slice(series, 1, i), 0, (s, earlier) -> s + int(signum(later - earlier)))"
    tie_counts = "transform(array_distinct(series), level -> bigint(size(series) - size(array_remove(series, level))))"
    tie_correction = (
        f"aggregate({tie_counts}, 0L, (total, t) -> total + t * (t - 1) * (2 * t + 5))"
    )
    critical_value = sql_double(SIGNIFICANT_SCORE)
    return (
        time_series(cube, grid)
        .selectExpr(
            "* EXCEPT (series)",
            f"aggregate(transform(series, (later, i) -> {sign_sum}), 0, (total, s) -> total + s) AS trend_s",
            f"({num_steps * (num_steps - 1) * (2 * num_steps + 5)}L - {tie_correction}) / 18D AS variance",
        )
        .selectExpr(
            "* EXCEPT (variance)",
            "if(trend_s = 0, 0D, (trend_s - signum(trend_s)) / sqrt(variance)) AS trend_z",
        )
        .selectExpr(
            "*",
            f"if(abs(trend_z) < {critical_value}, 'none', if(trend_z > 0, 'rising', 'falling')) AS trend",
        )
    )
