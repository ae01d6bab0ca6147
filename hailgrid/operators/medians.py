"""Per-group geometric medians with a guaranteed error bound."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.planar import distance
from hailgrid.operators.lookup import Lookup, parallelism
from hailgrid.workspace import materialize, release, scratch_scope

_SECTORS_BY_ATTEMPT = (64, 96, 128, 256, 512)

# Stopping criteria for the per-group solver: the iteration limit and the gradient norm per unit weight.
_MAX_ITERATIONS = 20_000
_GRADIENT_TOLERANCE = 2e-5

# Precision limit of map coordinates stored as doubles, in metres.
_RESOLUTION = 1e-8


def geometric_medians(
    points: DataFrame, group_col: str, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the geometric median of each group's ``x, y`` positions, weighted by the point count ``weight``.

    Returns each group's number of ``points``, its median ``cx, cy`` and the ``total`` distance to that median.

    To avoid collecting a group's points in one task, they are aggregated into a polar grid around an initial
    estimate, and the median is computed from the few thousand cell centroids. Aggregation can only reduce the
    total distance, so the aggregated optimum is a lower bound. One exact pass then verifies that the total is
    within ``tolerance`` of that bound. The rare groups that fail are retried on a finer grid around their latest
    estimate.
    """
    converged = expr(
        f"total <= lower_bound * {sql_double(1 + tolerance)} + points * {sql_double(_RESOLUTION)}"
    )
    with scratch_scope() as keep_result:
        points, results = materialize(points.select(group_col, "x", "y", "weight")), []
        estimates = materialize(
            points.groupBy(group_col).agg(
                *(expr(f"{_weighted_mean_sql(axis)} AS c{axis}") for axis in "xy")
            )
        )
        for num_sectors in _SECTORS_BY_ATTEMPT:
            medians = materialize(
                _medians_of_cells(
                    Lookup(estimates, [group_col]).join(points), group_col, num_sectors
                )
            )
            totals = materialize(
                Lookup(medians, [group_col])
                .join(points)
                .groupBy(group_col, "cx", "cy", "lower_bound")
                .agg(
                    expr("sum(weight) AS points"),
                    F.sum(col("weight") * distance()).alias("total"),
                )
            )
            results.append(
                totals.filter(converged).select(
                    group_col, "points", "cx", "cy", "total"
                )
            )
            estimates = totals.filter(~converged).select(group_col, "cx", "cy")
            if estimates.isEmpty():
                return keep_result(reduce(DataFrame.unionByName, results))
            previous_points, points = points, materialize(
                Lookup(estimates, [group_col]).join(points, how="left_semi")
            )
            release(previous_points)
    raise ArithmeticError(
        f"Could not prove every median to within {tolerance}; allow a larger tolerance"
    )


def _weighted_mean_sql(axis: str) -> str:
    """Build a SQL expression for the weighted mean, clamped so the mean of identical coordinates is exact."""
    return (
        f"least(greatest(sum(weight * {axis}) / sum(weight), min({axis})), max({axis}))"
    )


def _medians_of_cells(points: DataFrame, group_col: str, num_sectors: int) -> DataFrame:
    """Estimate each group's median on a log-polar grid of roughly square cells centred on ``cx, cy``."""
    sector_angle = sql_double(2 * math.pi / num_sectors)
    ring = expr(
        f"floor(ln(greatest(hypot(x - cx, y - cy), 1e-9)) / {sector_angle}) AS ring"
    )
    sector = expr(f"floor(atan2(y - cy, x - cx) / {sector_angle}) AS sector")
    means = [expr(f"{_weighted_mean_sql(axis)} AS {axis}") for axis in "xy"]
    group_type = points.schema[group_col].dataType.simpleString()
    return (
        points.groupBy(group_col, ring, sector)
        .agg(expr("double(sum(weight)) AS mass"), *means)
        .repartition(parallelism(points.sparkSession), group_col)
        .groupBy(group_col)
        .applyInArrow(
            _solve_group,
            f"{group_col} {group_type}, cx double, cy double, lower_bound double",
        )
    )


def _solve_group(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by([("ring", "ascending"), ("sector", "ascending")])
    centroids = cells["x"].to_numpy() + 1j * cells["y"].to_numpy()
    offset, lower_bound = _weighted_median(
        centroids - centroids[0], cells["mass"].to_numpy()
    )
    median = centroids[0] + offset
    group_key = {cells.column_names[0]: cells.column(0).slice(0, 1)}
    return pa.table(
        group_key
        | {"cx": [median.real], "cy": [median.imag], "lower_bound": [lower_bound]}
    )


def _weighted_median(points: np.ndarray, weights: np.ndarray) -> tuple[complex, float]:
    """Return the weighted geometric median and a lower bound on the minimum total distance.

    Points are encoded as complex numbers. Uses Weiszfeld's algorithm with the Vardi and Zhang (2000)
    modification for an estimate that coincides with an input point.
    """
    total_weight = weights.sum()

    def take_step(estimate: complex) -> tuple[complex, float]:
        """Return the next estimate and the gradient norm per unit weight at the current one."""
        distances = np.abs(points - estimate)
        scaled_weights = np.divide(
            weights, distances, out=np.zeros_like(distances), where=distances > 0
        )
        direction = (scaled_weights * (points - estimate)).sum()
        grad_norm = max(abs(direction) - weights[distances == 0].sum(), 0.0)
        return (
            estimate + direction * grad_norm / abs(direction) / scaled_weights.sum()
            if grad_norm
            else estimate
        ), grad_norm / total_weight

    estimate = (points * weights).sum() / total_weight
    for iteration in range(_MAX_ITERATIONS):
        # Convergence is slow when the median is one of the input points, so test the nearest point directly.
        if iteration % 8 == 0:
            nearest = points[np.abs(points - estimate).argmin()]
            if take_step(nearest)[1] <= _GRADIENT_TOLERANCE:
                estimate = nearest
        next_estimate, grad_norm = take_step(estimate)
        if grad_norm <= _GRADIENT_TOLERANCE:
            break
        estimate = next_estimate
    # The bound holds because the objective is convex and the true median is at most
    # 2 * total_distance / total_weight from the estimate.
    total_distance = (weights * np.abs(points - estimate)).sum()
    return estimate, total_distance * (1 - 2 * take_step(estimate)[1])
