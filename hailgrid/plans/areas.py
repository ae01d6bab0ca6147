"""Demand areas derived from pickup data rather than from a zone file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hailgrid import city
from hailgrid.functions.planar import Box
from hailgrid.operators import density, hotspots
from hailgrid.operators.extents import compute_point_extent
from hailgrid.plans.cells import pickup_cube
from hailgrid.plans.layers import projected_points
from hailgrid.sources import tables
from hailgrid.workspace import materialize

# Root cell of the adaptive grid: a one-degree square around the city.
QUADTREE_ROOT = Box(-74.5, 40.0, -73.5, 41.0)


def hot_spot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent significant cells into connected space-time regions, each identified by its hottest cell."""
    grid = city.MONTH_GRID
    hot_cells = materialize(
        hotspots.gi_star(pickup_cube(spark, data_dir), grid)
        .filter(hotspots.is_hot())
        .selectExpr(
            "*", f"(bigint(x) * {grid.y.size} + y) * {grid.z.size} + z AS cell_id"
        )
    )
    return (
        density.label_cell_components(hot_cells, list(grid.axes), "cell_id")
        .groupBy("component")
        .agg(
            expr("min((-neighbor_sum, x, y, z)) AS peak"),
            expr("count(*) AS cells"),
            expr("sum(pickups) AS pickups"),
            expr("min(z) AS first_day"),
            expr("max(z) AS last_day"),
        )
        .select(
            "peak.x", "peak.y", "peak.z", "cells", "pickups", "first_day", "last_day"
        )
    )


def pickup_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense pickup clusters of arbitrary shape on a 50-metre grid, labelling the remaining cells as noise."""
    points = tables.load_study_points(spark, data_dir)
    return density.density_clusters(
        points, "point_id", side=50, least_points=5, one_in=5000
    )


def density_peak_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find demand areas by assigning each non-empty 100-metre cell to a density peak using hill climbing."""
    return density.peak_basins(tables.load_study_points(spark, data_dir), side=100)


def adaptive_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quadtree density map with small cells where pickups are dense and large cells where they are sparse."""
    points = tables.load_study_points(spark, data_dir)
    return density.adaptive_grid(
        points, QUADTREE_ROOT, least_points=20, one_in=1000, max_depth=14
    )


def kernel_density_surface(
    spark: SparkSession, data_dir: str, bandwidth: float = 400.0
) -> DataFrame:
    """Estimate kernel density on a 250 by 250 grid over the pickups' envelope. ``bandwidth`` is in metres, not pixels."""
    points = projected_points(spark, data_dir)
    return density.kernel_density(
        points, compute_point_extent(points).box, 250, bandwidth
    )
