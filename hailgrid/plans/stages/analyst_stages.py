"""Spark SQL versions of the pipeline stages. Each is also a working example of one registered SQL function."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hailgrid import city
from hailgrid.functions.sql import register_functions
from hailgrid.operators import grid as grids
from hailgrid.plans.cells import pickup_cube
from hailgrid.plans.stages.cell_stages import GRID, cell_counts
from hailgrid.plans.stages.field_stages import decimal_coordinates
from hailgrid.sources import tables


def _sql(
    spark: SparkSession,
    query: str,
    parameters: Mapping | None = None,
    **named_tables: DataFrame,
) -> DataFrame:
    register_functions(spark, GRID.step)
    return spark.sql(query, parameters, **named_tables)


def _evaluate_trip_expression(
    spark: SparkSession, data_dir: str, expression: str, **parameters: str
) -> DataFrame:
    query = f"SELECT trip_id, received_at, {expression} FROM {{trips}}"
    return _sql(
        spark, query, parameters, trips=tables.load(spark, data_dir, "cab_trips")
    )


def cell_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip row's ``x`` index using ``cell_x``."""
    return _evaluate_trip_expression(spark, data_dir, "cell_x(pickup_point) AS x")


def cell_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip row's ``y`` index using ``cell_y``."""
    return _evaluate_trip_expression(spark, data_dir, "cell_y(pickup_point) AS y")


def cell_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip row's ``z`` index using ``cell_z``."""
    return _evaluate_trip_expression(spark, data_dir, "cell_z(pickup_time) AS z")


def bare_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the parentheses from each trip row's pickup point using ``strip_parens``."""
    return _evaluate_trip_expression(
        spark, data_dir, "strip_parens(pickup_point) AS bare_point"
    )


def pickups_in_rectangle(
    spark: SparkSession, data_dir: str, rectangle: str = city.CENTRAL_RECTANGLE
) -> DataFrame:
    """Flag whether ``rectangle`` contains each trip row's pickup using ``rect_contains``."""
    return _evaluate_trip_expression(
        spark,
        data_dir,
        "rect_contains(:rectangle, pickup_point) AS in_box",
        rectangle=rectangle,
    )


def point_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each study point from its decimal coordinates using ``make_point``."""
    query = "SELECT point_id, point.* FROM (SELECT point_id, make_point(lon, lat) AS point FROM {points})"
    return _sql(spark, query, points=decimal_coordinates(spark, data_dir))


def cells_near_centre(
    spark: SparkSession, data_dir: str, cell: tuple[int, int, int] = city.CENTRAL_CELL
) -> DataFrame:
    """Flag whether each non-empty cell is adjacent to ``cell`` using ``cells_adjacent``."""
    query = "SELECT *, cells_adjacent(x, y, z, :x, :y, :z) AS adjacent FROM {cube}"
    return _sql(spark, query, dict(zip("xyz", cell)), cube=cell_counts(spark, data_dir))


def cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each non-empty cell's Gi* score using ``gi_star``."""
    cube = pickup_cube(spark, data_dir)
    neighbor_stats = grids.with_moments(
        grids.neighbor_sums(cube, GRID), grids.grid_moments(cube, GRID)
    )
    query = "SELECT x, y, z, gi_star(neighbor_sum, grid_mean, grid_sd, :cells, :block) AS score FROM {blocks}"
    return _sql(
        spark,
        query,
        {"cells": GRID.cells, "block": GRID.full_block},
        blocks=neighbor_stats,
    )
