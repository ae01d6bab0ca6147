"""Stages of the hot-cell analysis, from cell assignment to the CSV report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailgrid import city
from hailgrid.functions.planar import cells_adjacent
from hailgrid.operators import grid as grids
from hailgrid.operators import hotspots
from hailgrid.operators.ranking import add_global_row_number
from hailgrid.plans.cells import pickup_cube, top_hot_cells
from hailgrid.sources import delimited, tables
from hailgrid.workspace import resolve_output_path

GRID = city.MONTH_GRID


def pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cell to each parseable pickup, including those outside the grid bounds."""
    return grids.assign_cells(tables.load_timestamped_pickups(spark, data_dir), GRID)


def pickups_on_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups within the grid bounds."""
    return grids.points_on_grid(tables.load_timestamped_pickups(spark, data_dir), GRID)


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``pickups`` in each non-empty cell."""
    return grids.count_by_cell(tables.load_timestamped_pickups(spark, data_dir), GRID)


def grid_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pickup count over all cells, including empty ones."""
    return grids.grid_moments(cell_counts(spark, data_dir), GRID).select("grid_mean")


def grid_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of pickup counts over all cells, including empty ones."""
    return grids.grid_moments(cell_counts(spark, data_dir), GRID).select("grid_sd")


def cells_near_centre(
    spark: SparkSession, data_dir: str, cell: tuple[int, int, int] = city.CENTRAL_CELL
) -> DataFrame:
    """Flag whether each non-empty cell is ``adjacent`` to ``cell`` and therefore contributes to its score."""
    return cell_counts(spark, data_dir).withColumn(
        "adjacent", cells_adjacent(list(GRID.axes), cell)
    )


def neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each non-empty cell with every non-empty cell that contributes to its score."""
    return grids.neighbor_pairs(pickup_cube(spark, data_dir), GRID)


def neighbor_pairs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``neighbor_pairs`` with a global row number (``place``) assigned in day order."""
    return add_global_row_number(
        neighbor_pairs(spark, data_dir), ["z", "x", "y", "nz", "nx", "ny"]
    )


def block_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``neighbor_sum`` for each non-empty cell."""
    return grids.neighbor_sums(cell_counts(spark, data_dir), GRID)


def cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gi* ``score`` for each non-empty cell."""
    return hotspots.gi_star(pickup_cube(spark, data_dir), GRID).select(
        *GRID.axes, "score"
    )


def ranked_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty cell's rank (``place``) by descending score."""
    return add_global_row_number(
        block_totals(spark, data_dir), hotspots.hotspot_sort_order(GRID)
    ).select(*GRID.axes, "place")


def write_top_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 50 highest-scoring cells as CSV, overwriting existing output, and read the report back."""
    output = resolve_output_path(spark, output, "cells")
    delimited.write_report(
        top_hot_cells(spark, data_dir), output, ["place"], list(GRID.axes), "overwrite"
    )
    return delimited.read_report(spark, output, "x int, y int, z int")
