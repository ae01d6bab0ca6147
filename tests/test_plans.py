"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import pytest

from hailgrid import city
from hailgrid.operators.grid import count_by_cell, neighbor_sums
from hailgrid.plans import analyst, cells, layers, proximity, zones
from hailgrid.sources import tables
from hailgrid.workspace import materialize
from tests.support.plans import get_physical_plan


def test_cube_reads_two_columns_parses_once_and_shuffles_once(spark, sample_dir):
    plan = get_physical_plan(
        count_by_cell(
            tables.load_timestamped_pickups(spark, sample_dir), city.MONTH_GRID
        )
    )
    assert "struct<pickup_time:string,pickup_point:string>" in plan
    assert plan.count("RLIKE") == 3
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_grid_bounds_are_pushed_down_to_typed_table_scan(spark, sample_dir):
    plan = get_physical_plan(
        count_by_cell(
            materialize(tables.load_pickup_locations(spark, sample_dir)), city.LOCATIONS
        )
    )
    assert "GreaterThanOrEqual(lon," in plan.split("PushedFilters")[1]


def test_nearest_landmark_with_few_landmarks_scans_once_without_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(proximity.nearest_landmark(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_neighbor_sums_avoid_join(spark, sample_dir):
    plan = get_physical_plan(
        neighbor_sums(cells.pickup_cube(spark, sample_dir), city.MONTH_GRID)
    )
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_top_hot_cells_avoid_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        cells.top_hot_cells(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "analysis",
    [
        zones.tag_trips_with_zones,
        proximity.pickups_near_footprints,
        layers.geometry_centroids,
        analyst.describe_trips,
    ],
)
def test_row_level_analyses_avoid_shuffles_nested_loops_and_python_udfs(
    spark, sample_dir, analysis
):
    plan = get_physical_plan(analysis(spark, sample_dir))
    assert not any(
        operator in plan
        for operator in (
            "Exchange hash",
            "Exchange Single",
            "NestedLoop",
            "Cartesian",
            "Python",
        )
    )


@pytest.mark.parametrize("analysis", [analyst.zone_counts, analyst.curb_demand_shares])
def test_spatial_joins_in_sql_are_equi_joins(spark, sample_dir, analysis):
    plan = get_physical_plan(analysis(spark, sample_dir))
    assert "Join [bucket" in plan and not any(
        operator in plan for operator in ("NestedLoop", "Cartesian", "Python")
    )
