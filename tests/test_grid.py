"""Tests for grids and grid statistics against hand-written cases and dense NumPy arrays."""

from __future__ import annotations

import itertools
import math
from datetime import datetime

import numpy as np
import pytest

from hailgrid import city
from hailgrid.functions import clock
from hailgrid.functions.statistics import two_sided_p_value
from hailgrid.operators import hotspots
from hailgrid.operators.grid import (
    Axis,
    Grid,
    TimeAxis,
    count_by_cell,
    grid_moments,
    neighbor_pairs,
    neighbor_sums,
)
from tests.support.session import frame, collect_sorted_tuples

CUBE_SCHEMA = "x int, y int, z int, pickups long"


def make_small_grid(wraps: bool = False) -> Grid:
    return Grid(1.0, Axis(0, 4), Axis(0, 3), TimeAxis(0, 5, clock.day_of_month, wraps))


def test_count_by_cell_filters_on_cell_index_and_aggregates_across_months(spark):
    january = datetime(2012, 1, 5)
    february = datetime(2012, 2, 5)
    rows = [
        (january, -73.695, 40.51),
        (february, -73.695, 40.51),
        (january, -73.69, 40.51),
    ]
    points = frame(spark, "pickup_ts timestamp_ntz, lon double, lat double", rows)
    assert collect_sorted_tuples(count_by_cell(points, city.MONTH_GRID)) == [
        (-7370, 4050, 5, 2)
    ]
    assert city.MONTH_GRID.cells == 102_951


def test_moments_include_empty_cells(spark):
    cube = frame(spark, "x int, y int, pickups long", [(0, 0, 1), (1, 1, 3)])
    assert collect_sorted_tuples(
        grid_moments(cube, Grid(1.0, Axis(0, 1), Axis(0, 1)))
    ) == [(1.0, math.sqrt(1.5))]


def test_large_counts_do_not_overflow(spark):
    cube = frame(spark, CUBE_SCHEMA, [(1, 1, 1, 10**12), (1, 1, 2, 10**12)])
    top_cell = hotspots.hottest_cells(cube, make_small_grid(), k=1).first()
    assert (top_cell.z, top_cell.neighbor_sum) == (1, 2 * 10**12)
    assert math.isfinite(top_cell.score)


@pytest.mark.parametrize("wraps", [False, True])
def test_gi_star_matches_the_published_formula(spark, wraps):
    counts = np.random.default_rng(1).poisson(0.7, (5, 4, 6))
    cube = frame(
        spark,
        CUBE_SCHEMA,
        [(*cell, count) for cell, count in np.ndenumerate(counts) if count],
    )
    scored = hotspots.gi_star(
        cube, make_small_grid(wraps), include_empty=True, edge_correction=True
    ).collect()
    assert len(scored) == counts.size
    for row in scored:
        days = [z % 6 for z in range(row.z - 1, row.z + 2) if wraps or 0 <= z < 6]
        neighborhood = counts[
            max(row.x - 1, 0) : row.x + 2, max(row.y - 1, 0) : row.y + 2, days
        ]
        n, w = counts.size, neighborhood.size
        score = (neighborhood.sum() - w * counts.mean()) / (
            counts.std() * math.sqrt((n * w - w * w) / (n - 1))
        )
        assert (row.neighbors, row.neighbor_sum, row.score) == (
            w,
            neighborhood.sum(),
            pytest.approx(score),
        )
    summed_pairs = (
        neighbor_pairs(cube, make_small_grid(wraps))
        .groupBy("x", "y", "z")
        .sum("neighbor_pickups")
    )
    assert collect_sorted_tuples(summed_pairs) == collect_sorted_tuples(
        neighbor_sums(cube, make_small_grid(wraps)).drop("pickups")
    )


def test_ranking_excludes_empty_cells_and_breaks_ties_by_index(spark):
    cube = frame(spark, CUBE_SCHEMA, [(2, 0, 0, 4), (0, 0, 0, 4)])
    assert collect_sorted_tuples(
        hotspots.hottest_cells(cube, make_small_grid()), "place", "x", "neighbor_sum"
    ) == [(1, 0, 4), (2, 2, 4)]


def test_uniform_grid_has_null_scores_and_no_hotspots(spark):
    cube = frame(
        spark,
        CUBE_SCHEMA,
        [(*cell, 3) for cell in itertools.product(range(5), range(4), range(6))],
    )
    classified = hotspots.classify_hotspots(
        hotspots.gi_star(cube, make_small_grid()), 120
    )
    assert set(collect_sorted_tuples(classified, "score", "verdict")) == {
        (None, "neither")
    }


def test_p_values_match_the_error_function(spark):
    scores = [0.0, 1e-9, 0.014, 0.015, -0.3, 1.0, 1.96, -4.0, 8.88, 8.89, 20.0, 500.0]
    df = frame(spark, "score double", zip(scores)).select(
        "score", two_sided_p_value("score")
    )
    for score, p in df.collect():
        assert p == pytest.approx(
            math.erfc(abs(score) / math.sqrt(2)), rel=1e-12, abs=0
        )


def test_fdr_correction_uses_step_up_procedure(spark):
    # The p-values are 0.016, 0.021, 0.036 and 0.32. Of the first three, only 0.016 exceeds its Benjamini-Hochberg threshold.
    scored = frame(spark, "score double", zip([2.4, -2.3, 2.1, 1.0]))
    assert collect_sorted_tuples(hotspots.classify_hotspots(scored, 4)) == [
        (-2.3, "cold"),
        (1.0, "neither"),
        (2.1, "hot"),
        (2.4, "hot"),
    ]


def test_mann_kendall_classifies_trends(spark):
    cells = [
        (x, 0, z, count) for z in range(6) for x, count in enumerate((1 + z, 9 - z, 2))
    ]
    trends = hotspots.mann_kendall(frame(spark, CUBE_SCHEMA, cells), make_small_grid())
    assert collect_sorted_tuples(trends, "x", "trend_s", "trend") == [
        (0, 15, "rising"),
        (1, -15, "falling"),
        (2, 0, "none"),
    ]


def test_invalid_axes_are_rejected():
    with pytest.raises(ValueError):
        Axis(1, 0)
    with pytest.raises(ValueError):
        TimeAxis(0, 1, clock.hour_of_week, wraps=True)
