"""Tests for the space-time scan statistic against brute-force scoring of a small synthetic cube."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from hailgrid.operators import scan_statistic
from hailgrid.operators.grid import Axis, Grid
from tests.support.session import frame, collect_sorted_tuples


def select_greedy_top_k(cube: dict[tuple[int, int, int], int], k: int) -> list[tuple]:
    total, windows = sum(cube.values()), []
    for radius, duration, x, y, start_day in itertools.product(
        range(3), range(1, 8), range(-4, 2), range(4), range(-9, 12)
    ):
        in_area = {
            cell for cell in cube if max(abs(cell[0] - x), abs(cell[1] - y)) <= radius
        }
        in_period = {
            cell for cell in cube if start_day <= cell[2] < start_day + duration
        }
        area_total, period_total, observed = (
            sum(map(cube.get, cells))
            for cells in (in_area, in_period, in_area & in_period)
        )
        if observed * total > area_total * period_total:
            expected = area_total * period_total / total
            score = observed * math.log(observed / expected) + (
                total - observed
            ) * math.log((total - observed) / (total - expected))
            windows.append(
                (-score, radius, duration, x, y, start_day, observed, expected)
            )
    covered_cells, selected = set(), []
    for score, radius, duration, x, y, start_day, observed, expected in sorted(windows):
        axis_ranges = (
            range(x - radius, x + radius + 1),
            range(y - radius, y + radius + 1),
            range(start_day, start_day + duration),
        )
        if len(selected) < k and covered_cells.isdisjoint(
            cells := set(itertools.product(*axis_ranges))
        ):
            covered_cells |= cells
            selected.append(
                (
                    len(selected) + 1,
                    x,
                    y,
                    radius,
                    start_day,
                    duration,
                    observed,
                    *map(pytest.approx, (expected, -score)),
                )
            )
    return selected


@pytest.mark.parametrize(("k", "candidates"), [(5, 20_000), (500, 150)])
def test_top_scan_windows_match_brute_force(spark, monkeypatch, k, candidates):
    monkeypatch.setattr(scan_statistic, "_CANDIDATES_PER_PASS", candidates)
    rng = random.Random(6)
    cells = [
        (rng.randrange(-4, 2), rng.randrange(4), rng.randrange(-3, 12))
        for _ in range(70)
    ]
    cube = {cell: rng.choice([1, 1, 2, 30]) for cell in cells}
    df = frame(
        spark,
        "x int, y int, day int, pickups long",
        [(*cell, count) for cell, count in cube.items()],
    )
    assert collect_sorted_tuples(
        scan_statistic.find_top_scan_windows(df, Grid(1, Axis(-4, 1), Axis(0, 3)), k)
    ) == select_greedy_top_k(cube, k)
