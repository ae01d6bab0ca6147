"""Tests that spatial partitions cover each point once, are balanced, and co-partition points with landmark circles."""

from __future__ import annotations

import numpy as np
import pytest

from hailgrid.operators.layout import balanced_layout
from hailgrid.plans.layers import (
    copartition_landmark_circles,
    projected_points,
    spatial_partition_layout,
)
from hailgrid.plans.stages import study_stages
from tests.support.compare import (
    pairwise_distances,
    load_landmark_centroids,
    load_study_points,
)
from tests.support.session import frame, collect_sorted_tuples


def members(points: np.ndarray, box) -> np.ndarray:
    low, high = np.reshape(box, (2, 2))
    return ((points >= low) & ((points < high) | (high == points.max(axis=0)))).all(
        axis=1
    )


def assert_balanced_partitions(points: np.ndarray, boxes, sizes):
    membership = np.array([members(points, box) for box in boxes])
    max_coordinate_ties = max(
        np.unique(axis, return_counts=True)[1].max() for axis in points.T
    )
    assert len(boxes) <= 64
    assert (membership.sum(axis=0) == 1).all()
    assert membership.sum(axis=1).tolist() == list(sizes)
    assert max(sizes) <= len(points) / 32 + 2 * max_coordinate_ties
    assert sum((e - w) * (n - s) for w, s, e, n in boxes) == pytest.approx(
        np.ptp(points, axis=0).prod()
    )


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(2).lognormal(0, 2, (4000, 2)),
        np.array([(5.0, 5.0)] * 40 + [(i / 10, 4.0) for i in range(40)]),
        np.array([(1.0, float(i)) for i in range(100)]),
        np.array([(1.0, 2.0)] * 3),
    ],
    ids=["lopsided", "stand in the corner", "one line", "one spot"],
)
def test_layout_handles_skewed_and_degenerate_points(spark, points):
    df = frame(spark, "x double, y double", points)
    layout = balanced_layout(df)
    region_ids = [region_id for (region_id,) in df.select(layout.region_of()).collect()]
    assert_balanced_partitions(
        points, layout.boxes, np.bincount(region_ids, minlength=len(layout.boxes))
    )


def test_stored_layout_is_balanced_and_partitioned_by_region(
    spark, sample_dir, tmp_path
):
    regions = collect_sorted_tuples(
        spatial_partition_layout(spark, sample_dir, str(tmp_path))
    )
    boxes = [row[1:5] for row in regions]
    sizes = [row[5] for row in regions]
    assert_balanced_partitions(load_study_points(sample_dir, "lon, lat"), boxes, sizes)
    assert {path.name for path in tmp_path.glob("points/region_id=*")} == {
        f"region_id={r[0]}" for r in regions if r[5]
    }


def test_circles_are_replicated_to_all_overlapping_regions(spark, sample_dir, tmp_path):
    assignments = copartition_landmark_circles(spark, sample_dir, str(tmp_path))
    stored_points = spark.read.parquet(f"{tmp_path}/points")
    points = np.array(collect_sorted_tuples(stored_points, "x", "y"))
    boxes = dict(enumerate(balanced_layout(projected_points(spark, sample_dir)).boxes))
    radius = 0.01 * np.ptp(points, axis=0).max()
    assert all(
        row[2:7] == (radius, *boxes[row.region_id]) for row in assignments.collect()
    )
    expected = [
        (
            landmark_id,
            region_id,
            (
                pairwise_distances(
                    np.array([(x, y)]), points[members(points, (w, s, e, n))]
                )
                <= radius
            ).sum(),
        )
        for landmark_id, x, y in load_landmark_centroids(sample_dir)
        for region_id, (w, s, e, n) in boxes.items()
        if w <= x + radius and x - radius <= e and s <= y + radius and y - radius <= n
    ]
    assert (
        collect_sorted_tuples(assignments, "landmark_id", "region_id", "pairs")
        == expected
    )
    keys = ("landmark_id", "region_id")
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/circles"), *keys) == [
        row[:2] for row in expected
    ]
    assert collect_sorted_tuples(
        study_stages.circle_regions(spark, sample_dir), *keys
    ) == [row[:2] for row in expected]
    assert collect_sorted_tuples(
        study_stages.point_regions(spark, sample_dir)
    ) == collect_sorted_tuples(stored_points)
