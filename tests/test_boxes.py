"""Test range joins and per-box aggregations against brute-force pairwise comparisons."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailgrid.functions.planar import BOX_COLUMNS
from hailgrid.operators import box_totals
from hailgrid.operators.boxes import BoxIndex
from hailgrid.operators.zones import count_by_zone
from hailgrid.sources import records
from tests.support.session import frame, collect_sorted_tuples

BOX_SCHEMA = "id long, xmin double, ymin double, xmax double, ymax double"


def pairwise_intersects(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of which box pairs intersect, boundaries included."""
    return (
        (a[:, None, :2] <= b[None, :, 2:]) & (b[None, :, :2] <= a[:, None, 2:])
    ).all(axis=2)


def connected_component_ids(adjacency: np.ndarray) -> list[int]:
    reachable = adjacency | adjacency.T | np.eye(len(adjacency), dtype=bool)
    for _ in range(len(adjacency).bit_length()):
        reachable = reachable @ reachable
    return reachable.argmax(axis=1).tolist()


def make_boxes_and_points(spark, sizes, num_clustered=0):
    """Generate boxes and points on a coarse grid around the origin, so that many fall on box boundaries."""
    rng = np.random.default_rng(5)
    corners = (
        np.concatenate(
            [rng.integers(-60, 60, (120, 2)), rng.integers(-3, 3, (num_clustered, 2))]
        )
        / 8
    )
    boxes = np.hstack([corners, corners + rng.choice(sizes, corners.shape)])
    points = (
        np.concatenate(
            [rng.integers(-70, 70, (300, 2)), rng.integers(-6, 12, (300, 2))]
        )
        / 8
    )
    indexed_rows = (
        [(i, *row) for i, row in enumerate(rows)] for rows in (boxes, points)
    )
    dfs = map(
        partial(frame, spark),
        (BOX_SCHEMA, "point long, lon double, lat double"),
        indexed_rows,
    )
    return boxes, pairwise_intersects(boxes, np.hstack([points, points])), *dfs


def test_point_in_box_join_handles_mixed_box_sizes(spark, either_join):
    _, contains, boxes_df, points_df = make_boxes_and_points(
        spark, [0, 0.125, 0.125, 0.25, 0.5, 3, 200]
    )
    index = BoxIndex(boxes_df)
    matched = list(map(tuple, np.argwhere(contains)))
    unmatched = [(None, point) for point in np.flatnonzero(~contains.any(axis=0))]
    assert matched and unmatched
    assert collect_sorted_tuples(index.join(points_df), "id", "point") == matched
    assert (
        collect_sorted_tuples(index.join(points_df, how="left"), "id", "point")
        == unmatched + matched
    )
    assert index.cover.groupBy("id").count().agg({"count": "max"}).first()[0] < 300


def test_each_overlap_is_reported_once(spark, either_join):
    bounds, _, boxes_df, _ = make_boxes_and_points(
        spark, [0, 0.125, 0.125, 0.25, 0.5, 3, 200]
    )
    expected = [
        (
            a,
            b,
            *np.maximum(bounds[a, :2], bounds[b, :2]),
            *np.minimum(bounds[a, 2:], bounds[b, 2:]),
        )
        for a, b in np.argwhere(np.triu(pairwise_intersects(bounds, bounds), 1))
    ]
    assert collect_sorted_tuples(BoxIndex(boxes_df).overlaps("id")) == expected


@pytest.mark.parametrize("piled", [0, 250])
def test_totals_are_exact_with_heavily_overlapping_boxes(spark, monkeypatch, piled):
    monkeypatch.setattr(box_totals, "ROWS_PER_PART", 40)
    bounds, contains, boxes_df, points_df = make_boxes_and_points(
        spark, [0, 0.25, 0.5, 0.625, 0.75, 1, 6], piled
    )
    assert collect_sorted_tuples(
        box_totals.count_in_boxes(boxes_df, points_df), "id", "pickups"
    ) == list(enumerate(contains.sum(axis=1)))

    labels = np.array(connected_component_ids(pairwise_intersects(bounds, bounds)))
    components_df = box_totals.label_box_components(boxes_df, "id")
    assert collect_sorted_tuples(components_df, "id", "component") == list(
        enumerate(labels)
    )
    totals = [
        (label, contains[labels == label].any(axis=0).sum())
        for label in np.unique(labels)
    ]
    assert collect_sorted_tuples(
        box_totals.count_in_components(components_df, points_df)
    ) == [total for total in totals if total[1]]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.integers(-8, 8)] * 2, *[st.integers(0, 5)] * 2),
        min_size=1,
        max_size=25,
    )
)
def test_spanning_edges_preserve_connected_components(rectangles):
    bounds = np.array(
        [(x, y, x + width, y + height) for x, y, width, height in rectangles], float
    )
    boxes = pa.table(
        dict(zip(BOX_COLUMNS, bounds.T)) | {"box_id": np.arange(len(bounds))}
    )
    edges = box_totals._spanning_edges(boxes[::2], boxes[1:])
    adjacency = np.zeros((len(bounds),) * 2, bool)
    adjacency[edges["first_id"].to_numpy(), edges["second_id"].to_numpy()] = True
    assert connected_component_ids(adjacency) == connected_component_ids(
        pairwise_intersects(bounds, bounds)
    )


def test_count_by_zone_handles_duplicate_and_empty_zones(spark):
    zones_df = records.parse_zone_boxes(
        frame(
            spark, "rectangle string", zip(["0,0,2,2", "0,0,2,2", "2,2,0,0", "5,5,6,6"])
        )
    )
    points_df = frame(spark, "lon double, lat double", [(1, 1), (1, 1), (2, 0), (3, 3)])
    assert collect_sorted_tuples(count_by_zone(points_df, zones_df)) == [
        ("0,0,2,2", 6),
        ("2,2,0,0", 3),
    ]
    deduplicated_df = count_by_zone(
        points_df, zones_df, dedupe_zones=True, include_empty=True
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        ("0,0,2,2", 3),
        ("2,2,0,0", 3),
        ("5,5,6,6", 0),
    ]
