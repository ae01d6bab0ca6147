"""Point counts and connected components for large tables of boxes, without enumerating pairs in dense areas.

A range join is fastest for buckets with few boxes. In skewed buckets, such as those around a cab stand, its output
would grow quadratically even though the result has only one row per box or point. Those buckets are salted into
partitions of bounded size, and each partition is processed with a sort-and-sweep algorithm.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hailgrid.functions.planar import BOX_COLUMNS
from hailgrid.operators.boxes import BoxIndex, weighted_positions
from hailgrid.operators.components import connected_components
from hailgrid.operators.lookup import Lookup, salted_cogroup, fits_broadcast
from hailgrid.workspace import materialize

# A bucket with more boxes than this is treated as skewed.
PILE_SIZE = 48
ROWS_PER_PART = 250_000


def count_in_boxes(
    boxes: DataFrame, points: DataFrame, name: str = "pickups"
) -> DataFrame:
    """Add the number of ``lon, lat`` points in each box, or 0 if there are none. Scans ``boxes`` several times."""
    index = BoxIndex(boxes.select(*BOX_COLUMNS).distinct())
    skewed = _SkewedBuckets(index)
    positions = skewed.weigh(points)
    matches = skewed.elsewhere.join(positions).select(*BOX_COLUMNS, "weight")
    matches = skewed.add_answers(
        matches, index.point_probes(positions), _weight_per_box
    )
    counts = matches.groupBy(*BOX_COLUMNS).agg(F.sum("weight").alias(name))
    return boxes.join(counts, list(BOX_COLUMNS), "left").fillna(0, [name])


def label_box_components(boxes: DataFrame, key: str) -> DataFrame:
    """Label each box with its ``component``: the minimum ``key`` in its connected component of intersecting boxes."""
    index = BoxIndex(boxes.selectExpr(f"{key} AS box_id", *BOX_COLUMNS))
    skewed = _SkewedBuckets(index)
    edges = skewed.elsewhere.overlaps("box_id").select("first_id", "second_id")
    return connected_components(
        boxes,
        key,
        skewed.add_answers(edges, index.box_probes("box_id"), _spanning_edges),
    )


def count_in_components(boxes: DataFrame, points: DataFrame) -> DataFrame:
    """Count the ``lon, lat`` points in any box of each ``component`` from ``label_box_components``, as ``pickups``."""
    index = BoxIndex(boxes.select("component", *BOX_COLUMNS).distinct())
    skewed = _SkewedBuckets(index)
    positions = skewed.weigh(points)
    # Every box containing a position matches all the points there, so each gets the same total weight.
    per_box = skewed.elsewhere.join(positions).groupBy(
        "lon", "lat", "component", *BOX_COLUMNS
    )
    matches = per_box.agg(expr("sum(weight) AS weight")).select(
        "lon", "lat", "weight", "component"
    )
    matches = skewed.add_answers(
        matches, index.point_probes(positions), _component_per_position
    )
    return matches.distinct().groupBy("component").agg(expr("sum(weight) AS pickups"))


class _SkewedBuckets:
    """The skewed buckets of a box index. ``elsewhere`` is the index restricted to the non-skewed buckets."""

    def __init__(self, index: BoxIndex):
        skewed_keys = (
            index.cover.groupBy("_bucket")
            .count()
            .filter(f"count > {PILE_SIZE}")
            .drop("count")
        )
        self._cover = index.cover
        self._buckets = (
            None
            if skewed_keys.isEmpty()
            else Lookup(materialize(skewed_keys), ["_bucket"])
        )
        self.elsewhere = (
            index.with_cover(self._buckets.join(index.cover, how="left_anti"))
            if self._buckets
            else index
        )

    def weigh(self, points: DataFrame) -> DataFrame:
        """Return the points as ``lon, lat, weight``, aggregating duplicates only if a shuffle is needed anyway."""
        if self._buckets:
            return materialize(weighted_positions(points))
        if fits_broadcast(points.sparkSession, self.elsewhere.cover_bytes):
            return points.selectExpr("lon", "lat", "1L AS weight")
        return weighted_positions(points)

    def add_answers(
        self,
        results: DataFrame,
        probes: DataFrame,
        cogroup_fn: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Union the non-skewed ``results`` with ``cogroup_fn(probes, boxes)`` for each partition of a skewed bucket."""
        if not self._buckets:
            return results
        probes, boxes = (
            self._buckets.join(side, how="left_semi") for side in (probes, self._cover)
        )
        cogrouped = salted_cogroup(probes, boxes, ["_bucket"], ROWS_PER_PART)
        return results.unionByName(
            cogrouped.applyInArrow(cogroup_fn, results.schema.toNullable())
        )


def _weight_per_box(positions: pa.Table, boxes: pa.Table) -> pa.Table:
    """Sum the point weights in each box by inclusion-exclusion over the dominance sums at its four corners."""
    west, south, east, north = (boxes[name].to_numpy() for name in BOX_COLUMNS)
    west = np.nextafter(west, -np.inf)
    south = np.nextafter(south, -np.inf)
    corners = np.concatenate([east, west, east, west]), np.concatenate(
        [north, north, south, south]
    )
    totals = _dominance_sums(
        *(positions[name].to_numpy() for name in ("lon", "lat", "weight")), *corners
    )
    return boxes.select(BOX_COLUMNS).append_column(
        "weight", pa.array([1, -1, -1, 1] @ totals.reshape(4, -1))
    )


def _component_per_position(positions: pa.Table, boxes: pa.Table) -> pa.Table:
    """Label each covered position with the mean label of its boxes, which intersect there and so share a component."""
    west, south, east, north = (boxes[name].to_numpy() for name in BOX_COLUMNS)
    east = np.nextafter(east, np.inf)
    north = np.nextafter(north, np.inf)
    corners = np.concatenate([west, east, west, east]), np.concatenate(
        [south, south, north, north]
    )
    signs = np.repeat([1, -1, -1, 1], len(west))
    components, labels = np.unique(boxes["component"].to_numpy(), return_inverse=True)
    coords = positions["lon"].to_numpy(), positions["lat"].to_numpy()
    box_counts = _dominance_sums(*corners, signs, *coords)
    label_sums = _dominance_sums(*corners, signs * np.tile(labels, 4), *coords)
    is_covered = box_counts > 0
    matched_components = pa.array(
        components[label_sums[is_covered] // box_counts[is_covered]]
    )
    return (
        positions.select(["lon", "lat", "weight"])
        .filter(is_covered)
        .append_column("component", matched_components)
    )


def _dominance_sums(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    query_x: np.ndarray,
    query_y: np.ndarray,
) -> np.ndarray:
    """For each query, return the total weight of the items with ``x <= query_x`` and ``y <= query_y``.

    After sorting by x, each query's candidates form a contiguous range. All queries then narrow their ranges by
    one bit of the y rank at a time, as in a wavelet matrix.
    """
    x_order, unique_y = np.argsort(x), np.unique(y)
    ranks = np.searchsorted(unique_y, y[x_order])
    weights = weights[x_order]
    rank_limits = np.searchsorted(unique_y, query_y, "right")
    ranges = np.stack(
        [np.zeros_like(rank_limits), np.searchsorted(x[x_order], query_x, "right")]
    )
    totals = np.zeros_like(rank_limits)
    for bit in reversed(range(len(unique_y).bit_length())):
        is_zero = (ranks >> bit) & 1 == 0
        limit_bit_set = (rank_limits >> bit) & 1 == 1
        zero_counts = np.append(0, is_zero.cumsum())
        zero_weights = np.append(0, (weights * is_zero).cumsum())
        totals += limit_bit_set * (zero_weights[ranges[1]] - zero_weights[ranges[0]])
        ranges = np.where(
            limit_bit_set,
            zero_counts[-1] + ranges - zero_counts[ranges],
            zero_counts[ranges],
        )
        zeros_first = np.argsort(~is_zero, kind="stable")
        ranks = ranks[zeros_first]
        weights = weights[zeros_first]
    return totals


def _spanning_edges(visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Return enough edges between intersecting boxes to preserve their connected components.

    A sweep line moves east and tracks, for each y interval, only the box that extends farthest east. Any other
    active box in that interval intersects the tracked box and is already connected to it.
    """
    columns = [*BOX_COLUMNS, "box_id"]
    boxes = {
        box
        for side in (visitors, residents)
        for box in zip(*(side[c].to_numpy().tolist() for c in columns))
    }
    starts = [-math.inf]
    active = [(-math.inf, 0)]
    edges = set()
    for west, south, east, north, box_id in sorted(boxes):
        north_exclusive = math.nextafter(north, math.inf)
        lo, hi = bisect_right(starts, south) - 1, bisect_left(starts, north_exclusive)
        edges.update(
            (active_id, box_id)
            for active_east, active_id in active[lo:hi]
            if active_east >= west
        )
        intervals = {starts[lo]: active[lo]}
        intervals |= {
            max(starts[i], south): max(active[i], (east, box_id)) for i in range(lo, hi)
        }
        if starts[hi : hi + 1] != [north_exclusive]:
            intervals[north_exclusive] = active[hi - 1]
        merged = [
            next(run)
            for _, run in groupby(intervals.items(), key=lambda interval: interval[1])
        ]
        starts[lo:hi], active[lo:hi] = zip(*merged)
    first_ids, second_ids = np.array(list(edges), np.int64).reshape(-1, 2).T
    return pa.table({"first_id": first_ids, "second_id": second_ids})
