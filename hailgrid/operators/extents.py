"""Bounding boxes and row counts of whole layers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from hailgrid.functions.planar import Box, box_bounds, point_bounds
from hailgrid.functions.shapes import shape_bounds


class Extent(NamedTuple):
    """The bounding box and row count of a layer. An empty layer has an all-zero box."""

    box: Box
    rows: int


def _extent_from_totals(totals: DataFrame) -> Extent:
    row_count, *bounds = totals.first()
    return Extent(Box(*bounds) if row_count else Box(0.0, 0.0, 0.0, 0.0), row_count)


def compute_point_extent(points: DataFrame, x: str = "x", y: str = "y") -> Extent:
    """Compute the exact extent of a point layer in a single pass."""
    return _extent_from_totals(points.agg(count("*"), *point_bounds(x, y)))


def compute_shape_extent(shapes: DataFrame, x: str = "x", y: str = "y") -> Extent:
    """Compute the exact extent of a layer of valid shapes in a single pass."""
    return _extent_from_totals(
        shapes.withColumns(shape_bounds(x, y)).agg(count("*"), *box_bounds())
    )
