"""Polygonize a heatmap raster into nested contour polygons with holes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, pandas_udf, when

from hailgrid.functions.earth import EARTH_RADIUS_M
from hailgrid.functions.expressions import sql_double
from hailgrid.operators.components import connected_components
from hailgrid.operators.lookup import parallelism
from hailgrid.operators.raster import Canvas
from hailgrid.workspace import materialize

# Bit flags for the four pixels around a lattice point.
_NORTH_WEST = 1
_NORTH_EAST = 2
_SOUTH_WEST = 4
_SOUTH_EAST = 8

# Maps the bitmask of a polygon's pixels around a lattice point to its boundary turns. A turn is identified by the
# pixel between its two edges: the only one present, the only one absent, or each of a diagonal pair.
_TURNS = {
    **{
        pixel: [pixel] for pixel in (_NORTH_WEST, _NORTH_EAST, _SOUTH_WEST, _SOUTH_EAST)
    },
    **{
        15 - pixel: [pixel]
        for pixel in (_NORTH_WEST, _NORTH_EAST, _SOUTH_WEST, _SOUTH_EAST)
    },
    # Turn around the two absent pixels to avoid self-touching rings, which would make the polygon invalid.
    _NORTH_WEST + _SOUTH_EAST: [_NORTH_EAST, _SOUTH_WEST],
    _NORTH_EAST + _SOUTH_WEST: [_NORTH_WEST, _SOUTH_EAST],
}


def trace_contours(
    weights: DataFrame, canvas: Canvas, thresholds: Sequence[int]
) -> DataFrame:
    """Build one polygon per ``level`` and 4-connected region of pixels with ``weight >= threshold``.

    Returns ``level`` (1-based), ``threshold``, ``contour_id``, the ``parent_id`` of the enclosing polygon one
    level down, ``pixels``, ``pickups``, ``peak_weight``, and ``rings`` in degrees: the exterior ring
    anticlockwise, then the holes clockwise.

    Regions and their boundary vertices are computed with joins and aggregations. Vertices are ordered within
    a task one polygon at a time, which needs only the data that its output row has to hold anyway.
    """
    levels = ", ".join(
        f"({level}, {threshold}L)"
        for level, threshold in enumerate(sorted(thresholds), start=1)
    )
    masks = weights.selectExpr(
        "*", f"inline(array({levels})) AS (level, threshold)"
    ).where("weight >= threshold")
    pixels = materialize(_label_patches(masks, canvas))
    parents = pixels.selectExpr(
        "level + 1 AS level", "px", "py", "contour_id AS parent_id"
    )
    contour_stats = (
        pixels.join(parents, ["level", "px", "py"], "left")
        .groupBy("level", "threshold", "contour_id", "parent_id")
        .agg(
            expr("count(*) AS pixels"),
            expr("sum(pickups) AS pickups"),
            expr("max(weight) AS peak_weight"),
        )
    )
    return contour_stats.join(_boundary_turns(pixels, canvas), "contour_id").select(
        *contour_stats.columns, "rings"
    )


def _label_patches(masks: DataFrame, canvas: Canvas) -> DataFrame:
    """Assign ``contour_id`` by connected-component labelling of vertically adjacent horizontal pixel runs."""
    row_window = Window.partitionBy("level", "py").orderBy("px")
    pixel_id = expr(f"(bigint(level) * {canvas.height} + py) * {canvas.width} + px")
    is_run_start = ~lag("px").over(row_window).eqNullSafe(col("px") - 1)
    with_run_starts = masks.withColumn("run", when(is_run_start, pixel_id))
    pixels = materialize(
        with_run_starts.withColumn("run", F.max("run").over(row_window))
    )
    pixels_below = pixels.selectExpr("level", "px", "py - 1 AS py", "run AS run_below")
    edges = pixels.join(pixels_below, ["level", "px", "py"]).select("run", "run_below")
    return (
        connected_components(pixels, "run", edges)
        .withColumnRenamed("component", "contour_id")
        .drop("run")
    )


def _boundary_turns(pixels: DataFrame, canvas: Canvas) -> DataFrame:
    corners = f"(0, 0, {_SOUTH_EAST}), (1, 0, {_SOUTH_WEST}), (0, 1, {_NORTH_EAST}), (1, 1, {_NORTH_WEST})"
    turn_cases = " ".join(
        f"WHEN {mask} THEN array({', '.join(map(str, turns))})"
        for mask, turns in _TURNS.items()
    )
    stride = canvas.width + 1
    viewport = canvas.viewport
    x = f"({sql_double(viewport.xmin)} + point % {stride} * {sql_double(viewport.width / canvas.width)})"
    y = f"({sql_double(viewport.ymax)} - (point div {stride}) * {sql_double(viewport.height / canvas.height)})"
    radius = sql_double(EARTH_RADIUS_M)
    vertex = f"named_struct('lon', degrees({x} / {radius}), 'lat', degrees(atan(sinh({y} / {radius}))))"

    @pandas_udf("array<array<long>>")
    def build_rings_udf(polygons: pd.Series) -> pd.Series:
        return polygons.map(lambda codes: _build_rings(codes, stride))

    return (
        pixels.selectExpr(
            "contour_id", "px", "py", f"inline(array({corners})) AS (dx, dy, pixel)"
        )
        .groupBy("contour_id", expr(f"bigint(py + dy) * {stride} + px + dx AS point"))
        .agg(expr("bit_or(pixel) AS around"))
        .selectExpr(
            "contour_id", "point", f"explode(CASE around {turn_cases} END) AS turn"
        )
        .repartition(parallelism(pixels.sparkSession), "contour_id")
        .groupBy("contour_id")
        .agg(expr("collect_list(point * 16 + turn) AS codes"))
        .select("contour_id", build_rings_udf("codes").alias("rings"))
        .withColumn(
            "rings",
            expr(f"transform(rings, ring -> transform(ring, point -> {vertex}))"),
        )
    )


def _build_rings(codes: np.ndarray, stride: int) -> list[list[int]]:
    """Assemble a polygon's turns, encoded as ``point * 16 + turn``, into closed rings of lattice points.

    Along each lattice row or column, each consecutive pair of turns gives the endpoints of one edge.
    """
    by_row = sorted(
        codes.tolist(),
        key=lambda code: (code >> 4, bool(code & (_NORTH_EAST | _SOUTH_EAST))),
    )
    by_column = sorted(by_row, key=lambda code: ((code >> 4) % stride, code))
    horizontal, vertical = (
        {code: turns[i ^ 1] for i, code in enumerate(turns)}
        for turns in (by_row, by_column)
    )
    rings, visited = [], set()
    for start in by_row:
        # Each ring starts at its top-left turn. The exterior ring comes first and heads down; holes head right.
        first_edges, second_edges = (
            (horizontal, vertical) if rings else (vertical, horizontal)
        )
        ring, turn = [], start
        while turn not in visited:
            ring += [turn, first_edges[turn]]
            visited.update(ring[-2:])
            turn = second_edges[ring[-1]]
        if ring:
            rings.append([code >> 4 for code in (*ring, start)])
    return rings
