"""Detect invalid geometries that would break or distort centroids, joins and outlines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailgrid.functions.shapes import shape_validation_error
from hailgrid.operators.geometry import explode_edges, explode_rings
from hailgrid.operators.lookup import Lookup
from hailgrid.workspace import materialize

_EDGES_PER_CELL = 6

# Padding in degrees on both sides of each edge segment, well above any floating-point rounding error.
_PADDING = "1e-12"


def validate_shapes(shapes: DataFrame, key: str) -> DataFrame:
    """Return the ``status`` of each shape: ``ok`` or its first validation error.

    In addition to the errors that make a shape unusable, polygons are checked for ``flat_ring`` (all vertices of a
    ring are collinear) and ``self_crossing`` (two non-adjacent edges of a ring intersect).
    """
    dedupe_vertices_expr = "transform(pieces, p -> transform(p, r -> filter(r, (v, i) -> i = 0 OR v != get(r, i - 1))))"
    is_collinear = "(r[1].lon - r[0].lon) * (v.lat - r[0].lat) = (r[1].lat - r[0].lat) * (v.lon - r[0].lon)"
    has_flat_ring = (
        f"exists(flatten(pieces), r -> size(r) < 3 OR forall(r, v -> {is_collinear}))"
    )
    checked_shapes = materialize(
        shapes.select(
            key, "geom_type", "pieces", shape_validation_error().alias("defect")
        )
        .withColumn(
            "pieces",
            expr(
                f"if(defect IS NULL AND geom_type = 'polygon', {dedupe_vertices_expr}, NULL)"
            ),
        )
        .withColumn("defect", expr(f"if({has_flat_ring}, 'flat_ring', defect)"))
    )
    self_intersecting = _find_self_intersections(
        checked_shapes.filter("defect IS NULL"), key
    ).selectExpr(key, "'self_crossing' AS crossing")
    return checked_shapes.join(self_intersecting, key, "left").selectExpr(
        key, "coalesce(defect, crossing, 'ok') AS status"
    )


def _find_self_intersections(polygons: DataFrame, key: str) -> DataFrame:
    """Return the keys of polygons that have a self-intersecting ring.

    Only edges in the same cell of a ring's grid are compared. The join is salted because the long edges of
    star-shaped polygons concentrate in a few cells and cause skew.
    """
    join_keys = [key, "piece_no", "ring_no", "cell_x", "cell_y"]
    edges = _assign_edges_to_cells(explode_rings(polygons).filter("size(ring) > 4"))
    edges = materialize(
        edges.selectExpr(*join_keys, "(edges, edge_no, x0, y0, x1, y1) AS a")
    )
    non_adjacent = "b.edge_no - a.edge_no BETWEEN 2 AND a.edges - 2"
    intersects = expr(
        f"{non_adjacent} AND {_edge_straddles_sql('a', 'b')} AND {_edge_straddles_sql('b', 'a')}"
    )
    edge_lookup = Lookup(
        edges.withColumnRenamed("a", "b"), join_keys, size_bytes=math.inf
    )
    return edge_lookup.join(edges, intersects, "left_semi").select(key).distinct()


def _assign_edges_to_cells(rings: DataFrame) -> DataFrame:
    """Assign each edge to the grid cells along it, with a cell size of a few times the ring's mean edge length.

    Long edges are split into segments of at most one cell, so a ring of any shape yields only a few rows per edge.
    """
    edge_lengths = "zip_with(ring, slice(ring, 2, size(ring)), (v, w) -> greatest(abs(w.lon - v.lon), abs(w.lat - v.lat)))"
    perimeter = (
        f"aggregate({edge_lengths}, 0D, (total, length) -> total + coalesce(length, 0))"
    )
    rings = rings.selectExpr(
        "*",
        "size(ring) - 1 AS edges",
        "array_min(ring.lon) AS x_start",
        "array_min(ring.lat) AS y_start",
        f"greatest({_EDGES_PER_CELL} * {perimeter} / (size(ring) - 1), 100 * {_PADDING}) AS side",
    )
    segments = (
        explode_edges(rings, "lon", "lat")
        .selectExpr(
            "*", "floor(greatest(abs(x1 - x0), abs(y1 - y0)) / side) + 1 AS stretches"
        )
        .selectExpr("*", "explode(sequence(1, stretches)) AS stretch")
    )
    for axis in "xy":
        start = f"({axis}0 - {axis}_start + 2 * {_PADDING})"
        endpoints = ", ".join(
            f"{start} + ({axis}1 - {axis}0) * (stretch - {offset}) / stretches"
            for offset in (0, 1)
        )
        first_cell = f"floor((least({endpoints}) - {_PADDING}) / side)"
        last_cell = f"floor((greatest({endpoints}) + {_PADDING}) / side)"
        segments = segments.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell_{axis}"
        )
    return segments


def _edge_straddles_sql(a: str, b: str) -> str:
    """Build a SQL predicate: edge ``b`` intersects the line through ``a`` and is not entirely west or south of ``a``."""
    start_orientation, end_orientation = (
        f"signum(({a}.x1 - {a}.x0) * ({b}.y{end} - {a}.y0) - ({a}.y1 - {a}.y0) * ({b}.x{end} - {a}.x0))"
        for end in (0, 1)
    )
    bounds_checks = (
        f"least({a}.{axis}0, {a}.{axis}1) <= greatest({b}.{axis}0, {b}.{axis}1)"
        for axis in "xy"
    )
    return " AND ".join(
        [*bounds_checks, f"{start_orientation} * {end_orientation} <= 0"]
    )
