"""Column expressions for validating, projecting and measuring shapes.

A shape is stored in two columns: ``geom_type`` (``point``, ``line`` or ``polygon``) and ``pieces``, an array of parts,
each an array of rings, each an array of vertices. A polygon part is its exterior ring followed by its holes.
Vertices are ``struct<lon, lat>`` in degrees, or ``struct<x, y>`` once projected. Every expression operates on a
single row, so none requires a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, transform

from hailgrid.functions.earth import to_web_mercator

PIECES_TYPE = "array<array<array<struct<lon: double, lat: double>>>>"

_RINGS = "flatten(pieces)"
_VERTICES = "flatten(flatten(pieces))"


def shape_validation_error() -> Column:
    """Return the shape's first validation error, or null if it is valid."""
    return expr(f"""
        CASE
          WHEN (geom_type IN ('point', 'line', 'polygon')) IS NOT TRUE THEN 'bad_type'
          WHEN (size(pieces) > 0 AND forall(pieces, p -> size(p) > 0 AND forall(p, r -> size(r) > 0)))
               IS NOT TRUE THEN 'empty'
          WHEN forall({_VERTICES}, v -> abs(v.lon) <= 180 AND abs(v.lat) < 90) IS NOT TRUE THEN 'bad_vertex'
          WHEN geom_type != 'polygon' THEN NULL
          WHEN exists({_RINGS}, r -> size(r) < 4) THEN 'short_ring'
          WHEN exists({_RINGS}, r -> r[0] != r[size(r) - 1]) THEN 'open_ring'
        END""")


def is_valid_shape() -> Column:
    """Check whether the shape has a known type, no empty arrays, valid vertices and, for polygons, closed rings."""
    return shape_validation_error().isNull()


def vertex_count() -> Column:
    """Count the stored vertices, including ring-closing vertices; 0 for a null shape."""
    return expr(f"coalesce(array_size({_VERTICES}), 0)")


def shape_bounds(x: str = "lon", y: str = "lat") -> dict[str, Column]:
    """Return the shape's bounding box as the columns ``xmin, ymin, xmax, ymax``."""
    return {
        "xmin": expr(f"array_min({_VERTICES}.{x})"),
        "ymin": expr(f"array_min({_VERTICES}.{y})"),
        "xmax": expr(f"array_max({_VERTICES}.{x})"),
        "ymax": expr(f"array_max({_VERTICES}.{y})"),
    }


def projected_pieces() -> Column:
    """Project every vertex in ``pieces`` to Web Mercator metres, preserving the nested structure."""

    def project(vertex: Column) -> Column:
        return struct(
            *(
                coord.alias(name)
                for name, coord in to_web_mercator(vertex.lon, vertex.lat).items()
            )
        )

    return transform(
        "pieces", lambda part: transform(part, lambda ring: transform(ring, project))
    )


def _edge_sums(ring: str, x: str, y: str, weight_template: str) -> str:
    """Build SQL that sums a ring's edge weights (``w``) and weighted endpoint coordinates (``wx`` and ``wy``).

    Coordinates are relative to the ring's first vertex to avoid catastrophic cancellation in the area of a small
    ring. ``weight_template`` is an SQL template for the weight of the edge from ``{x0}, {y0}`` to ``{x1}, {y1}``.
    """
    x1 = f"(v.{x} - {ring}[0].{x})"
    y1 = f"(v.{y} - {ring}[0].{y})"
    w = "(" + weight_template.format(x0="s.x", y0="s.y", x1=x1, y1=y1) + ")"
    return f"""aggregate(
        {ring},
        named_struct('x', 0D, 'y', 0D, 'w', 0D, 'wx', 0D, 'wy', 0D),
        (s, v) -> named_struct(
            'x', {x1}, 'y', {y1},
            'w', s.w + {w}, 'wx', s.wx + {w} * (s.x + {x1}), 'wy', s.wy + {w} * (s.y + {y1})))"""


_SHOELACE = "{x0} * {y1} - {x1} * {y0}"
_EDGE_LENGTH = "hypot({x1} - {x0}, {y1} - {y0})"


def polygon_area(rings_col: str, x: str = "x", y: str = "y") -> Column:
    """Compute the area of the polygon part in ``rings_col``, subtracting its holes from its exterior ring."""
    ring_areas = f"transform({rings_col}, (r, i) -> if(i = 0, 1, -1) * abs({_edge_sums('r', x, y, _SHOELACE)}.w) / 2)"
    return expr(f"aggregate({ring_areas}, 0D, (total, area) -> total + area)")


def _weighted_centroid_sql(
    basis: str, weight_template: str, sign: str, corners: int
) -> str:
    """Build SQL for the weighted mean of the centroids of all edges (2 corners) or edge triangles (3 corners)."""
    origin = "pieces[0][0][0]"
    ring_sums = f"""flatten(transform(pieces, p -> transform(p, (r, i) -> named_struct(
        'hole', i > 0, 'dx', r[0].lon - {origin}.lon, 'dy', r[0].lat - {origin}.lat,
        'sums', {_edge_sums('r', 'lon', 'lat', weight_template)}))))"""
    return f"""aggregate(
        {ring_sums},
        named_struct('w', 0D, 'wx', 0D, 'wy', 0D),
        (t, ring) -> named_struct(
            'w', t.w + {sign} * ring.sums.w,
            'wx', t.wx + {sign} * (ring.sums.wx / {corners} + ring.sums.w * ring.dx),
            'wy', t.wy + {sign} * (ring.sums.wy / {corners} + ring.sums.w * ring.dy)),
        t -> if(t.w = 0, NULL, named_struct(
            'basis', '{basis}', 'lon', {origin}.lon + t.wx / t.w, 'lat', {origin}.lat + t.wy / t.w)))"""


def centroid() -> Column:
    """Compute the centroid of a valid shape in degrees, as ``struct<basis, lon, lat>``.

    The basis is ``area`` for a polygon with nonzero area (holes are subtracted regardless of winding order). It
    falls back to ``length`` for a line or polygon with nonzero length, and then to ``vertices``.
    """
    by_area = _weighted_centroid_sql(
        "area", _SHOELACE, "if(ring.hole, -1, 1) * signum(ring.sums.w)", corners=3
    )
    by_length = _weighted_centroid_sql("length", _EDGE_LENGTH, "1", corners=2)
    mean_lon, mean_lat = (
        f"aggregate({_VERTICES}, 0D, (total, v) -> total + v.{axis}) / size({_VERTICES})"
        for axis in ("lon", "lat")
    )
    return expr(f"""coalesce(
        if(geom_type = 'polygon', {by_area}, NULL),
        if(geom_type != 'point', {by_length}, NULL),
        named_struct('basis', 'vertices', 'lon', {mean_lon}, 'lat', {mean_lat}))""")
