"""Operations on geometry layers: centroids, projection, and exploding into rings and edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailgrid.functions import shapes as shape
from hailgrid.functions.earth import to_web_mercator


def shape_centroids(shapes: DataFrame) -> DataFrame:
    """Replace each valid shape with its centroid, as ``centre_lon, centre_lat`` and projected ``cx, cy``."""
    return (
        shapes.withColumn("_centre", shape.centroid())
        .selectExpr(
            "* EXCEPT (geom_type, pieces, _centre)",
            "_centre.lon AS centre_lon",
            "_centre.lat AS centre_lat",
        )
        .withColumns(to_web_mercator("centre_lon", "centre_lat", ("cx", "cy")))
    )


def project_shapes(shapes: DataFrame) -> DataFrame:
    """Project the vertices of valid shapes to Web Mercator metres."""
    return shapes.withColumn("pieces", shape.projected_pieces())


def projected_polygons(shapes: DataFrame) -> DataFrame:
    """Filter valid shapes to polygons and project them to Web Mercator metres."""
    return project_shapes(shapes.filter("geom_type = 'polygon'"))


def explode_rings(shapes: DataFrame) -> DataFrame:
    """Explode ``pieces`` into one row per ``ring``, with 1-based ``piece_no`` and ``ring_no``."""
    return (
        shapes.selectExpr(
            "* EXCEPT (pieces)", "posexplode(pieces) AS (piece_no, piece)"
        )
        .selectExpr("* EXCEPT (piece)", "posexplode(piece) AS (ring_no, ring)")
        .withColumns({"piece_no": expr("piece_no + 1"), "ring_no": expr("ring_no + 1")})
    )


def explode_edges(rings: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Explode ``ring`` into one row per edge from ``x0, y0`` to ``x1, y1``, with a 0-based ``edge_no``.

    Single-vertex paths and the vertices of point shapes become zero-length edges.
    """
    is_degenerate = "geom_type = 'point' OR size(ring) = 1"
    paths = rings.selectExpr(
        "* EXCEPT (ring)",
        f"if({is_degenerate}, ring, slice(ring, 1, size(ring) - 1)) AS _from",
        f"if({is_degenerate}, ring, slice(ring, 2, size(ring) - 1)) AS _to",
    )
    edges = paths.selectExpr(
        "* EXCEPT (_from, _to)",
        "posexplode(arrays_zip(_from, _to)) AS (edge_no, _edge)",
    )
    return edges.selectExpr(
        "* EXCEPT (_edge)",
        f"_edge._from.{x} AS x0",
        f"_edge._from.{y} AS y0",
        f"_edge._to.{x} AS x1",
        f"_edge._to.{y} AS y1",
    )
