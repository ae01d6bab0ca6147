"""Count the points inside and near shapes using a point-in-polygon join of two large layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.planar import BOX_COLUMNS
from hailgrid.functions.shapes import shape_bounds, vertex_count
from hailgrid.operators.boxes import BoxIndex, weighted_positions
from hailgrid.operators.geometry import explode_edges, explode_rings
from hailgrid.operators.lookup import Lookup
from hailgrid.workspace import materialize

# Shapes are deduplicated by bounding box and this hash. Array hashing ignores nesting, so the sizes are included.
_SHAPE_HASH = "xxhash64(geom_type, pieces, transform(pieces, p -> (size(p), transform(p, r -> size(r)))))"

# SQL expressions relating the point (x, y) to the edge from (x0, y0) to (x1, y1).
_CROSS_PRODUCT = "((x1 - x0) * (y - y0) - (y1 - y0) * (x - x0))"
_CROSSES_RAY = (
    f"(encloses AND (y0 > y) != (y1 > y) AND {_CROSS_PRODUCT} * signum(y1 - y0) > 0)"
)
_ON_EDGE = f"(encloses AND {_CROSS_PRODUCT} = 0 AND (x - x0) * (x - x1) <= 0 AND (y - y0) * (y - y1) <= 0)"
_SQUARED_DISTANCE = f"""CASE
    WHEN (x - x0) * (x1 - x0) + (y - y0) * (y1 - y0) <= 0 THEN (x - x0) * (x - x0) + (y - y0) * (y - y0)
    WHEN (x - x1) * (x1 - x0) + (y - y1) * (y1 - y0) >= 0 THEN (x - x1) * (x - x1) + (y - y1) * (y - y1)
    ELSE {_CROSS_PRODUCT} * {_CROSS_PRODUCT} / ((x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0)) END"""


def count_points_by_shape(
    points: DataFrame,
    shapes: DataFrame,
    key: str,
    max_distance: float = 0.0,
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Return the ``inside``, ``nearby`` and ``in_box`` point counts for each valid shape.

    A point is inside a polygon piece if it lies on a ring or in the interior by the even-odd rule. Nearby points
    are not inside, but are within ``max_distance`` of an edge or vertex. ``in_box`` counts all points in the
    bounding box expanded by ``max_distance``.

    Positions and shapes are deduplicated first, and shapes are exploded into edges before the join. Large shapes
    are split into horizontal slabs, so a point in the bounding box is only compared with the edges in its slab.
    """
    dedup_cols = [*BOX_COLUMNS, "fingerprint"]
    shapes = materialize(
        shapes.select(key, "geom_type", "pieces").withColumns(
            shape_bounds(x, y)
            | {"vertices": vertex_count(), "fingerprint": expr(_SHAPE_HASH)}
        )
    )
    canonical_ids = materialize(
        shapes.groupBy(*dedup_cols).agg(F.min(key).alias("shape_id"))
    )
    distinct_shapes = shapes.withColumnRenamed(key, "shape_id").join(
        canonical_ids, "shape_id", "left_semi"
    )
    counts = _count_inside_and_nearby(
        weighted_positions(points, [x, y]).toDF("x", "y", "weight"),
        distinct_shapes,
        max_distance,
        x,
        y,
    )
    counts_lookup = Lookup(
        materialize(counts.join(canonical_ids, "shape_id").drop("shape_id")), dedup_cols
    )
    return (
        counts_lookup.join(shapes.select(key, *dedup_cols), how="left")
        .drop(*dedup_cols)
        .fillna(0)
    )


def _count_inside_and_nearby(
    positions: DataFrame, shapes: DataFrame, max_distance: float, x: str, y: str
) -> DataFrame:
    margin = sql_double(max_distance * (1 + 1e-6))
    num_slabs = "ceil(least(vertices / 8, 4 * sqrt(vertices)))"
    padded_shapes = shapes.selectExpr(
        "shape_id",
        "geom_type",
        "pieces",
        f"greatest((ymax - ymin) / {num_slabs} * 1.001D, {margin} / 2, 1e-9) AS slab_height",
        *(
            f"{bound} {sign} {margin} AS {bound}"
            for bound, sign in zip(BOX_COLUMNS, "--++")
        ),
    )
    slab_index_sql = "floor(({} - ymin) / slab_height)".format
    min_slab = slab_index_sql(f"least(y0, y1) - {margin}")
    max_slab = slab_index_sql(f"greatest(y0, y1) + {margin}")
    edges = explode_edges(explode_rings(padded_shapes), x, y).selectExpr(
        "shape_id",
        f"explode(sequence({min_slab}, {max_slab})) AS slab",
        "geom_type = 'polygon' AS encloses",
        *("piece_no", "x0", "y0", "x1", "y1"),
    )
    candidates = (
        BoxIndex(padded_shapes.drop("geom_type", "pieces"))
        .join(positions, "x", "y")
        .selectExpr("shape_id", "x", "y", "weight", f"{slab_index_sql('y')} AS slab")
    )
    within_distance = (
        f"{_SQUARED_DISTANCE} <= {sql_double(max_distance * max_distance)}"
        if max_distance
        else "false"
    )
    # Cast a ray east and XOR the piece's hash at each crossing, so only pieces containing the point contribute.
    has_odd_crossings = (
        f"coalesce(bit_xor(xxhash64(piece_no)) FILTER (WHERE {_CROSSES_RAY}), 0) != 0"
    )
    return (
        Lookup(materialize(edges), ["shape_id", "slab"])
        .join(
            candidates,
            expr(f"{_CROSSES_RAY} OR {_ON_EDGE} OR {within_distance}"),
            "left",
        )
        .groupBy("shape_id", "x", "y", "weight")
        .agg(
            expr(f"{has_odd_crossings} OR count_if({_ON_EDGE}) > 0 AS held"),
            expr(f"count_if({within_distance}) > 0 AS close"),
        )
        .groupBy("shape_id")
        .agg(
            expr("sum(weight) FILTER (WHERE held) AS inside"),
            expr("sum(weight) FILTER (WHERE close AND NOT held) AS nearby"),
            expr("sum(weight) AS in_box"),
        )
    )
