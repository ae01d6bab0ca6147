"""Distance joins and counts between points (``x, y``) and centres (``cx, cy``) in projected metres."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    expr,
    floor,
    lit,
    struct,
)

from hailgrid.functions.earth import EARTH_RADIUS_M, haversine_distance
from hailgrid.functions.expressions import with_columns_no_inline, sql_double
from hailgrid.functions.planar import (
    BOX_COLUMNS,
    box_bounds,
    distance,
    max_distance_to_box,
    min_distance_to_box,
    point_bounds,
)
from hailgrid.operators.boxes import BoxIndex
from hailgrid.operators.lookup import Lookup, parallelism
from hailgrid.workspace import materialize

# Bounding box padding in metres, so that rounding error can't drop a point exactly on the circle.
_MARGIN = 1e-6

# With more centres than this within one radius of each other, points are pre-aggregated by cell.
CROWDED_CENTRES = 24

_CELL_KEY = ["cell_x", "cell_y"]
# Maximum depth of the quadtree nested in one row, which holds at most 4**depth leaf cells.
_MAX_NESTING_DEPTH = 6


def with_circle_bounds(
    centres: DataFrame, radius: float | str, margin: float = 0.0
) -> DataFrame:
    """Add each circle's bounding box. ``radius`` is either a constant or a column name."""
    buffer = f"({radius if isinstance(radius, str) else sql_double(radius)} + {sql_double(margin)})"
    return centres.selectExpr(
        "*",
        f"cx - {buffer} AS xmin",
        f"cy - {buffer} AS ymin",
        f"cx + {buffer} AS xmax",
        f"cy + {buffer} AS ymax",
    )


def join_within_distance(
    points: DataFrame, centres: DataFrame, radius: float | str
) -> DataFrame:
    """Join each point to every centre at most ``radius`` away, adding ``distance_m``."""
    candidates = (
        BoxIndex(with_circle_bounds(centres, radius, _MARGIN))
        .join(points, "x", "y")
        .drop(*BOX_COLUMNS)
    )
    radius_sql = radius if isinstance(radius, str) else sql_double(radius)
    return candidates.withColumn("distance_m", distance()).filter(
        f"distance_m <= {radius_sql}"
    )


def join_within_ground_distance(
    points: DataFrame, centres: DataFrame, radius: float
) -> DataFrame:
    """Like ``join_within_distance``, using the haversine distance from ``lon, lat`` to ``centre_lon, centre_lat``."""
    angle = sql_double((radius + 1) / EARTH_RADIUS_M)
    delta_lon = f"degrees(asin(sin({angle}) / cos(radians(centre_lat))))"
    # Use the full longitude range for a circle that covers a pole or crosses the antimeridian.
    wraps_around = f"abs(radians(centre_lat)) + {angle} >= pi() / 2 OR abs(centre_lon) + {delta_lon} >= 180"
    boxes = centres.selectExpr(
        "*",
        f"if({wraps_around}, -180D, centre_lon - {delta_lon}) AS xmin",
        f"centre_lat - degrees({angle}) AS ymin",
        f"if({wraps_around}, 180D, centre_lon + {delta_lon}) AS xmax",
        f"centre_lat + degrees({angle}) AS ymax",
    )
    candidates = BoxIndex(boxes).join(points).drop(*BOX_COLUMNS)
    ground_distance = haversine_distance("lon", "lat", "centre_lon", "centre_lat")
    return candidates.withColumn("distance_m", ground_distance).filter(
        f"distance_m <= {sql_double(radius)}"
    )


def ring_index(radii: Sequence[float], distance_col: str = "distance_m") -> Column:
    """Return the 1-based index of the first of the ascending ``radii`` that is at least ``distance_col``."""
    return expr(
        " + ".join(
            ["1", *(f"int({distance_col} > {sql_double(radius)})" for radius in radii)]
        )
    )


def ring_counts(
    points: DataFrame,
    centres: DataFrame,
    radii: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the exact (centre, point) ``pairs`` per distance ``ring``, using one join for all ``radii``.

    ``by`` may name columns from either side. Centres are deduplicated by position before the join, and pairs are
    aggregated map-side.
    """
    centre_keys = [name for name in by if name in centres.columns]
    point_keys = [name for name in by if name not in centre_keys]
    points = points.select("x", "y", *point_keys)
    sites = centres.select("cx", "cy").distinct()
    if radii[-1] > 0 and _mean_centres_per_cell(sites, radii[-1]) > CROWDED_CENTRES:
        hits = _hits_by_cell(points, sites, radii)
    else:
        hits = join_within_distance(points, sites, radii[-1]).withColumns(
            {"ring": ring_index(radii), "points": lit(1)}
        )
    site_counts = hits.groupBy("cx", "cy", *point_keys, "ring").agg(
        expr("sum(points) AS points")
    )
    weights = centres.groupBy("cx", "cy", *centre_keys).agg(expr("count(*) AS copies"))
    return (
        site_counts.join(weights, ["cx", "cy"])
        .groupBy(*by, "ring")
        .agg(expr("sum(points * copies) AS pairs"))
    )


def _mean_centres_per_cell(centres: DataFrame, cell_size: float) -> float:
    """Return the number of centres in each centre's grid cell, averaged over all centres."""
    cell_counts = centres.groupBy(
        floor(col("cx") / cell_size), floor(col("cy") / cell_size)
    ).count()
    return cell_counts.selectExpr(
        "coalesce(sum(double(count) * count) / sum(count), 0)"
    ).first()[0]


def _hits_by_cell(
    points: DataFrame, centres: DataFrame, radii: Sequence[float]
) -> DataFrame:
    """Return partial counts of ``points`` per centre and ``ring``, optimized for heavily overlapping circles.

    Points are pre-aggregated into quadtree cells, and centres are joined only to the root cells. A cell that lies
    within one ring contributes its whole count. Only cells that cross a ring boundary are expanded, level by level
    down to individual points. Leaf cells shrink as the point count grows, so the fraction of pairs compared falls
    on larger inputs.
    """
    point_count = points.count()
    splits = min(max(point_count ** (1 / 3) / 3, 4), 1024)
    cell_size = radii[-1] / len(radii) / splits
    levels = min(math.ceil(math.log2(splits)), _MAX_NESTING_DEPTH)
    points = points.selectExpr(
        "*",
        *(f"floor({axis} / {sql_double(cell_size)}) AS cell_{axis}" for axis in "xy"),
    )
    keys = [name for name in points.columns if name not in ("x", "y", *_CELL_KEY)]

    cells = points.groupBy(*keys, *_CELL_KEY).agg(
        expr("count(*) AS points"), *point_bounds()
    )
    # All levels share one shuffle. Set its partition count explicitly: cells are few, but each joins many centres.
    root_columns = [
        expr(f"shiftright({name}, {levels}) AS top_{name}") for name in _CELL_KEY
    ]
    root_keys = [*keys, "top_cell_x", "top_cell_y"]
    num_partitions = min(parallelism(points.sparkSession), 1 + point_count // 3000)
    cells = cells.select("*", *root_columns).repartition(num_partitions, *root_keys)
    for _ in range(levels):
        children = collect_list(
            struct(*(name for name in cells.columns if name not in root_keys))
        ).alias("parts")
        parent_keys = (expr(f"shiftright({name}, 1) AS {name}") for name in _CELL_KEY)
        cells = cells.groupBy(*root_keys, *parent_keys).agg(
            expr("sum(points) AS points"), *box_bounds(), children
        )

    corners = cells.withColumnsRenamed(dict(zip(BOX_COLUMNS, ("x", "y", "x2", "y2"))))
    hits = join_within_distance(
        corners, centres, radii[-1] + 1.5 * cell_size * 2**levels
    )
    hits = _with_rings(
        hits.withColumnsRenamed(dict(zip(("x", "y", "x2", "y2"), BOX_COLUMNS))), radii
    )
    for level in reversed(range(levels)):
        exploded = hits.withColumn(
            "part", explode_outer(expr("if(ring < last_ring, parts, NULL)"))
        )
        cols = (
            f"coalesce(part.{name}, {name}) AS {name}"
            for name in (*_CELL_KEY, "points", *BOX_COLUMNS)
        )
        hits = _with_rings(
            exploded.selectExpr(
                *keys, *centres.columns, *cols, *(["part.parts"] if level else [])
            ),
            radii,
        )

    boundary_key = (
        expr(f"if(ring < last_ring, {name}, NULL) AS {name}") for name in _CELL_KEY
    )
    hits = materialize(
        hits.groupBy(*keys, *centres.columns, "ring", *boundary_key).agg(
            expr("sum(points) AS points")
        )
    )
    point_hits = (
        Lookup(
            hits.filter("cell_x IS NOT NULL").drop("ring", "points"),
            [*keys, *_CELL_KEY],
        )
        .join(points, distance() <= radii[-1])
        .withColumn("distance_m", distance())
        .withColumns({"ring": ring_index(radii), "points": lit(1)})
    )
    return hits.filter("cell_x IS NULL").unionByName(point_hits.select(hits.columns))


def _with_rings(cells: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Add the first ``ring`` and ``last_ring`` each cell's box intersects, dropping cells beyond the largest radius."""
    distances = cells.withColumns(
        {"near": min_distance_to_box(), "far": max_distance_to_box()}
    )
    rings = with_columns_no_inline(
        distances,
        {"ring": ring_index(radii, "near"), "last_ring": ring_index(radii, "far")},
    )
    return rings.filter(f"ring <= {len(radii)}")


def pairs_by_radius(
    rings: DataFrame, radii: Sequence[float], groups: DataFrame | None = None
) -> DataFrame:
    """Accumulate ring counts into one row per ``step``, with its ``distance_m`` and cumulative ``pairs``.

    For grouped ring counts, ``groups`` lists the groups to report, so that groups with no pairs are included.
    """
    keys = []
    if groups is not None:
        keys = groups.columns
        rings = rings.unionByName(groups, allowMissingColumns=True)
    steps = ", ".join(
        f"named_struct('step', {step}, 'distance_m', {sql_double(radius)}, "
        f"'pairs', coalesce(sum(pairs) FILTER (WHERE ring <= {step}), 0))"
        for step, radius in enumerate(radii, start=1)
    )
    return (
        rings.groupBy(*keys)
        .agg(expr(f"array({steps}) AS steps"))
        .selectExpr(*keys, "inline(steps)")
    )
