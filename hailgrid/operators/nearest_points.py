"""Exact k-nearest-neighbour (kNN) search from sites (``cx, cy``) to points (``x, y``), with no distance limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from hailgrid.functions.planar import max_distance_to_box, point_bounds
from hailgrid.operators.distance import join_within_distance
from hailgrid.operators.grid import spread
from hailgrid.operators.lookup import Lookup
from hailgrid.operators.ranking import get_top_k_rows
from hailgrid.workspace import materialize

_CELL_COLUMNS = ["level", "cell_x", "cell_y"]

# Number of grid levels, with cell sizes of 4, 16, 64, ... metres. The coarsest is wider than the projected world.
_SEARCH_LEVELS = 15


def find_nearest_points(
    points: DataFrame, sites: DataFrame, point_key: str, site_key: str, k: int
) -> DataFrame:
    """Return each site's ``k`` nearest points with their rank (``place``) and ``distance_m``.

    Point counts on a multi-resolution grid give each site a search radius guaranteed to contain ``k`` points: small
    in dense areas and large in sparse ones. A single distance join on those radii then finds the neighbours.
    Ties are broken by lowest ``point_key``.
    """
    # At most k coincident points can be among any site's k nearest neighbours.
    points = materialize(
        get_top_k_rows(
            points.select(point_key, "x", "y"), [point_key], k, by=["x", "y"]
        ).drop("place")
    )
    centres = sites.select("cx", "cy").distinct()
    radii = materialize(_compute_search_radii(points, centres, min(k, points.count())))
    neighbours = get_top_k_rows(
        join_within_distance(points, radii, "radius"),
        ["distance_m", point_key],
        k,
        by=["cx", "cy"],
    )
    return sites.join(neighbours, ["cx", "cy"]).select(
        site_key, "place", point_key, "distance_m"
    )


def _compute_search_radii(
    points: DataFrame, centres: DataFrame, min_points: int
) -> DataFrame:
    """Compute a ``radius`` around each centre that contains at least ``min_points`` points."""

    def explode_grid_levels(df: DataFrame, x: str, y: str) -> DataFrame:
        return df.selectExpr(
            x, y, f"explode(sequence(1, {_SEARCH_LEVELS})) AS level"
        ).selectExpr(
            "*",
            f"floor({x} / shiftleft(1L, 2 * level)) AS cell_x",
            f"floor({y} / shiftleft(1L, 2 * level)) AS cell_y",
        )

    neighbour_cells = spread(
        explode_grid_levels(centres, "cx", "cy"), ["cell_x", "cell_y"]
    ).select("cx", "cy", *_CELL_COLUMNS)
    # Only count cells around a centre. A hashed join key is faster, and a collision only counts an extra cell.
    cell_hash = xxhash64(*_CELL_COLUMNS).alias("cell_hash")
    neighbour_lookup = Lookup(
        materialize(neighbour_cells.select(cell_hash).distinct()), ["cell_hash"]
    )
    cell_stats = (
        neighbour_lookup.join(
            explode_grid_levels(points, "x", "y").select("*", cell_hash),
            how="left_semi",
        )
        .groupBy(*_CELL_COLUMNS)
        .agg(expr("count(*) AS points"), *point_bounds())
    )
    distance_window = Window.partitionBy("cx", "cy", "level").orderBy("reach")
    return (
        Lookup(materialize(cell_stats), _CELL_COLUMNS)
        .join(neighbour_cells)
        .withColumn("reach", max_distance_to_box())
        .withColumn("covered", F.sum("points").over(distance_window))
        .filter(f"covered >= {min_points}")
        .groupBy("cx", "cy")
        .agg(expr("min(reach) AS radius"))
    )
