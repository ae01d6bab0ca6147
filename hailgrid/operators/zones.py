"""Count pickups per zone, with zones keyed by their exact rectangle string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailgrid.functions.planar import BOX_COLUMNS
from hailgrid.operators.box_totals import count_in_boxes
from hailgrid.workspace import materialize


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Return one row per ``rectangle`` string, with its bounding box and its occurrence count as ``listings``."""
    return zones.groupBy("rectangle", *BOX_COLUMNS).agg(expr("count(*) AS listings"))


def count_by_zone(
    points: DataFrame,
    zones: DataFrame,
    dedupe_zones: bool = False,
    include_empty: bool = False,
) -> DataFrame:
    """Return the ``count`` of ``lon, lat`` points per ``rectangle``, for a zone file of any size.

    A point is counted in every zone that contains it. A rectangle listed twice has its count doubled unless
    ``dedupe_zones`` is set. Zones with no points are omitted unless ``include_empty`` is set.
    """
    zone_pickups = count_in_boxes(materialize(deduplicate_zones(zones)), points)
    counts = zone_pickups.selectExpr(
        "rectangle",
        "pickups AS count" if dedupe_zones else "pickups * listings AS count",
    )
    return counts if include_empty else counts.filter("count > 0")
