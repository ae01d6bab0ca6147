"""Web Mercator projection (EPSG:3857), and distances and areas on its reference sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, log, radians, sin, sqrt, tan

from hailgrid.functions.expressions import ColumnOrName, column
from hailgrid.functions.planar import Box

EARTH_RADIUS_M = 6378137.0


def to_web_mercator(
    lon: ColumnOrName = "lon",
    lat: ColumnOrName = "lat",
    output_cols: tuple[str, str] = ("x", "y"),
) -> dict[str, Column]:
    """Project degrees to Web Mercator metres, which overstate ground distances by a factor of ``1 / cos(lat)``."""
    x = column(lon) * EARTH_RADIUS_M * math.pi / 180
    y = log(tan(column(lat) * math.pi / 360 + math.pi / 4)) * EARTH_RADIUS_M
    return {output_cols[0]: x, output_cols[1]: y}


def project_box(box: Box) -> Box:
    """Project a bounding box from degrees to Web Mercator metres."""
    west, east = (EARTH_RADIUS_M * lon * math.pi / 180 for lon in (box.xmin, box.xmax))
    south, north = (
        EARTH_RADIUS_M * math.log(math.tan(math.pi / 4 + lat * math.pi / 360))
        for lat in (box.ymin, box.ymax)
    )
    return Box(west, south, east, north)


def haversine_distance(
    lon1: ColumnOrName, lat1: ColumnOrName, lon2: ColumnOrName, lat2: ColumnOrName
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lon1, lat1, lon2, lat2 = map(radians, (lon1, lat1, lon2, lat2))
    haversine = (
        sin((lat2 - lat1) / 2) ** 2
        + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    )
    return atan2(sqrt(haversine), sqrt(F.abs(1 - haversine))) * (2 * EARTH_RADIUS_M)


def spherical_box_area(
    west: ColumnOrName | float,
    south: ColumnOrName | float,
    east: ColumnOrName | float,
    north: ColumnOrName | float,
) -> Column:
    """Compute the area bounded by two meridians and two parallels, in square metres."""
    sin_lat_diff = sin(radians(column(north))) - sin(radians(column(south)))
    return radians(column(east) - column(west)) * EARTH_RADIUS_M**2 * sin_lat_diff
