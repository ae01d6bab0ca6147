"""Schemas and loaders for the Parquet tables in a data folder, each stored as ``<name>.parquet``.

``cab_trips``
    The trip feed, with ingestion timestamps. Rows with the same ``trip_id`` and ``received_at`` are duplicates; a
    later ``received_at`` is a correction. Points are ``(lon,lat)`` strings.
``trip_lines``
    Raw ``;``-separated lines of the same feed.
``trip_export``
    A second fleet's export, including header rows. The pickup coordinates are in ``c5`` and ``c6``.
``pickup_points``
    The locations used for co-location analysis and maps.
``zones``, ``curb_zones``
    A small table of district bounding boxes and a large table of curb sections, as ``x1,y1,x2,y2`` strings.
``landmarks``, ``footprints``
    A small table of landmarks and a large table of buildings, as shapes (see ``hailgrid.functions.shapes``).
``landmark_files``, ``survey_files``
    Shapefile folders, one row per file.

Fields are stored as the raw strings from the feeds. The functions defined after ``load`` drop invalid rows but do
not deduplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailgrid.functions.earth import to_web_mercator
from hailgrid.functions.shapes import PIECES_TYPE, is_valid_shape
from hailgrid.sources import records

_SHAPE_SCHEMA = f"site_name string, kind string, geom_type string, pieces {PIECES_TYPE}"
_FILE_SCHEMA = "file_path string, file_bytes binary"

SCHEMAS = {
    "cab_trips": (
        "trip_id bigint, vendor string, pickup_time string, dropoff_time string, passengers string, "
        "miles string, pickup_point string, dropoff_point string, payment string, fare string, "
        "remark string, received_at timestamp_ntz"
    ),
    "trip_lines": "line_id bigint, file_name string, raw_line string",
    "trip_export": "line_id bigint, file_name string, "
    + ", ".join(f"c{i} string" for i in range(11)),
    "pickup_points": "point_id bigint, lon string, lat string",
    "zones": "zone_id bigint, rectangle string",
    "curb_zones": "curb_id bigint, rectangle string",
    "landmarks": f"landmark_id bigint, {_SHAPE_SCHEMA}",
    "footprints": f"footprint_id bigint, {_SHAPE_SCHEMA}",
    "landmark_files": _FILE_SCHEMA,
    "survey_files": _FILE_SCHEMA,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load all rows of a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pickup ``lon, lat`` of each trip row."""
    return records.parse_trip_locations(
        load(spark, data_dir, "cab_trips").select("pickup_point")
    ).select("lon", "lat")


def load_timestamped_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``pickup_ts, lon, lat`` for each trip row."""
    trips_df = load(spark, data_dir, "cab_trips").select("pickup_time", "pickup_point")
    return records.parse_trip_times_and_locations(trips_df).select(
        "pickup_ts", "lon", "lat"
    )


def export_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``line_id, lon, lat`` for each row of the second fleet's export."""
    export_df = load(spark, data_dir, "trip_export").select("line_id", "c5", "c6")
    return records.parse_coordinates(export_df, "c5", "c6").select(
        "line_id", "lon", "lat"
    )


def load_study_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``point_id, lon, lat`` from ``pickup_points`` and add ``x, y`` in Web Mercator metres."""
    points_df = records.parse_coordinates(
        load(spark, data_dir, "pickup_points"), "lon", "lat"
    )
    return points_df.withColumns(to_web_mercator())


def zone_lines(spark: SparkSession, data_dir: str, name: str = "zones") -> DataFrame:
    """Load ``zone_id, rectangle`` and the parsed bounding box for each row of a zone table."""
    return records.parse_zone_boxes(
        load(spark, data_dir, name).toDF("zone_id", "rectangle")
    )


def load_valid_shapes(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the rows of a geometry layer that have a valid shape."""
    return load(spark, data_dir, name).filter(is_valid_shape())
