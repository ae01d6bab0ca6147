"""Intermediate results of the field parsers. Unparseable rows are kept with nulls so that they can be identified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hailgrid import city
from hailgrid.functions import clock, text
from hailgrid.functions.planar import cell_index, make_point
from hailgrid.sources import delimited, records, tables


def _select_trip_field(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return tables.load(spark, data_dir, "cab_trips").select(
        "trip_id", "received_at", column
    )


def bare_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip row's pickup point with and without parentheses."""
    return _select_trip_field(spark, data_dir, "pickup_point").withColumn(
        "bare_point", text.strip_parens("pickup_point")
    )


def pickup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip row's raw pickup point and its parsed ``lon, lat``."""
    return records.parse_trip_locations(
        _select_trip_field(spark, data_dir, "pickup_point"), "null"
    )


def pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip row's pickup coordinates with their grid cell indexes."""
    cell_size = city.LOCATIONS.step
    return pickup_positions(spark, data_dir).withColumns(
        {"x": cell_index("lon", cell_size), "y": cell_index("lat", cell_size)}
    )


def pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip row's raw pickup time and its parsed ``pickup_ts``."""
    return _select_trip_field(spark, data_dir, "pickup_time").withColumn(
        "pickup_ts", text.parse_timestamp("pickup_time")
    )


def pickup_month_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip rows by day of month, aggregated across all months."""
    return (
        pickup_times(spark, data_dir)
        .groupBy(clock.day_of_month("pickup_ts").alias("z"))
        .count()
    )


def pickup_year_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip rows by day of year, which helps detect misconfigured clocks."""
    return (
        pickup_times(spark, data_dir)
        .groupBy(clock.day_of_year("pickup_ts").alias("z"))
        .count()
    )


def curb_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curb zone row's raw rectangle and its normalized bounding box."""
    return records.parse_zone_boxes(tables.load(spark, data_dir, "curb_zones"), "null")


def decimal_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study point's coordinates, rounded to 14 decimal places."""
    return records.parse_decimal_coordinates(
        tables.load(spark, data_dir, "pickup_points"), "lon", "lat", "null"
    )


def point_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each study point's decimal coordinates to ``x, y`` doubles."""
    points = decimal_coordinates(spark, data_dir).withColumn(
        "point", make_point("lon", "lat")
    )
    return points.select("point_id", "point.*")


def export_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's pickup columns as ``x, y``, including headers. Empty fields are null, as in a file read."""
    return tables.load(spark, data_dir, "trip_export").selectExpr(
        "nullif(c5, '') AS x", "nullif(c6, '') AS y"
    )


def export_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's ``x, y``, dropping all rows that match its first (header) row."""
    first_row = (
        tables.load(spark, data_dir, "trip_export")
        .orderBy("line_id")
        .select("c5", "c6")
        .first()
    )
    header = first_row and [field or None for field in first_row]
    return delimited.drop_header_rows(export_coordinates(spark, data_dir), header)


def export_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export rows, excluding headers."""
    return export_without_headers(spark, data_dir).agg(expr("count(*) AS row_count"))
