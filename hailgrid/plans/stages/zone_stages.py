"""Stages of the hot-zone analysis, from the containment test to the CSV report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailgrid import city
from hailgrid.functions.planar import rect_contains
from hailgrid.operators.boxes import BoxIndex
from hailgrid.operators.ranking import add_global_row_number
from hailgrid.operators.zones import count_by_zone
from hailgrid.plans.stages.field_stages import pickup_positions
from hailgrid.sources import delimited, tables
from hailgrid.workspace import resolve_output_path


def pickups_in_study_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``in_area`` flag to each trip row, null if its pickup point cannot be parsed."""
    return pickup_positions(spark, data_dir).withColumn(
        "in_area", rect_contains(city.STUDY_AREA, "lon", "lat")
    )


def zone_pickup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each zone row to every pickup that it contains."""
    pairs = BoxIndex(tables.zone_lines(spark, data_dir)).join(
        pickup_positions(spark, data_dir)
    )
    return pairs.select("zone_id", "trip_id", "received_at", "lon", "lat")


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``count`` of zone-pickup pairs per rectangle string."""
    return count_by_zone(
        tables.load_pickup_locations(spark, data_dir),
        tables.zone_lines(spark, data_dir),
    )


def sorted_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone counts with a ``place`` row number, ordered by rectangle string."""
    return add_global_row_number(zone_counts(spark, data_dir), ["rectangle"])


def write_zone_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sorted counts to a single CSV file unless ``output`` exists, then read ``output`` back."""
    output = resolve_output_path(spark, output, "zones")
    delimited.write_report(
        zone_counts(spark, data_dir),
        output,
        ["rectangle"],
        ["rectangle", "count"],
        "ignore",
    )
    return delimited.read_report(spark, output, "rectangle string, count bigint")
