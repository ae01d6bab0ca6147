"""Ingest raw feeds into typed tables and run data quality checks before analysis."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, isnull, lit, upper, when

from hailgrid import city
from hailgrid.functions import shapes
from hailgrid.functions.planar import BOX_COLUMNS
from hailgrid.functions.text import label, parse_rect, parse_timestamp
from hailgrid.operators.grid import assign_cells
from hailgrid.operators.sampling import stratified_sample
from hailgrid.sources import delimited, records, tables
from hailgrid.sources.shapefile import Shapefiles
from hailgrid.workspace import materialize, resolve_output_path, save_table


class CleanExport(NamedTuple):
    """An export's pickup coordinates ``x, y``, with counts of data ``rows`` and dropped ``headers``."""

    points: DataFrame
    rows: int
    headers: int


def clean_export(spark: SparkSession, export_path: str) -> CleanExport:
    """Select the pickup coordinates from the raw export and drop header rows."""
    export = delimited.read_export(spark, export_path)
    coordinates = materialize(export.selectExpr("c5 AS x", "c6 AS y"))
    is_header = delimited.is_header(
        coordinates, delimited.first_line(export, ["c5", "c6"])
    )
    return CleanExport(
        coordinates.filter(~is_header),
        *coordinates.agg(count_if(~is_header), count_if(is_header)).first(),
    )


def run_trip_ingest(raw_lines: DataFrame, output: str) -> DataFrame:
    """Route each ``raw_line`` to one of two tables under ``output``, and return their union.

    Valid rows are typed and written to ``pickups``, partitioned by ``pickup_date``. Invalid rows go to ``quarantine``
    unchanged, with the reason in ``status``. A rerun overwrites both. Other columns of ``raw_lines`` pass through.
    """
    passthrough_cols = [name for name in raw_lines.columns if name != "raw_line"]
    classified = records.classify_trip_lines(raw_lines)
    classified = materialize(
        classified.withColumn("raw_line", expr("if(status = 'ok', NULL, raw_line)"))
    )
    accepted = classified.filter("status = 'ok'").selectExpr(
        *passthrough_cols, "pickup_ts", "lon", "lat", "date(pickup_ts) AS pickup_date"
    )
    rejected = classified.filter("status != 'ok'").select(
        *passthrough_cols, "raw_line", "status"
    )
    pickups = save_table(
        accepted, f"{output}/pickups", ["pickup_date"], mode="overwrite"
    )
    quarantine = save_table(rejected, f"{output}/quarantine", mode="overwrite")
    return pickups.selectExpr(
        *passthrough_cols, "'ok' AS status", "pickup_ts", "lon", "lat"
    ).unionByName(quarantine.drop("raw_line"), allowMissingColumns=True)


def ingest_trip_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw trip files, and return each line's status and typed values."""
    return run_trip_ingest(
        tables.load(spark, data_dir, "trip_lines"),
        resolve_output_path(spark, output, "ingest"),
    )


def trip_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, correction, malformed, zero-coordinate, off-grid and late rows per vendor and arrival date."""
    trips = tables.load(spark, data_dir, "cab_trips").select(
        "trip_id",
        "received_at",
        "vendor",
        "pickup_point",
        parse_timestamp("pickup_time").alias("pickup_ts"),
    )
    quality_flags = {
        "bad_points": isnull("lon"),
        "bad_times": isnull("pickup_ts"),
        "zero_points": expr("lon = 0 AND lat = 0"),
        "off_grid": ~city.LOCATIONS.holds(),
        "late_rows": expr(
            f"received_at > pickup_ts + INTERVAL {city.LATE_AFTER_HOURS} HOURS"
        ),
    }
    versions = materialize(
        assign_cells(records.parse_trip_locations(trips, "null"), city.LOCATIONS)
        .withColumns(quality_flags | {"vendor_code": label(upper("vendor"), "UNKNOWN")})
        .groupBy("trip_id", "received_at", "vendor_code", *quality_flags)
        .agg(expr("count(*) AS copies"))
    )
    # Every row is a correction except a trip's first version and its duplicates. Subtracting those from the total
    # avoids a join back to the trips, which would be skewed by a trip with many versions.
    first_version_counts = (
        versions.groupBy("trip_id")
        .agg(expr("min((received_at, vendor_code, copies)) AS first"))
        .groupBy("first.vendor_code", expr("date(first.received_at) AS arrival_date"))
        .agg(expr("sum(first.copies) AS originals"))
    )
    totals = versions.groupBy(
        "vendor_code", expr("date(received_at) AS arrival_date")
    ).agg(
        expr("sum(copies) AS total_rows"),
        expr("sum(copies - 1) AS repeats"),
        *(expr(f"sum(if({flag}, copies, 0)) AS {flag}") for flag in quality_flags),
    )
    return totals.join(
        first_version_counts, ["vendor_code", "arrival_date"], "left"
    ).selectExpr(
        "vendor_code",
        "arrival_date",
        "total_rows",
        "repeats",
        "total_rows - coalesce(originals, 0) AS corrections",
        *quality_flags,
    )


def load_zone_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each zone file's distinct rectangle strings with their bounding box, occurrence count and ``status``.

    The status is unreadable, no_area, swapped (corners in the wrong order) or ok.
    """
    district_zones, curb_zones = (
        tables.load(spark, data_dir, name)
        .toDF("line", "rectangle")
        .withColumn("zone_file", lit(name))
        for name in ("zones", "curb_zones")
    )
    distinct_zones = (
        district_zones.unionByName(curb_zones)
        .groupBy("zone_file", "rectangle")
        .agg(expr("min(line) AS first_line"), expr("count(*) AS listings"))
    )
    status_expr = """CASE
        WHEN x1 IS NULL THEN 'unreadable'
        WHEN x1 = x2 OR y1 = y2 THEN 'no_area'
        WHEN x1 > x2 OR y1 > y2 THEN 'swapped'
        ELSE 'ok' END"""
    catalog = records.with_bounding_box(
        records.parse_rows(distinct_zones, parse_rect("rectangle"), "null")
    ).selectExpr(
        "zone_file",
        "first_line",
        "rectangle",
        "listings",
        f"{status_expr} AS status",
        *BOX_COLUMNS,
    )
    return save_table(catalog, resolve_output_path(spark, output, "catalog"))


def audit_shapefile_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each shapefile set in the directory tree, reporting the reason for any that cannot be loaded."""
    return Shapefiles(tables.load(spark, data_dir, "survey_files")).audit()


def run_shapefile_ingest(files: DataFrame, output: str) -> DataFrame:
    """Write records from valid shapefile sets to ``geometries`` and list invalid sets in ``rejected_sets``.

    Returns the geometry table. The attributes NAME and KIND also become the columns ``site_name`` and ``kind``.
    """
    shapefiles = Shapefiles(files)
    save_table(
        shapefiles.audit().filter("status != 'sound'").drop("records"),
        f"{output}/rejected_sets",
    )
    geometries = shapefiles.geometries().selectExpr(
        "*", "attributes['NAME'] AS site_name", "attributes['KIND'] AS kind"
    )
    return save_table(geometries, f"{output}/geometries")


def ingest_shapefile_geometries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest shapefile geometries of any type, and return each with its vertex count and, if valid, its bounds."""
    files = tables.load(spark, data_dir, "survey_files")
    geometries = run_shapefile_ingest(
        files, resolve_output_path(spark, output, "shapes")
    )
    bounds = [
        when(col("usable"), bound).alias(name)
        for name, bound in shapes.shape_bounds().items()
    ]
    return geometries.withColumn("usable", shapes.is_valid_shape()).select(
        "set_path",
        "record_no",
        "geom_type",
        "site_name",
        "kind",
        shapes.vertex_count().alias("vertices"),
        *bounds,
    )


def ingest_shapefile_polygons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the shapefiles' individual polygons; return each with its hole count, vertex count and projected area."""
    polygons = Shapefiles(tables.load(spark, data_dir, "survey_files")).polygons()
    return (
        save_table(polygons, resolve_output_path(spark, output, "polygons"))
        .withColumn("pieces", array("rings"))
        .withColumn("projected", shapes.projected_pieces()[0])
        .select(
            "set_path",
            "record_no",
            "polygon_no",
            expr("size(rings) - 1 AS holes"),
            shapes.vertex_count().alias("vertices"),
            shapes.polygon_area("projected").alias("area_m2"),
        )
    )


def stratified_pickup_subset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Take a 1% sample of the export's pickups, stratified by location, write it as point files, and return it.

    Every location keeps at least one row, and each row's ``weight`` scales results up to the full dataset.
    """
    pickups = assign_cells(tables.export_pickups(spark, data_dir), city.LOCATIONS)
    sample = materialize(stratified_sample(pickups, ["x", "y"], "line_id", one_in=100))
    delimited.write_points(sample, resolve_output_path(spark, output, "subset"))
    return sample
