"""Zone-level trip counts, profiles and flows, plus coverage gaps and overlaps in the zone files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    row_number,
)

from hailgrid import city
from hailgrid.functions import clock
from hailgrid.functions.earth import spherical_box_area, to_web_mercator
from hailgrid.functions.planar import BOX_COLUMNS, box_bounds
from hailgrid.functions.text import parse_point, strip_parens
from hailgrid.operators.box_totals import (
    count_in_boxes,
    count_in_components,
    label_box_components,
)
from hailgrid.operators.boxes import BoxIndex, weighted_positions
from hailgrid.operators.grid import assign_cells
from hailgrid.operators.medians import geometric_medians
from hailgrid.operators.ranking import get_latest_versions, add_global_row_number
from hailgrid.operators.zones import deduplicate_zones
from hailgrid.sources import records, tables
from hailgrid.workspace import materialize

# 2**14 registers give distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def build_zone_index(spark: SparkSession, data_dir: str) -> BoxIndex:
    """Build a spatial index of the district zones, deduplicated by rectangle string."""
    return BoxIndex(
        deduplicate_zones(tables.zone_lines(spark, data_dir)).drop("listings")
    )


def _deduplicate_zone_lines(zone_lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per box and ``extra_keys``, with the lowest ``zone_id`` and the row count as ``listings``."""
    grouped = zone_lines.groupBy(*extra_keys, *BOX_COLUMNS)
    return materialize(
        grouped.agg(expr("min(zone_id) AS zone_id"), expr("count(*) AS listings"))
    )


def tag_trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each trip row to the zone rows containing its pickup. Unmatched rows appear once, with nulls."""
    trips = tables.load(spark, data_dir, "cab_trips").select(
        "trip_id", "received_at", "pickup_point"
    )
    tagged = BoxIndex(tables.zone_lines(spark, data_dir)).join(
        records.parse_trip_locations(trips, "null"), how="left"
    )
    stripped_point = strip_parens("pickup_point").alias("bare_point")
    return tagged.select(
        "trip_id", "received_at", stripped_point, "zone_id", "rectangle"
    )


def zone_density_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zones by pickups per square kilometre.

    Unlike the raw zone count, this uses only the latest version of each trip, deduplicates zone rows with the
    same bounding box, and keeps zones with no pickups.
    """
    trips = tables.load(spark, data_dir, "cab_trips").select(
        "trip_id", "received_at", "pickup_point"
    )
    latest = get_latest_versions(
        records.parse_trip_locations(trips, "null").drop("pickup_point")
    ).select("lon", "lat")
    zones = _deduplicate_zone_lines(tables.zone_lines(spark, data_dir))
    counts = (
        BoxIndex(zones).join(latest).groupBy("zone_id").agg(expr("count(*) AS pickups"))
    )
    densities = (
        zones.join(counts, "zone_id", "left")
        .fillna(0, ["pickups"])
        .select(
            "zone_id",
            "listings",
            "pickups",
            (spherical_box_area(*BOX_COLUMNS) / 1e6).alias("area_km2"),
        )
        .selectExpr("*", "try_divide(pickups, area_km2) AS density")
    )
    ranked = add_global_row_number(densities, [desc_nulls_last("density"), "zone_id"])
    return ranked.withColumn("place", expr("int(place)"))


def hot_curb_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per rectangle in the large curb file, whose boxes range from a parking bay to a neighborhood."""
    zones = _deduplicate_zone_lines(
        tables.zone_lines(spark, data_dir, "curb_zones"), "rectangle"
    )
    counts = count_in_boxes(zones, tables.load_pickup_locations(spark, data_dir))
    return counts.filter("pickups > 0").selectExpr(
        "rectangle", "listings", "pickups * listings AS pickups"
    )


def zone_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by zone, weekday (Monday is 1) and hour, with the share of the zone total and a peak-hour flag."""
    pickups = tables.load_timestamped_pickups(spark, data_dir).selectExpr(
        "lon",
        "lat",
        "weekday(pickup_ts) + 1 AS week_day",
        "hour(pickup_ts) AS day_hour",
    )
    zone_window = Window.partitionBy("rectangle")
    return (
        build_zone_index(spark, data_dir)
        .join(pickups)
        .groupBy("rectangle", "week_day", "day_hour")
        .agg(expr("count(*) AS pickups"))
        .withColumn("zone_share", col("pickups") / F.sum("pickups").over(zone_window))
        .withColumn(
            "is_peak",
            row_number().over(
                zone_window.orderBy(desc("pickups"), "week_day", "day_hour")
            )
            == 1,
        )
    )


def zone_to_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix, counting each trip once. Overlapping zones resolve to the lowest id."""
    trips = tables.load(spark, data_dir, "cab_trips").select(
        "trip_id", "received_at", "pickup_point", "dropoff_point"
    )
    endpoint_fields = parse_point("pickup_point") | parse_point(
        "dropoff_point", ("to_lon", "to_lat")
    )
    latest = get_latest_versions(
        records.parse_rows(trips, endpoint_fields, "null").drop(
            "pickup_point", "dropoff_point"
        )
    )
    endpoints = latest.dropna().selectExpr(
        "trip_id",
        "stack(2, true, lon, lat, false, to_lon, to_lat) AS (is_origin, lon, lat)",
    )
    zones = _deduplicate_zone_lines(tables.zone_lines(spark, data_dir)).drop("listings")
    flows = materialize(
        BoxIndex(zones)
        .join(endpoints)
        .groupBy("trip_id")
        .agg(
            expr("min(zone_id) FILTER (WHERE is_origin) AS from_zone"),
            expr("min(zone_id) FILTER (WHERE NOT is_origin) AS to_zone"),
        )
        .dropna()
        .groupBy("from_zone", "to_zone")
        .agg(expr("count(*) AS trips"))
    )
    departures = flows.groupBy("from_zone").agg(expr("sum(trips) AS departures"))
    return flows.join(departures, "from_zone").selectExpr(
        "from_zone", "to_zone", "trips", "trips / departures AS origin_share"
    )


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of curb zones that overlap or touch, with their intersection and its pickup count."""
    zones = _deduplicate_zone_lines(
        tables.zone_lines(spark, data_dir, "curb_zones"), "rectangle"
    )
    overlaps = materialize(
        BoxIndex(zones.select("zone_id", *BOX_COLUMNS)).overlaps("zone_id")
    )
    counts = count_in_boxes(
        overlaps, tables.load_pickup_locations(spark, data_dir), "shared_pickups"
    )
    return counts.select("first_id", "second_id", *BOX_COLUMNS, "shared_pickups")


def merge_overlapping_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or touching curb zones into connected components, counting each pickup once per component."""
    zones = _deduplicate_zone_lines(tables.zone_lines(spark, data_dir, "curb_zones"))
    labeled_zones = materialize(label_box_components(zones, "zone_id"))
    counts = count_in_components(
        labeled_zones, tables.load_pickup_locations(spark, data_dir)
    )
    groups = labeled_zones.groupBy("component").agg(
        expr("sum(listings) AS listings"), *box_bounds()
    )
    return (
        groups.join(counts, "component", "left")
        .fillna(0, ["pickups"])
        .withColumnRenamed("component", "group_id")
    )


def uncovered_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps in the zone file: grid cells, worldwide, with pickups outside every zone."""
    # Each pickup enters the anti-join twice: once unchanged, and once with a null longitude that matches no zone.
    # This gives both the uncovered and total counts in a single scan.
    pickups = assign_cells(
        tables.load_pickup_locations(spark, data_dir), city.LOCATIONS
    )
    exploded_pickups = pickups.selectExpr(
        "x", "y", "lat", "explode(array(lon, NULL)) AS lon"
    )
    return (
        build_zone_index(spark, data_dir)
        .join(exploded_pickups, how="left_anti")
        .groupBy("x", "y")
        .agg(expr("count(lon) AS uncovered"), expr("count_if(lon IS NULL) AS pickups"))
        .filter("uncovered > 0")
    )


def zone_distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pickup positions in each zone, per month and for ``all`` months.

    A low ratio of positions to pickups indicates a fixed taxi stand. The monthly HyperLogLog sketches are merged
    for the overall estimate, so the trips are scanned only once.
    """
    # Adding zero normalizes -0.0 to 0.0, so that both hash to the same value.
    pickups = tables.load_timestamped_pickups(spark, data_dir).selectExpr(
        "lon",
        "lat",
        "trunc(pickup_ts, 'month') AS month",
        "xxhash64(lon + 0D, lat + 0D) AS position",
    )
    return (
        build_zone_index(spark, data_dir)
        .join(pickups)
        .groupBy("rectangle", "month")
        .agg(
            expr("count(*) AS pickups"),
            hll_sketch_agg("position", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn(
            "pickup_month", explode(array(clock.month_label("month"), lit("all")))
        )
        .groupBy("rectangle", "pickup_month")
        .agg(
            expr("sum(pickups) AS pickups"),
            expr(
                "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(pickups)) AS positions"
            ),
        )
    )


def zone_median_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's geometric median, the point minimizing total distance to its pickups, to within 0.1%."""
    zones = _deduplicate_zone_lines(tables.zone_lines(spark, data_dir), "rectangle")
    positions = weighted_positions(
        tables.load_study_points(spark, data_dir)
    ).withColumns(to_web_mercator())
    zone_positions = BoxIndex(zones.select("zone_id", *BOX_COLUMNS)).join(positions)
    medians = geometric_medians(zone_positions, "zone_id").join(zones, "zone_id")
    return medians.selectExpr(
        "rectangle",
        "points AS pickups",
        "cx AS x_m",
        "cy AS y_m",
        "total AS total_distance_m",
    )
