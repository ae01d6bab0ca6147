"""Distance, nearest-neighbour and containment queries between pickups and landmarks, buildings or other trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, percentile_approx

from hailgrid import city
from hailgrid.functions import clock
from hailgrid.functions.earth import to_web_mercator
from hailgrid.functions.expressions import sql_double
from hailgrid.functions.text import parse_point, parse_timestamp
from hailgrid.operators import geometry
from hailgrid.operators.coverage import choose_sites
from hailgrid.operators.distance import (
    join_within_distance,
    pairs_by_radius,
    ring_counts,
)
from hailgrid.operators.extents import compute_point_extent
from hailgrid.operators.nearest import find_nearest_site
from hailgrid.operators.nearest_points import find_nearest_points
from hailgrid.operators.ranking import get_latest_versions
from hailgrid.operators.ripley import generate_radii
from hailgrid.operators.shape_join import count_points_by_shape
from hailgrid.plans.layers import landmark_centres, projected_points
from hailgrid.operators.sharing import find_rideshare_partners
from hailgrid.sources import records, tables
from hailgrid.workspace import materialize


def hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``day_hour, x, y`` for each trip row with a pickup in the study area."""
    pickups = tables.load_timestamped_pickups(spark, data_dir).filter(
        city.STUDY_AREA.holds("lon", "lat")
    )
    return pickups.withColumns(to_web_mercator()).selectExpr(
        "hour(pickup_ts) AS day_hour", "x", "y"
    )


def pickups_near_footprints(
    spark: SparkSession, data_dir: str, radius: float = 50.0
) -> DataFrame:
    """Join each building to the pickups within ``radius`` projected metres of its centroid."""
    centroids = geometry.shape_centroids(
        tables.load_valid_shapes(spark, data_dir, "footprints")
    )
    centroids = materialize(centroids.select("footprint_id", "cx", "cy"))
    points = tables.load_study_points(spark, data_dir).select("point_id", "x", "y")
    return join_within_distance(points, centroids, radius).select(
        "footprint_id", "point_id", "distance_m"
    )


def landmark_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landmark's pickups within ten radii and compute their ``lift`` over a uniform distribution."""
    points = projected_points(spark, data_dir)
    centroids = landmark_centres(spark, data_dir)
    bbox, num_points = compute_point_extent(points)
    radii = generate_radii(bbox)
    counts_by_ring = ring_counts(points, centroids, radii, by=["landmark_id"])
    lift = f"try_divide(pairs * {sql_double(bbox.area)}, {num_points} * pi() * distance_m * distance_m)"
    return (
        pairs_by_radius(counts_by_ring, radii, centroids.select("landmark_id"))
        .selectExpr(
            "landmark_id", "step", "distance_m", "pairs AS pickups", f"{lift} AS lift"
        )
        .filter(lit(num_points > 0))
    )


def nearest_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pickup to the nearest landmark centroid, with no distance limit."""
    points = tables.load_study_points(spark, data_dir).select("point_id", "x", "y")
    return find_nearest_site(
        points, landmark_centres(spark, data_dir), "landmark_id"
    ).drop("x", "y")


def nearest_pickups_per_landmark(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` nearest pickups to each landmark's centroid."""
    points = tables.load_study_points(spark, data_dir)
    return find_nearest_points(
        points, landmark_centres(spark, data_dir), "point_id", "landmark_id", k
    )


def landmark_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentile distance to the nearest landmark by hour of day.

    Percentiles are approximated with mergeable sketches and have a rank error of at most 0.05%.
    """
    return (
        find_nearest_site(
            hourly_pickups(spark, data_dir),
            landmark_centres(spark, data_dir),
            "landmark_id",
        )
        .groupBy("day_hour")
        .agg(
            expr("count(*) AS pickups"),
            percentile_approx("distance_m", [0.5, 0.9, 0.99], 2000).alias("q"),
        )
        .selectExpr(
            "day_hour", "pickups", "q[0] AS p50_m", "q[1] AS p90_m", "q[2] AS p99_m"
        )
    )


def pickups_in_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trip rows inside each building's polygon and, for comparison, inside its bounding box."""
    polygons = tables.load_valid_shapes(spark, data_dir, "footprints").filter(
        "geom_type = 'polygon'"
    )
    counts = count_points_by_shape(
        tables.load_pickup_locations(spark, data_dir),
        polygons,
        "footprint_id",
        x="lon",
        y="lat",
    )
    return counts.selectExpr(
        "footprint_id", "inside AS pickups", "in_box AS box_pickups"
    )


def pickups_around_landmark_outlines(
    spark: SparkSession, data_dir: str, buffer_m: float = 100.0
) -> DataFrame:
    """Count the pickups ``inside`` each landmark's geometry, and those outside but within ``buffer_m`` (``nearby``)."""
    landmarks = geometry.project_shapes(
        tables.load_valid_shapes(spark, data_dir, "landmarks")
    )
    counts = count_points_by_shape(
        tables.load_study_points(spark, data_dir), landmarks, "landmark_id", buffer_m
    )
    return counts.drop("in_box")


def choose_stand_sites(
    spark: SparkSession, data_dir: str, num_stands: int = 10, radius: float = 300.0
) -> DataFrame:
    """Greedily select landmarks for cab stands, each covering the most pickups not yet covered."""
    points = projected_points(spark, data_dir)
    centroids = landmark_centres(spark, data_dir)
    return choose_sites(
        points, centroids, "landmark_id", radius, num_stands
    ).withColumnRenamed("new_points", "new_pickups")


def shareable_trips(
    spark: SparkSession, data_dir: str, max_gap_s: int = 300, radius: float = 500.0
) -> DataFrame:
    """Count the rideshare candidates for each trip within the study area and find the closest in time."""
    point_cols = ["pickup_point", "dropoff_point"]
    pickup_epoch = (
        clock.epoch_seconds(parse_timestamp("pickup_time")).cast("long").alias("second")
    )
    raw_trips = tables.load(spark, data_dir, "cab_trips").select(
        "trip_id", "received_at", pickup_epoch, *point_cols
    )
    coordinates = parse_point("pickup_point") | parse_point(
        "dropoff_point", ("to_lon", "to_lat")
    )
    trips = (
        get_latest_versions(
            records.parse_rows(raw_trips, coordinates, "null").drop(*point_cols)
        )
        .filter(
            city.STUDY_AREA.holds("lon", "lat")
            & city.STUDY_AREA.holds("to_lon", "to_lat")
        )
        .dropna()
        .withColumns(
            to_web_mercator() | to_web_mercator("to_lon", "to_lat", ("to_x", "to_y"))
        )
    )
    return find_rideshare_partners(
        materialize(trips.select("trip_id", "second", "x", "y", "to_x", "to_y")),
        max_gap_s,
        radius,
    )
