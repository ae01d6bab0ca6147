"""Pickup and landmark co-location: Ripley's L by study area, landmark kind and hour, plus a significance test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, lower

from hailgrid import city
from hailgrid.functions.earth import spherical_box_area, project_box
from hailgrid.functions.text import label
from hailgrid.operators import ripley
from hailgrid.operators.distance import (
    join_within_ground_distance,
    pairs_by_radius,
    ring_counts,
    ring_index,
)
from hailgrid.operators.extents import compute_point_extent
from hailgrid.operators.self_clustering import compute_self_clustering
from hailgrid.plans.layers import landmark_centres, projected_points
from hailgrid.plans.proximity import hourly_pickups
from hailgrid.sources import tables
from hailgrid.workspace import materialize

GROUND_RADII = range(100, 1001, 100)


def _load_study_area_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return landmark_centres(spark, data_dir).filter(
        city.STUDY_AREA.holds("centre_lon", "centre_lat")
    )


def colocation_study_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-location for the export's pickups within the study area, using great-circle distances in metres.

    The result is unaffected by GPS outliers outside the study area or by map projection distortion.
    """
    points = tables.export_pickups(spark, data_dir).filter(
        city.STUDY_AREA.holds("lon", "lat")
    )
    points = materialize(points.select("lon", "lat"))
    centres = _load_study_area_centres(spark, data_dir)
    num_points = points.count()
    num_centres = centres.count()
    distinct_centres = centres.groupBy("centre_lon", "centre_lat").agg(
        expr("count(*) AS copies")
    )
    ring_pair_counts = (
        join_within_ground_distance(points, distinct_centres, GROUND_RADII[-1])
        .groupBy(ring_index(GROUND_RADII).alias("ring"))
        .agg(expr("sum(copies) AS pairs"))
    )
    return (
        ripley.add_ripley_statistics(
            pairs_by_radius(ring_pair_counts, GROUND_RADII),
            spherical_box_area(*city.STUDY_AREA),
            num_centres,
            num_points,
        )
        .selectExpr(
            "int(distance_m) AS distance_m",
            "pairs",
            "observed_k",
            "observed_l",
            "status",
        )
        .filter(lit(num_centres * num_points > 0))
    )


def colocation_edge_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge-corrected co-location, so landmarks near the study area's boundary don't appear dispersed."""
    points = (
        tables.load_study_points(spark, data_dir)
        .filter(city.STUDY_AREA.holds("lon", "lat"))
        .select("x", "y")
    )
    centres = _load_study_area_centres(spark, data_dir)
    return ripley.compute_edge_corrected_l(
        materialize(points), centres, project_box(city.STUDY_AREA)
    )


def colocation_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-location for each kind of landmark: airports, museums, colleges, hospitals and others."""
    points = projected_points(spark, data_dir)
    centres = landmark_centres(spark, data_dir).withColumn(
        "kind", label(lower("kind"), "unknown")
    )
    bbox, num_points = compute_point_extent(points)
    radii = ripley.generate_radii(bbox)
    kind_counts = centres.groupBy("kind").agg(expr("count(*) AS landmarks"))
    pair_counts = pairs_by_radius(
        ring_counts(points, centres, radii, by=["kind"]).join(kind_counts, "kind"),
        radii,
        kind_counts,
    )
    return (
        ripley.add_ripley_statistics(pair_counts, bbox.area, "landmarks", num_points)
        .select(
            "kind", "step", "landmarks", "distance_m", "pairs", "observed_l", "status"
        )
        .filter(lit(num_points > 0))
    )


def colocation_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-location within the study area for each hour of the day, using the same radii for every hour."""
    points = materialize(hourly_pickups(spark, data_dir))
    centres = _load_study_area_centres(spark, data_dir)
    bbox = project_box(city.STUDY_AREA)
    num_centres = centres.count()
    radii = ripley.generate_radii(bbox)
    hourly_counts = points.groupBy("day_hour").agg(expr("count(*) AS pickups"))
    ring_pair_counts = ring_counts(points, centres, radii, by=["day_hour"]).join(
        hourly_counts, "day_hour"
    )
    return (
        ripley.add_ripley_statistics(
            pairs_by_radius(ring_pair_counts, radii, hourly_counts),
            bbox.area,
            num_centres,
            "pickups",
        )
        .select(
            "day_hour", "step", "pickups", "distance_m", "pairs", "observed_l", "status"
        )
        .filter(lit(num_centres > 0))
    )


def colocation_shift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of co-location against 19 toroidal shifts of the landmark pattern."""
    return ripley.run_toroidal_shift_test(
        projected_points(spark, data_dir), landmark_centres(spark, data_dir)
    )


def pickup_self_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pickup self-clustering at ten radii. Pair counts are accurate to within 3% plus 20 pairs."""
    estimates = compute_self_clustering(projected_points(spark, data_dir))
    pairs_expr = "coalesce(try_cast(pairs AS bigint), raise_error('The number of pairs does not fit in 64 bits')) AS pairs"
    return estimates.selectExpr("step", "distance_m", pairs_expr, "observed_l")
