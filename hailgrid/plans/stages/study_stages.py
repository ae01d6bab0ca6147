"""Stages of the co-location test, from centroids and projected points to the CSV report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from hailgrid.functions.planar import point_bounds
from hailgrid.operators import distance, geometry, ripley
from hailgrid.operators.extents import compute_point_extent
from hailgrid.operators.layout import balanced_layout
from hailgrid.plans.layers import landmark_centres, projected_points
from hailgrid.plans.study_runs import write_colocation_csv
from hailgrid.sources import tables
from hailgrid.workspace import resolve_output_path, create_small_df


def polygon_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of each valid footprint polygon, computed in degrees and then projected."""
    polygons = tables.load_valid_shapes(spark, data_dir, "footprints").filter(
        "geom_type = 'polygon'"
    )
    return geometry.shape_centroids(polygons).drop("site_name", "kind")


def points_in_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid point in Web Mercator metres."""
    return tables.load_study_points(spark, data_dir).select("point_id", "x", "y")


def point_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of ``points`` and their envelope."""
    return points_in_metres(spark, data_dir).agg(
        expr("count(*) AS points"), *point_bounds()
    )


def envelope_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope's dimensions and area. If they far exceed the city's, a GPS outlier is skewing the test."""
    dimensions = point_envelope(spark, data_dir).selectExpr(
        "xmax - xmin AS width_m", "ymax - ymin AS height_m"
    )
    return dimensions.selectExpr("*", "width_m * height_m AS area_m2")


def study_radii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten radii derived from the envelope."""
    extent = compute_point_extent(points_in_metres(spark, data_dir))
    radii = ripley.generate_radii(extent.box) if extent.rows else []
    return create_small_df(
        spark, enumerate(radii, start=1), "step int, distance_m double"
    )


def _load_study_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, float]:
    """Return the projected points, the landmark centroids and the maximum radius."""
    points = projected_points(spark, data_dir, "point_id")
    centroids = landmark_centres(spark, data_dir).select("landmark_id", "cx", "cy")
    return (
        points,
        centroids,
        ripley.generate_radii(compute_point_extent(points).box)[-1],
    )


def search_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landmark's search circle at the maximum radius, with its bounding box."""
    _, centroids, max_radius = _load_study_inputs(spark, data_dir)
    return distance.with_circle_bounds(
        centroids.withColumn("radius_m", lit(max_radius)), "radius_m"
    )


def point_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its region in a balanced spatial partitioning."""
    points = projected_points(spark, data_dir, "point_id")
    return points.withColumn("region_id", balanced_layout(points).region_of())


def circle_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each landmark to every spatial partition that its search circle may intersect."""
    points, centroids, max_radius = _load_study_inputs(spark, data_dir)
    return balanced_layout(points).distribute(
        distance.with_circle_bounds(centroids, max_radius)
    )


def close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each landmark to every point within the maximum radius."""
    points, centroids, max_radius = _load_study_inputs(spark, data_dir)
    return distance.join_within_distance(points, centroids, max_radius).select(
        "landmark_id", "point_id", "distance_m"
    )


def colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full co-location test on the point and landmark tables, keeping all intermediate columns."""
    return ripley.colocation(
        projected_points(spark, data_dir), landmark_centres(spark, data_dir)
    )


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landmark-point pairs within each radius."""
    return colocation(spark, data_dir).select("step", "distance_m", "pairs")


def k_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Ripley's K at each radius, with its expected value for a uniform distribution (the circle's area)."""
    return colocation(spark, data_dir).selectExpr(
        "step", "observed_k", "pi() * pow(distance_m, 2) AS expected_k"
    )


def l_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Ripley's L at each radius, along with L minus the radius."""
    return colocation(spark, data_dir).select("step", "observed_l", "difference")


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status (Co-located or Dispersed) at each radius."""
    return colocation(spark, data_dir).select("step", "distance_m", "status")


def write_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report as CSV with a header, then read it back."""
    return write_colocation_csv(
        colocation(spark, data_dir), resolve_output_path(spark, output, "report")
    )
