"""Point and geometry layer preparation: projection, centroids, extents, validation and spatial partitioning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from hailgrid.functions import shapes
from hailgrid.functions.earth import to_web_mercator
from hailgrid.functions.planar import BOX_COLUMNS, box_bounds, point_bounds
from hailgrid.operators import geometry
from hailgrid.operators.distance import with_circle_bounds, ring_counts
from hailgrid.operators.extents import compute_point_extent
from hailgrid.operators.layout import balanced_layout
from hailgrid.operators.validation import validate_shapes
from hailgrid.sources import records, tables
from hailgrid.workspace import materialize, resolve_output_path, save_table


def landmark_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the ``landmark_id``, ``kind`` and centroid of each valid landmark."""
    return materialize(
        geometry.shape_centroids(
            tables.load_valid_shapes(spark, data_dir, "landmarks")
        ).drop("site_name")
    )


def projected_points(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Return the point table's ``extra_cols`` and ``x, y``, materialized to avoid parsing it on every read."""
    return materialize(
        tables.load_study_points(spark, data_dir).select(*extra_cols, "x", "y")
    )


def project_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable point's coordinates in exact decimal degrees and in Web Mercator metres."""
    points = records.parse_decimal_coordinates(
        tables.load(spark, data_dir, "pickup_points"), "lon", "lat"
    )
    return points.withColumns(
        to_web_mercator(expr("double(lon)"), expr("double(lat)"), ("x_m", "y_m"))
    )


def project_footprints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid footprints in Web Mercator metres, one row per geometry, and return their vertices."""
    projected = geometry.project_shapes(
        tables.load_valid_shapes(spark, data_dir, "footprints")
    )
    layer = save_table(projected, resolve_output_path(spark, output, "footprints"))
    return (
        geometry.explode_rings(layer.select("footprint_id", "pieces"))
        .selectExpr("*", "posexplode(ring) AS (position, vertex)")
        .withColumns(
            {
                "vertex_no": expr("position + 1"),
                "x_m": col("vertex.x"),
                "y_m": col("vertex.y"),
            }
        )
        .drop("ring", "position", "vertex")
    )


def geometry_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each footprint's centroid in degrees and its ``basis``, or nulls for invalid geometries."""
    centroid = when(shapes.is_valid_shape(), shapes.centroid()).alias("centre")
    return (
        tables.load(spark, data_dir, "footprints")
        .select("footprint_id", centroid)
        .select("footprint_id", "centre.*")
    )


def validate_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each footprint's first validation error, or ``ok``."""
    return validate_shapes(tables.load(spark, data_dir, "footprints"), "footprint_id")


def layer_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's row count, valid feature count and projected extent, for choosing viewports and radii."""

    def load_table(name: str) -> DataFrame:
        return tables.load(spark, data_dir, name)

    def summarise_points(points: DataFrame) -> DataFrame:
        bounds = point_bounds("lon", "lat")
        return points.agg(
            expr("count(*) AS total_rows"), expr("count(lon) AS features"), *bounds
        )

    def summarise_shapes(layer: DataFrame) -> DataFrame:
        validated = layer.select(
            when(shapes.is_valid_shape(), col("pieces")).alias("pieces")
        )
        bboxes = validated.withColumns(shapes.shape_bounds())
        return bboxes.agg(
            expr("count(*) AS total_rows"),
            expr("count(xmin) AS features"),
            *box_bounds(),
        )

    geographic_extents = {
        "cab_trips": summarise_points(
            records.parse_trip_locations(load_table("cab_trips"), "null")
        ),
        "trip_export": summarise_points(
            records.parse_coordinates(load_table("trip_export"), "c5", "c6", "null")
        ),
        "pickup_points": summarise_points(
            records.parse_coordinates(load_table("pickup_points"), "lon", "lat", "null")
        ),
        "landmarks": summarise_shapes(load_table("landmarks")),
        "footprints": summarise_shapes(load_table("footprints")),
    }
    layers = (
        extent.selectExpr(f"'{name}' AS layer", "*")
        for name, extent in geographic_extents.items()
    )
    # The projection is monotonic on both axes, so only the corners need projecting. Floating-point error
    # puts the equator slightly off 0, so near-zero bounds are snapped to 0.
    corners = to_web_mercator("xmin", "ymin", ("xmin", "ymin")) | to_web_mercator(
        "xmax", "ymax", ("xmax", "ymax")
    )
    return (
        reduce(DataFrame.unionByName, layers)
        .withColumns(corners)
        .withColumns(
            {
                bound: expr(f"if(abs({bound}) <= 1e-6, 0D, {bound})")
                for bound in BOX_COLUMNS
            }
        )
        .selectExpr(
            "*",
            "xmax - xmin AS width_m",
            "ymax - ymin AS height_m",
            "width_m * height_m AS area_m2",
        )
    )


def spatial_partition_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``points`` partitioned into up to 64 compact, balanced ``regions``, and return the regions."""
    output = resolve_output_path(spark, output, "layout")
    points = materialize(
        tables.load_study_points(spark, data_dir).select("point_id", "lon", "lat")
    )
    layout = balanced_layout(points, "lon", "lat")
    assigned_points = points.withColumn("region_id", layout.region_of("lon", "lat"))
    saved_points = save_table(assigned_points, f"{output}/points", ["region_id"])
    counts = saved_points.groupBy("region_id").agg(expr("count(*) AS points"))
    return save_table(
        layout.regions(spark).join(counts, "region_id", "left").fillna(0, ["points"]),
        f"{output}/regions",
    )


def copartition_landmark_circles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``points`` and landmark ``circles`` co-partitioned by region for partition-wise distance joins.

    The radius is 1% of the longer side of the points' envelope. Returns one row per circle and assigned region,
    with the number of that region's points inside the circle.
    """
    output = resolve_output_path(spark, output, "layout")
    points = projected_points(spark, data_dir, "point_id")
    layout = balanced_layout(points)
    radius = 0.01 * compute_point_extent(points).box.longer_side
    centroids = landmark_centres(spark, data_dir).select(
        "landmark_id", "cx", "cy", lit(radius).alias("radius_m")
    )
    saved_points = save_table(
        points.withColumn("region_id", layout.region_of()),
        f"{output}/points",
        ["region_id"],
    )
    circles = save_table(
        layout.distribute(with_circle_bounds(centroids, radius)),
        f"{output}/circles",
        ["region_id"],
    )
    join_keys = ["landmark_id", "region_id"]
    return circles.join(
        ring_counts(saved_points, centroids, [radius], by=join_keys), join_keys, "left"
    ).selectExpr(*join_keys, "radius_m", *BOX_COLUMNS, "coalesce(pairs, 0) AS pairs")
