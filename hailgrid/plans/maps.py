"""Heat maps, outline layers, image tiles and contours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date, trunc

from hailgrid.functions.earth import to_web_mercator
from hailgrid.functions.expressions import sql_double
from hailgrid.operators import raster
from hailgrid.operators.contours import trace_contours
from hailgrid.operators.geometry import projected_polygons
from hailgrid.operators.raster import Canvas
from hailgrid.sources import images, tables
from hailgrid.workspace import materialize, resolve_output_path, save_table


def landmark_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid landmark polygons in Web Mercator metres."""
    return projected_polygons(tables.load_valid_shapes(spark, data_dir, "landmarks"))


def landmark_canvas(spark: SparkSession, data_dir: str, size: int = 1000) -> Canvas:
    """Fit a canvas to the landmarks' extent, which, unlike the pickups' extent, is unaffected by GPS outliers."""
    return Canvas.around(landmark_polygons(spark, data_dir), size)


def pickup_heat_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize all trip rows into a blurred, coloured pixel table that other layers can be joined to."""
    pickups = tables.load_pickup_locations(spark, data_dir).withColumns(
        to_web_mercator()
    )
    return raster.build_heat_layer(pickups, landmark_canvas(spark, data_dir))


def footprint_outline_layer(
    spark: SparkSession, data_dir: str, size: int = 16384
) -> DataFrame:
    """Rasterize building outlines, returning the distinct footprint count (``shapes``) and lowest ID per pixel."""
    polygons = projected_polygons(
        tables.load_valid_shapes(spark, data_dir, "footprints")
    )
    polygons = materialize(polygons.select("footprint_id", "geom_type", "pieces"))
    return (
        raster.rasterize_edges(
            polygons, Canvas.around(polygons, size), keep=["footprint_id"]
        )
        .groupBy("px", "py")
        .agg(
            expr("count(DISTINCT footprint_id) AS shapes"),
            expr("min(footprint_id) AS first_id"),
        )
    )


def render_png_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None, size: int = 4096
) -> DataFrame:
    """Write the heat map with landmark outlines as PNG tiles, and return them with their pixel counts."""
    polygons = landmark_polygons(spark, data_dir)
    points = tables.load_study_points(spark, data_dir)
    pixels = materialize(
        raster.build_landmark_map(points, polygons, Canvas.around(polygons, size))
    )
    counts = (
        images.with_tile_coordinates(pixels)
        .groupBy("tile_x", "tile_y")
        .agg(
            expr("int(count_if(layer = 'landmark')) AS outline_pixels"),
            expr("int(count_if(layer = 'heat')) AS heat_pixels"),
        )
    )
    tiles = materialize(counts.join(images.png_tiles(pixels), ["tile_x", "tile_y"]))
    images.write_tiles(tiles, resolve_output_path(spark, output, "tiles"), "png")
    return tiles


def render_svg_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the heat layer as SVG tiles, and return them with their pixel counts and weights."""
    heat_layer = raster.build_heat_layer(
        tables.load_study_points(spark, data_dir), landmark_canvas(spark, data_dir)
    )
    agg_exprs = [
        expr("int(count(*)) AS lit_pixels"),
        expr("sum(weight) AS total_weight"),
    ]
    tiles = materialize(images.svg_tiles(heat_layer, *agg_exprs))
    images.write_tiles(tiles, resolve_output_path(spark, output, "tiles"), "svg")
    return tiles


def heat_tile_pyramid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the per-pixel counts of a web map tile pyramid, partitioned by zoom, and return a summary per tile."""
    pixels = images.with_tile_coordinates(
        raster.build_pixel_pyramid(tables.load_pickup_locations(spark, data_dir))
    )
    return (
        save_table(pixels, resolve_output_path(spark, output, "pyramid"), ["zoom"])
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            expr("sum(pickups) AS pickups"),
            expr("int(count(*)) AS lit_pixels"),
            expr("max(pickups) AS peak"),
        )
    )


def heat_change_map(
    spark: SparkSession, data_dir: str, before: str = "2012-01", after: str = "2012-03"
) -> DataFrame:
    """Classify the change in each pixel's share of the total monthly weight as ``up``, ``down`` or ``same``."""
    canvas = landmark_canvas(spark, data_dir)
    months = {
        "weight_before": to_date(lit(before)),
        "weight_after": to_date(lit(after)),
    }
    pickups = (
        tables.load_timestamped_pickups(spark, data_dir)
        .withColumn("month", trunc("pickup_ts", "month"))
        .filter(col("month").isin(*months.values()))
        .withColumns(to_web_mercator())
    )
    counts = materialize(raster.rasterize_points(pickups, canvas, by=["month"]))
    before_weights, after_weights = (
        raster.blur(counts.filter(col("month") == month), canvas).selectExpr(
            "px", "py", f"weight AS {name}"
        )
        for name, month in months.items()
    )
    weights = materialize(
        before_weights.join(after_weights, ["px", "py"], "full").fillna(0)
    )
    total_before, total_after = weights.selectExpr(
        *(f"greatest(sum({name}), 1)" for name in months)
    ).first()
    # Cross-multiply as decimals so that floating-point error cannot make equal shares differ.
    diff_sql = f"CAST(weight_after AS decimal(19)) * {total_before} - CAST(weight_before AS decimal(19)) * {total_after}"
    direction = expr(
        f"CASE sign({diff_sql}) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'same' END"
    )
    return weights.withColumn("direction", direction)


def heat_contours(
    spark: SparkSession, data_dir: str, min_threshold: int = 8, factor: int = 4
) -> DataFrame:
    """Return the heat layer's nested hot-spot contours as well-known text (``wkt``) in degrees for GIS tools.

    Weight thresholds start at ``min_threshold`` and are multiplied by ``factor`` up to the maximum pixel
    weight. The default minimum is higher than the weight of a single pickup.
    """
    if min_threshold < 1 or factor < 2:
        raise ValueError("Thresholds must start at 1 or more and at least double")
    canvas = landmark_canvas(spark, data_dir)
    weights = materialize(
        raster.blur(
            raster.rasterize_points(tables.load_study_points(spark, data_dir), canvas),
            canvas,
        )
    )
    max_weight = weights.selectExpr("coalesce(max(weight), 0)").first()[0]
    thresholds = [min_threshold]
    while thresholds[-1] * factor <= max_weight:
        thresholds.append(thresholds[-1] * factor)
    ring_wkt_sql = (
        "'(' || array_join(transform(ring, v -> v.lon || ' ' || v.lat), ', ') || ')'"
    )
    return trace_contours(weights, canvas, thresholds).selectExpr(
        "* EXCEPT (rings)",
        f"pixels * {sql_double(canvas.viewport.area / canvas.width / canvas.height)} AS area_m2",
        "size(rings) - 1 AS holes",
        "size(flatten(rings)) AS vertices",
        f"'POLYGON (' || array_join(transform(rings, ring -> {ring_wkt_sql}), ', ') || ')' AS wkt",
    )
