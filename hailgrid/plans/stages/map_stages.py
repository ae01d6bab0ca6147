"""Stages of the landmark heat map, from pixel counts to the final overlay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import raster
from hailgrid.plans.maps import landmark_canvas, landmark_polygons
from hailgrid.sources import tables


def pixel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points per pixel."""
    return raster.rasterize_points(
        tables.load_study_points(spark, data_dir), landmark_canvas(spark, data_dir)
    )


def blurred_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixel weights after blurring."""
    canvas = landmark_canvas(spark, data_dir)
    return raster.blur(
        raster.rasterize_points(tables.load_study_points(spark, data_dir), canvas),
        canvas,
    )


def heat_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the background layer of pixel weights and their colors."""
    return raster.build_heat_layer(
        tables.load_study_points(spark, data_dir), landmark_canvas(spark, data_dir)
    )


def outline_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize the landmark outlines to pixels."""
    return raster.rasterize_outlines(
        landmark_polygons(spark, data_dir), landmark_canvas(spark, data_dir)
    )


def outline_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the foreground layer of green outlines."""
    return raster.colorize_layer(outline_pixels(spark, data_dir))


def overlaid_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite the outline layer over the heat layer."""
    points = tables.load_study_points(spark, data_dir)
    polygons = landmark_polygons(spark, data_dir)
    return raster.build_landmark_map(points, polygons, raster.Canvas.around(polygons))
