"""Rasterize maps into sparse pixel tables: one row per visible pixel ``px, py``, with north up.

Points are aggregated per pixel before the shuffle, so the canvas size bounds the data volume of every later step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.planar import Box
from hailgrid.operators.extents import compute_shape_extent
from hailgrid.operators.geometry import explode_edges, explode_rings
from hailgrid.operators.grid import smooth
from hailgrid.workspace import materialize

CHANNELS = ("r", "g", "b", "a")
GREEN = (0, 255, 0, 255)

# Web Mercator tiles are 2**8 pixels per side, and the projection is clipped at this latitude.
TILE_BITS = 8
WEB_MAP_MAX_LATITUDE = 85


@dataclass(frozen=True)
class Canvas:
    """A pixel grid over a projected ``viewport``. A zero-area viewport produces no pixels."""

    viewport: Box
    width: int = 1000
    height: int = 1000

    @classmethod
    def around(cls, shapes: DataFrame, size: int = 1000) -> Canvas:
        """Create a square canvas fitted to the extent of the projected shapes."""
        return cls(compute_shape_extent(shapes).box, size, size)

    def column_of(self, x: str) -> str:
        """Return SQL for the pixel column of an x coordinate in the viewport."""
        return _pixel_index_sql(x, self.viewport.xmin, self.viewport.width, self.width)

    def row_of(self, y: str) -> str:
        """Return SQL for the pixel row of a y coordinate in the viewport."""
        return f"({self.height - 1} - {_pixel_index_sql(y, self.viewport.ymin, self.viewport.height, self.height)})"

    def clip(self, pixels: DataFrame) -> DataFrame:
        """Drop pixels outside the canvas."""
        in_bounds = f"px >= 0 AND px < {self.width} AND py >= 0 AND py < {self.height}"
        return pixels.filter(in_bounds if self.viewport.area > 0 else "false")


def _pixel_index_sql(
    coordinate: str, start: float, length: float, num_pixels: int
) -> str:
    """Return SQL for a coordinate's pixel index. The viewport's upper bound maps to the last pixel."""
    fraction = f"({coordinate} - {sql_double(start)}) / {sql_double(length or 1.0)}"
    return (
        f"int(if({fraction} = 1, {num_pixels - 1}, floor({fraction} * {num_pixels})))"
    )


def rasterize_points(
    points: DataFrame, canvas: Canvas, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``x, y`` points in each pixel of the viewport as ``pickups``."""
    pixels = points.filter(canvas.viewport.holds()).selectExpr(
        *by, f"{canvas.column_of('x')} AS px", f"{canvas.row_of('y')} AS py"
    )
    counts = pixels.groupBy(*by, "px", "py").agg(expr("count(*) AS pickups"))
    return counts.filter(lit(canvas.viewport.area > 0))


def blur(counts: DataFrame, canvas: Canvas, radius: int = 1) -> DataFrame:
    """Add a blurred ``weight`` to each pixel, with new rows for empty pixels within the blur radius."""
    return canvas.clip(smooth(counts, ["px", "py"], radius))


def colorize_heat(weights: DataFrame) -> DataFrame:
    """Add ``r, g, b, a`` using a colour ramp from yellow to pure red at the maximum ``weight``.

    The ramp is logarithmic so that a single hotspot, such as a cab stand, does not dominate the scale.
    """
    max_weight = weights.selectExpr("max(weight)").scalar()
    intensity = "if(weight = _peak, 255, least(254, int(255 * ln(weight) / ln(_peak))))"
    return weights.withColumn("_peak", max_weight).selectExpr(
        "* EXCEPT (_peak)", "255 AS r", f"255 - {intensity} AS g", "0 AS b", "255 AS a"
    )


def build_heat_layer(
    points: DataFrame, canvas: Canvas, blur_radius: int = 1
) -> DataFrame:
    """Build a heatmap layer with ``px, py, pickups, weight`` and a colour for each pixel with non-zero weight."""
    return colorize_heat(
        materialize(blur(rasterize_points(points, canvas), canvas, blur_radius))
    )


def rasterize_edges(
    shapes: DataFrame, canvas: Canvas, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pixel along each edge of the projected shapes. Pixels are not deduplicated."""
    segments = explode_edges(
        explode_rings(shapes.select(*keep, "geom_type", "pieces"))
    ).selectExpr(
        *keep,
        f"{canvas.column_of('x0')} AS p",
        f"{canvas.row_of('y0')} AS q",
        f"{canvas.column_of('x1')} - {canvas.column_of('x0')} AS dx",
        f"{canvas.row_of('y1')} - {canvas.row_of('y0')} AS dy",
    )
    pixels = (
        segments.selectExpr("*", "bigint(greatest(abs(dx), abs(dy), 1)) AS n")
        .selectExpr("*", "explode(sequence(0L, n)) AS t")
        .selectExpr(
            *keep,
            "int(p + floor((2 * t * dx + n) / (2 * n))) AS px",
            "int(q + floor((2 * t * dy + n) / (2 * n))) AS py",
        )
    )
    return canvas.clip(pixels)


def rasterize_outlines(shapes: DataFrame, canvas: Canvas) -> DataFrame:
    """Return the distinct pixels on the outlines of the projected shapes, including holes."""
    return rasterize_edges(shapes, canvas).distinct()


def colorize_layer(pixels: DataFrame, color: Sequence[int] = GREEN) -> DataFrame:
    """Set every pixel to the same ``r, g, b, a`` colour."""
    return pixels.withColumns(
        {channel: lit(value) for channel, value in zip(CHANNELS, color, strict=True)}
    )


def overlay(background: DataFrame, foreground: DataFrame) -> DataFrame:
    """Alpha-composite ``foreground`` onto ``background`` (Porter-Duff "over"), keeping both layers' other columns."""
    background = background.withColumnsRenamed(
        {channel: f"_back_{channel}" for channel in CHANNELS}
    )
    joined = background.join(foreground, ["px", "py"], "full").fillna(
        0, [*CHANNELS, *(f"_back_{c}" for c in CHANNELS)]
    )
    background_weight = "(_back_a * (255 - a) / 255)"
    colors = [
        f"int(rint(coalesce(try_divide({c} * a + _back_{c} * {background_weight}, a + {background_weight}), 0)))"
        for c in "rgb"
    ]
    blended = dict(
        zip(CHANNELS, map(expr, [*colors, f"int(rint(a + {background_weight}))"]))
    )
    return joined.withColumns(blended).drop(
        *(f"_back_{channel}" for channel in CHANNELS)
    )


def build_landmark_map(
    points: DataFrame, polygons: DataFrame, canvas: Canvas
) -> DataFrame:
    """Overlay green outlines on the heatmap, returning ``px, py``, the top ``layer``, heat ``weight`` and colour."""
    outlines = colorize_layer(rasterize_outlines(polygons, canvas)).withColumn(
        "layer", lit("landmark")
    )
    return overlay(build_heat_layer(points, canvas), outlines).selectExpr(
        "px",
        "py",
        "coalesce(layer, 'heat') AS layer",
        "coalesce(weight, 0) AS weight",
        *CHANNELS,
    )


def build_pixel_pyramid(
    points: DataFrame, max_zoom: int = 16, zooms_per_pass: int = 6
) -> DataFrame:
    """Aggregate ``lon, lat`` points into ``pickups`` per ``zoom`` level and global Web Mercator pixel.

    Only the highest zoom level is computed from the points. Each pass rolls up the coarsest level so far into the
    next few levels, so the input shrinks quickly between passes.
    """
    world_size = 1 << (TILE_BITS + max_zoom)
    u = "(lon + 180) / 360"
    v = "(0.5D - ln(tan(pi() / 4 + lat * pi() / 360)) / (2 * pi()))"
    pyramid = current_levels = materialize(
        points.filter(f"abs(lat) <= {WEB_MAP_MAX_LATITUDE}")
        .selectExpr(
            f"least({world_size - 1}, floor({u} * {world_size})) AS px",
            f"floor({v} * {world_size}) AS py",
        )
        .withColumn("zoom", lit(max_zoom))
        .groupBy("zoom", "px", "py")
        .agg(expr("count(*) AS pickups"))
    )
    for base_zoom in range(max_zoom, 0, -zooms_per_pass):
        current_levels = materialize(
            current_levels.filter(f"zoom = {base_zoom}")
            .selectExpr(
                "*", f"explode(sequence(1, {min(zooms_per_pass, base_zoom)})) AS up"
            )
            .selectExpr(
                "zoom - up AS zoom",
                "shiftright(px, up) AS px",
                "shiftright(py, up) AS py",
                "pickups",
            )
            .groupBy("zoom", "px", "py")
            .agg(expr("sum(pickups) AS pickups"))
        )
        pyramid = pyramid.unionByName(current_levels)
    return pyramid
