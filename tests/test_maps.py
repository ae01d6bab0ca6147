"""Tests for rasterization, image rendering and contour tracing."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pytest

from hailgrid.functions.earth import EARTH_RADIUS_M
from hailgrid.functions.planar import Box
from hailgrid.operators import raster
from hailgrid.operators.contours import trace_contours
from hailgrid.operators.raster import Canvas
from hailgrid.operators.validation import validate_shapes
from hailgrid.plans import maps, maps_sql
from hailgrid.plans.stages.map_stages_sql import BLURRED_WEIGHTS, HEAT_COLORS
from hailgrid.sources import images
from hailgrid.sources.folders import Folder
from hailgrid.sources.tables_sql import POINTS_CTE
from tests.support.compare import run_duckdb_query
from tests.support.images import rows_to_pixels, read_png, read_svg
from tests.support.session import frame, collect_sorted_tuples

PIXEL_SCHEMA = "px int, py int, r int, g int, b int, a int"
CANVAS = Canvas(Box(0, 0, 10, 10), 10, 10)


def test_rasterization_is_north_up_and_includes_upper_bounds(spark):
    points = frame(
        spark, "x double, y double", [(0, 0), (10, 10), (10, 10), (10.01, 5)]
    )
    assert collect_sorted_tuples(raster.rasterize_points(points, CANVAS)) == [
        (0, 9, 1),
        (9, 0, 2),
    ]
    assert raster.rasterize_points(points, Canvas(Box(0, 0, 0, 10))).isEmpty()


def test_blur_uses_binomial_kernel_and_clips_to_canvas(spark):
    counts = frame(spark, "px int, py int, pickups long", [(5, 5, 1)])
    assert [row[3] for row in collect_sorted_tuples(raster.blur(counts, CANVAS))] == [
        1,
        2,
        1,
        2,
        4,
        2,
        1,
        2,
        1,
    ]
    corner = frame(spark, "px int, py int, pickups long", [(0, 0, 1)])
    assert [
        row[3] for row in collect_sorted_tuples(raster.blur(corner, CANVAS, radius=2))
    ] == [36, 24, 6, 24, 16, 4, 6, 4, 1]


def test_only_max_weight_is_pure_red(spark):
    weights = frame(spark, "weight long", zip([1, 10**15 - 1, 10**15]))
    assert collect_sorted_tuples(raster.colorize_heat(weights), "weight", "g") == [
        (1, 255),
        (10**15 - 1, 1),
        (10**15, 0),
    ]


def test_overlay_blends_by_opacity(spark):
    background = frame(
        spark, PIXEL_SCHEMA, [(px, 0, 255, 0, 0, 255) for px in range(3)]
    )
    foreground = frame(
        spark,
        PIXEL_SCHEMA,
        [(1, 0, 0, 255, 0, 255), (2, 0, 0, 0, 255, 51), (3, 0, 1, 2, 3, 4)],
    )
    colors = [
        row[2:] for row in collect_sorted_tuples(raster.overlay(background, foreground))
    ]
    assert colors == [
        (255, 0, 0, 255),
        (0, 255, 0, 255),
        (204, 0, 51, 255),
        (1, 2, 3, 4),
    ]


@pytest.mark.parametrize("count", [0, 500])
def test_png_and_svg_round_trip(spark, tmp_path, count):
    colors = np.random.default_rng(4).integers(1, 256, (count, 4))
    y_coords = [0, 2, 8, 18, 32, 50, 72, 98, 128, 149]
    pixels = frame(
        spark,
        PIXEL_SCHEMA,
        [(i % 50, y_coords[i // 50], *color) for i, color in enumerate(colors)],
    )
    folder = tmp_path / "new folder"
    images.write_png(pixels, 50, 150, str(folder), "map.png")
    images.write_svg(pixels, 50, 150, str(folder), "map.svg")
    assert sorted(path.name for path in folder.glob("[!.]*")) == ["map.png", "map.svg"]
    assert read_png((folder / "map.png").read_bytes()) == (
        50,
        150,
        rows_to_pixels(pixels.collect()),
    )
    assert read_svg((folder / "map.svg").read_text()) == (
        50,
        150,
        rows_to_pixels(pixels.collect()),
    )


def test_tiles_are_written_when_executors_cannot_access_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "uri", "unknown://store/tiles")
    images.write_tiles(
        images.png_tiles(frame(spark, PIXEL_SCHEMA, [(300, 2, 1, 2, 3, 4)])),
        str(tmp_path),
        "png",
    )
    assert read_png((tmp_path / "1_0.png").read_bytes()) == (
        256,
        256,
        {(44, 2): (1, 2, 3, 4)},
    )


def to_global_pixels(tile, decoded):
    width, height, pixels = decoded
    assert width == height == 256
    return {
        (tile.tile_x * 256 + x, tile.tile_y * 256 + y): color
        for (x, y), color in pixels.items()
    }


def test_stitched_png_tiles_match_full_map(spark, sample_dir, tmp_path):
    stitched = {}
    for tile in maps.render_png_tiles(spark, sample_dir, str(tmp_path)).collect():
        assert (tmp_path / f"{tile.tile_x}_{tile.tile_y}.png").read_bytes() == tile.png
        pixels = to_global_pixels(tile, read_png(tile.png))
        green_count = list(pixels.values()).count(raster.GREEN)
        assert (tile.outline_pixels, tile.heat_pixels) == (
            green_count,
            len(pixels) - green_count,
        )
        stitched |= pixels
    layer_ctes = f"{POINTS_CTE}, {maps_sql.outline_ctes('landmarks', 4096)}, {maps_sql.heat_layer_ctes('points', 4096)}"
    assert stitched == rows_to_pixels(
        run_duckdb_query(
            sample_dir, f"WITH {layer_ctes} {maps_sql.OUTLINES_OVER_HEAT}"
        ).to_pylist()
    )


def test_stitched_svg_tiles_match_heat_layer(spark, sample_dir, tmp_path):
    heat_rows = run_duckdb_query(sample_dir, HEAT_COLORS).to_pylist()
    weights = {(row["px"], row["py"]): row["weight"] for row in heat_rows}
    stitched = {}
    for tile in maps.render_svg_tiles(spark, sample_dir, str(tmp_path)).collect():
        assert (tmp_path / f"{tile.tile_x}_{tile.tile_y}.svg").read_text() == tile.svg
        pixels = to_global_pixels(tile, read_svg(tile.svg))
        assert (tile.lit_pixels, tile.total_weight) == (
            len(pixels),
            sum(map(weights.get, pixels)),
        )
        stitched |= pixels
    assert stitched == rows_to_pixels(heat_rows)


def projected(ring) -> np.ndarray:
    lon, lat = np.radians(np.array(ring, float)).T
    return EARTH_RADIUS_M * np.column_stack([lon, np.arcsinh(np.tan(lat))])


def signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return (x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2


def test_contours_are_valid_nested_and_rasterize_to_source_pixels(spark):
    size, thresholds = 24, [3, 7]
    weights = np.random.default_rng(6).integers(0, 10, (size, size))
    pixels = [(*pixel, 1, weight) for pixel, weight in np.ndenumerate(weights)]
    layer = frame(spark, "px int, py int, pickups long, weight long", pixels)
    contours_df = trace_contours(
        layer, Canvas(Box(0, 0, size, size), size, size), thresholds
    )
    contours, masks = contours_df.collect(), {}
    for contour in contours:
        rings = [projected(ring).round().astype(int) for ring in contour.rings]
        assert signed_area(rings[0]) > 0 and all(
            signed_area(hole) < 0 for hole in rings[1:]
        )
        mask = masks[contour.contour_id] = np.zeros((size, size), bool)
        for (x, y0), (_, y1) in (edge for ring in rings for edge in pairwise(ring)):
            mask[x:, size - max(y0, y1) : size - min(y0, y1)] ^= True
        assert (contour.pixels, contour.peak_weight) == (
            mask.sum(),
            weights[mask].max(),
        )
    for threshold in thresholds:
        assert (
            sum(masks[c.contour_id] for c in contours if c.threshold == threshold)
            == (weights >= threshold)
        ).all()
    assert all(
        (masks[c.contour_id] <= masks[c.parent_id]).all()
        for c in contours
        if c.level > 1
    )
    assert max(len(contour.rings) for contour in contours) > 5
    polygons = contours_df.selectExpr(
        "contour_id", "'polygon' AS geom_type", "array(rings) AS pieces"
    )
    assert set(
        collect_sorted_tuples(validate_shapes(polygons, "contour_id"), "status")
    ) == {("ok",)}


def test_contour_wkt_encloses_pixels_meeting_threshold(spark, sample_dir):
    contours = maps.heat_contours(spark, sample_dir).collect()
    weights = run_duckdb_query(sample_dir, BLURRED_WEIGHTS)["weight"].to_numpy()
    assert max(contour.threshold for contour in contours) * 4 > weights.max()
    for threshold in {contour.threshold for contour in contours}:
        assert (
            sum(c.pixels for c in contours if c.threshold == threshold)
            == (weights >= threshold).sum()
        )
    for contour in contours:
        rings = [
            [pair.split() for pair in text.split(",")]
            for text in re.findall(r"\(([^()]+)\)", contour.wkt)
        ]
        assert (contour.holes, contour.vertices) == (
            len(rings) - 1,
            sum(map(len, rings)),
        )
        assert sum(signed_area(projected(ring)) for ring in rings) == pytest.approx(
            contour.area_m2
        )
