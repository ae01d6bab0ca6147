"""Render PNG and SVG images from pixel DataFrames (``px, py, r, g, b, a``). Missing pixels are transparent.

Images are encoded on the executors per tile or band of rows, so no process holds the whole canvas in memory.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import concat, expr, lit

from hailgrid.operators.lookup import parallelism
from hailgrid.operators.raster import CHANNELS
from hailgrid.sources.folders import Folder, write_named_files
from hailgrid.workspace import materialize

TILE_SIZE = 256

_BAND_ROWS = 32
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_ZLIB_HEADER = b"\x78\x9c"
_LAST_DEFLATE_BLOCK = b"\x03\x00"
_ADLER_MODULUS = 65521


def with_tile_coordinates(pixels: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Add the ``tile_x, tile_y`` of each pixel."""
    return pixels.selectExpr(
        "*", f"int(px div {tile_size}) AS tile_x", f"int(py div {tile_size}) AS tile_y"
    )


def png_tiles(pixels: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return ``tile_x, tile_y`` and the encoded ``png`` image for each non-empty tile."""

    def encode_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        png_bytes = _png_header(tile_size, tile_size) + _encode_png_chunk(
            b"IDAT", zlib.compress(_encode_scanlines(tile, tile_size, tile_size))
        )
        return (
            tile.select(["tile_x", "tile_y"])
            .slice(0, 1)
            .append_column("png", [[png_bytes + _encode_png_chunk(b"IEND")]])
        )

    tiles = with_tile_coordinates(pixels.select("px", "py", *CHANNELS), tile_size)
    tiles = tiles.repartition(
        parallelism(pixels.sparkSession), "tile_x", "tile_y"
    ).groupBy("tile_x", "tile_y")
    return tiles.applyInArrow(encode_tile, "tile_x int, tile_y int, png binary")


def svg_tiles(
    pixels: DataFrame, *agg_exprs: Column, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``tile_x, tile_y``, any aggregates in ``agg_exprs``, and the ``svg`` document for each non-empty tile."""
    svg_col = concat(
        lit(_svg_header(tile_size, tile_size)),
        _aggregate_svg_squares(f"px % {tile_size}", f"py % {tile_size}"),
        lit("</svg>"),
    )
    tiled_df = with_tile_coordinates(pixels, tile_size).repartition(
        parallelism(pixels.sparkSession), "tile_x", "tile_y"
    )
    return tiled_df.groupBy("tile_x", "tile_y").agg(*agg_exprs, svg_col.alias("svg"))


def write_tiles(tiles_df: DataFrame, folder: str, image_format: str) -> None:
    """Write each tile's ``image_format`` column (``png`` or ``svg``) to ``<tile_x>_<tile_y>.<image_format>``."""
    files_df = tiles_df.selectExpr(
        f"tile_x || '_' || tile_y || '.{image_format}' AS name",
        f"binary({image_format}) AS content",
    )
    write_named_files(files_df, folder)


def write_png(
    pixels: DataFrame, width: int, height: int, folder: str, name: str
) -> None:
    """Write one PNG file. Its bands are compressed in parallel and streamed into the file in order."""

    def compress_band(key: tuple[pa.Scalar, ...], band: pa.Table) -> pa.Table:
        band_index = key[0].as_py()
        num_rows = min(_BAND_ROWS, height - band_index * _BAND_ROWS)
        scanlines = _encode_scanlines(band.drop_null(), width, _BAND_ROWS)[
            : num_rows * (4 * width + 1)
        ]
        # A full flush byte-aligns the output and resets the compression state, so bands can be concatenated.
        compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
        data = compressor.compress(scanlines) + compressor.flush(zlib.Z_FULL_FLUSH)
        return pa.table(
            {
                "band": [band_index],
                "data": [data],
                "checksum": [zlib.adler32(scanlines)],
                "size": [len(scanlines)],
            }
        )

    spark = pixels.sparkSession
    band_indices_df = spark.range((height - 1) // _BAND_ROWS + 1).toDF("band")
    bands_df = (
        pixels.selectExpr(f"py div {_BAND_ROWS} AS band", "px", "py", *CHANNELS)
        .unionByName(band_indices_df, allowMissingColumns=True)
        .groupBy("band")
        .applyInArrow(compress_band, "band long, data binary, checksum long, size long")
    )
    Folder(spark, folder).write(
        name, _png_from_bands(_iter_sorted_bands(bands_df), width, height)
    )


def write_svg(
    pixels: DataFrame, width: int, height: int, folder: str, name: str
) -> None:
    """Write one SVG file. Its bands are rendered in parallel and streamed into the file in order."""
    bands_df = pixels.groupBy(expr(f"py div {_BAND_ROWS} AS band")).agg(
        _aggregate_svg_squares("px", "py").alias("squares")
    )
    fragments = chain(
        [_svg_header(width, height)],
        (band.squares for band in _iter_sorted_bands(bands_df)),
        ["</svg>"],
    )
    Folder(pixels.sparkSession, folder).write(name, map(str.encode, fragments))


def _iter_sorted_bands(bands_df: DataFrame) -> Iterator[Row]:
    # Materialize first; otherwise the sort's sampling pass would encode every band a second time.
    return materialize(bands_df).orderBy("band").toLocalIterator()


def _svg_header(width: int, height: int) -> str:
    return (
        f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{height}" '
        f'viewBox="0 0 {width} {height}" shape-rendering="crispEdges">'
    )


def _aggregate_svg_squares(x_expr: str, y_expr: str) -> Column:
    """Return an aggregate expression that renders a group's pixels as unit squares, in deterministic order."""
    color_expr = "lpad(hex(r * 65536 + g * 256 + b), 6, '0')"
    opacity_expr = """if(a = 255, '', ' fill-opacity="' || round(a / 255, 4) || '"')"""
    rect_prefix = f"""'<rect x="', {x_expr}, '" y="', {y_expr}"""
    rect_expr = f"""concat({rect_prefix}, '" width="1" height="1" fill="#', {color_expr}, '"', {opacity_expr}, '/>')"""
    return expr(f"array_join(sort_array(collect_list({rect_expr})), '')")


def _encode_scanlines(pixels: pa.Table, width: int, height: int) -> bytes:
    """Encode the ``width`` by ``height`` block containing the pixels as unfiltered PNG scanlines."""
    block = np.zeros((height, width, len(CHANNELS)), np.uint8)
    colors = np.column_stack([pixels[channel].to_numpy() for channel in CHANNELS])
    block[pixels["py"].to_numpy() % height, pixels["px"].to_numpy() % width] = colors
    return np.pad(block.reshape(height, -1), ((0, 0), (1, 0))).tobytes()


def _encode_png_chunk(chunk_type: bytes, data: bytes = b"") -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def _png_header(width: int, height: int) -> bytes:
    """Return the PNG signature and IHDR chunk for an 8-bit RGBA image."""
    return _PNG_SIGNATURE + _encode_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    )


def _png_from_bands(bands: Iterable[Row], width: int, height: int) -> Iterator[bytes]:
    """Yield PNG bytes, concatenating compressed bands into one zlib stream and combining their Adler-32 checksums."""
    yield _png_header(width, height) + _encode_png_chunk(b"IDAT", _ZLIB_HEADER)
    adler_low, adler_high = 1, 0
    for band in bands:
        yield _encode_png_chunk(b"IDAT", bytes(band.data))
        adler_high = (
            adler_high + (band.checksum >> 16) + band.size * (adler_low - 1)
        ) % _ADLER_MODULUS
        adler_low = (adler_low + (band.checksum & 0xFFFF) - 1) % _ADLER_MODULUS
    yield _encode_png_chunk(
        b"IDAT", _LAST_DEFLATE_BLOCK + struct.pack(">HH", adler_high, adler_low)
    ) + _encode_png_chunk(b"IEND")
