"""Helpers for decoding PNG and SVG images into their visible pixels."""

from __future__ import annotations

import struct
import zlib
from xml.etree import ElementTree

import numpy as np

Pixels = dict[tuple[int, int], tuple[int, int, int, int]]


def read_png(data: bytes) -> tuple[int, int, Pixels]:
    """Return the width, height and non-transparent pixels of an unfiltered RGBA PNG, verifying all checksums."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = [], 8
    while offset < len(data):
        (size,) = struct.unpack_from(">I", data, offset)
        chunk, offset = data[offset + 4 : offset + 8 + size], offset + 12 + size
        assert struct.unpack_from(">I", data, offset - 4) == (zlib.crc32(chunk),)
        chunks.append(chunk)
    chunk_type, width, height, *format_fields = struct.unpack(">4sII5B", chunks[0])
    assert (chunk_type, format_fields, chunks[-1]) == (
        b"IHDR",
        [8, 6, 0, 0, 0],
        b"IEND",
    )
    raw = zlib.decompress(
        b"".join(chunk[4:] for chunk in chunks if chunk.startswith(b"IDAT"))
    )
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, 1 + 4 * width)
    assert not scanlines[:, 0].any()
    image = scanlines[:, 1:].reshape(height, width, 4)
    rows, columns = np.nonzero(image[:, :, 3])
    return (
        width,
        height,
        dict(
            zip(
                zip(columns.tolist(), rows.tolist()),
                map(tuple, image[rows, columns].tolist()),
            )
        ),
    )


def read_svg(text: str) -> tuple[int, int, Pixels]:
    """Return the width, height and pixels of an SVG containing only 1x1 rectangles at distinct positions."""
    root = ElementTree.fromstring(text)
    pixels = {}
    for rect in root:
        assert (rect.tag, rect.get("width"), rect.get("height")) == (
            "{http://www.w3.org/2000/svg}rect",
            "1",
            "1",
        )
        alpha = round(255 * float(rect.get("fill-opacity", 1)))
        pixels[int(rect.get("x")), int(rect.get("y"))] = (
            *bytes.fromhex(rect.get("fill")[1:]),
            alpha,
        )
    assert len(pixels) == len(root)
    return int(root.get("width")), int(root.get("height")), pixels


def rows_to_pixels(rows) -> Pixels:
    """Convert rows or dictionaries with ``px, py, r, g, b, a`` fields to a coordinate-to-RGBA mapping."""
    return {
        (row["px"], row["py"]): (row["r"], row["g"], row["b"], row["a"]) for row in rows
    }
