"""Binary parsers for .shp and .dbf files, following the "ESRI Shapefile Technical Description" (1998) and dBase III."""

from __future__ import annotations

import struct
from itertools import pairwise
from typing import NamedTuple

import numpy as np

DEFAULT_CHARSET = "ISO-8859-1"

# Shape type codes from the ESRI specification.
NULL_SHAPE = 0
POINT = 1
POLYLINE = 3
POLYGON = 5
MULTIPOINT = 8
GEOM_TYPES = {POINT: "point", POLYLINE: "line", POLYGON: "polygon", MULTIPOINT: "point"}

_FILE_CODE = 9994
_SHP_HEADER_BYTES = 100
_DBF_BLOCK_BYTES = 32

Pieces = list[list[np.ndarray]]


class Unsound(Exception):
    """Raised when a shapefile set can't be loaded. The message is its status code."""


class Field(NamedTuple):
    """An attribute's upper-case name and its byte range within a .dbf row."""

    name: str
    start: int
    end: int


def split_shp(data: bytes) -> list[bytes]:
    """Validate a .shp file and return the content bytes of each record."""
    try:
        file_code, length_words = struct.unpack_from(">i20xi", data)
        if (
            len(data) < _SHP_HEADER_BYTES
            or file_code != _FILE_CODE
            or 2 * length_words != len(data)
        ):
            raise ValueError("wrong header")
        records, end = [], _SHP_HEADER_BYTES
        while end < len(data):
            start, end = end + 8, end + 8 + 2 * struct.unpack_from(">4xi", data, end)[0]
            if not start + 4 <= end <= len(data):
                raise ValueError("wrong record length")
            records.append(data[start:end])
        (file_shape_type,) = struct.unpack_from("<i", data, 32)
        if file_shape_type not in GEOM_TYPES:
            raise Unsound("unsupported_type")
        if any(
            _parse_record_layout(record)[0] not in (NULL_SHAPE, file_shape_type)
            for record in records
        ):
            raise ValueError("mixed shape types")
        return records
    except (ValueError, struct.error) as error:
        raise Unsound("bad_shp") from error


def decode_shape(record: bytes) -> tuple[str | None, Pieces | None]:
    """Decode a record into its ``geom_type`` and ``pieces``.

    For polygons, the first ring and each clockwise ring start a new piece; other rings are holes in the current piece.
    """
    shape_type, offset, part_bounds = _parse_record_layout(record)
    if shape_type == NULL_SHAPE:
        return None, None
    vertices = np.frombuffer(record[offset:], "<f8").reshape(-1, 2)
    pieces = []
    for part in (vertices[start:end] for start, end in pairwise(part_bounds)):
        if shape_type != POLYGON or not pieces or _is_clockwise(part):
            pieces.append([])
        pieces[-1].append(part)
    return GEOM_TYPES[shape_type], pieces


def _parse_record_layout(record: bytes) -> tuple[int, int, list[int]]:
    """Return a record's shape type, the byte offset of its vertices, and the vertex indices that delimit its parts."""
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == NULL_SHAPE:
        return shape_type, 4, []
    if shape_type == POINT:
        num_vertices, part_starts, offset = 1, [0], 4
    elif shape_type == MULTIPOINT:
        (num_vertices,) = struct.unpack_from("<I", record, 36)
        part_starts, offset = range(num_vertices), 40
    else:
        num_parts, num_vertices = struct.unpack_from("<II", record, 36)
        part_starts = struct.unpack_from(f"<{num_parts}i", record, 44)
        offset = 44 + 4 * num_parts
    if len(record) != offset + 16 * num_vertices:
        raise ValueError("wrong number of vertices")
    part_bounds = [*part_starts, num_vertices]
    if part_bounds[0] != 0 or part_bounds != sorted(part_bounds):
        raise ValueError("wrong part offsets")
    return shape_type, offset, part_bounds


def _is_clockwise(ring: np.ndarray) -> bool:
    with np.errstate(all="ignore"):
        x, y = (ring - ring[:1]).T
        return bool((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() < 0)


def split_dbf(data: bytes) -> tuple[list[Field], list[bytes]]:
    """Validate a .dbf file and return its field descriptors and raw rows."""
    try:
        num_rows, header_bytes, row_bytes = struct.unpack_from("<4xIHH", data)
        fields, header_offset, field_offset = {}, _DBF_BLOCK_BYTES, 1
        while header_offset < header_bytes and data[header_offset] != ord("\r"):
            padded_name, field_size = struct.unpack_from("<11s5xB", data, header_offset)
            name = padded_name.split(b"\0")[0].decode(DEFAULT_CHARSET).strip().upper()
            fields.setdefault(
                name, Field(name, field_offset, field_offset + field_size)
            )
            header_offset, field_offset = (
                header_offset + _DBF_BLOCK_BYTES,
                field_offset + field_size,
            )
    except (IndexError, struct.error) as error:
        raise Unsound("bad_dbf") from error
    end = header_bytes + num_rows * row_bytes
    if header_offset >= header_bytes or field_offset != row_bytes or end > len(data):
        raise Unsound("bad_dbf")
    return list(fields.values()), [
        data[start : start + row_bytes] for start in range(header_bytes, end, row_bytes)
    ]


def resolve_charset(cst_bytes: bytes | None) -> str:
    """Return the charset declared in a .cst file, or the default if it is missing or unsupported by Python."""
    try:
        charset = (cst_bytes or b"").decode("utf-8-sig").strip()
        b"probe".decode(charset, "replace")
    except (LookupError, ValueError):
        return DEFAULT_CHARSET
    return charset
