"""Pure-Python helpers for building test shapefiles and parsing valid ones."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import accumulate, pairwise

Parts = Sequence[Sequence[tuple[float, float]]]


def shp(shape_type: int, records: Sequence[Parts | None]) -> bytes:
    """Serialize records as a .shp file. Bounding boxes are zeroed because this project's readers ignore them."""
    body = b""
    for record_number, parts in enumerate(records, start=1):
        content = struct.pack("<i", 0 if parts is None else shape_type)
        if parts is not None:
            *part_offsets, num_vertices = accumulate(map(len, parts), initial=0)
            if shape_type == 8:
                content += struct.pack("<32xi", num_vertices)
            elif shape_type != 1:
                content += struct.pack(
                    f"<32x{2 + len(parts)}i", len(parts), num_vertices, *part_offsets
                )
            content += b"".join(
                struct.pack("<2d", *vertex) for part in parts for vertex in part
            )
        body += struct.pack(">2i", record_number, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, shape_type)
        + body
    )


def dbf(
    rows: Sequence[Sequence[str]],
    fields: Sequence[str] = ("NAME", "KIND"),
    charset: str = "latin-1",
) -> bytes:
    """Serialize rows as a .dbf file with text fields."""
    width = 20
    header = struct.pack(
        "<B3xIHH20x", 3, len(rows), 33 + 32 * len(fields), 1 + width * len(fields)
    )
    header += b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", width) for name in fields
    )
    records = (
        b" " + b"".join(value.encode(charset).ljust(width) for value in row)
        for row in rows
    )
    return header + b"\r" + b"".join(records) + b"\x1a"


def make_shapefile_set(
    stem: str, shape_type: int, records: Sequence[Parts | None]
) -> list[tuple[str, bytes]]:
    """Return (path, content) pairs for a valid .shp file and its matching .dbf file."""
    attributes = [(f"Site {i}", "park") for i in range(len(records))]
    return [(f"{stem}.shp", shp(shape_type, records)), (f"{stem}.dbf", dbf(attributes))]


def read_shp(data: bytes) -> list[tuple[str | None, list | None]]:
    """Parse a well-formed .shp file into one (geometry type, geometries) pair per record."""
    shapes, offset = [], 100
    while offset < len(data):
        size = 2 * int.from_bytes(data[offset + 4 : offset + 8], "big")
        content = data[offset + 8 : offset + 8 + size]
        offset = offset + 8 + size
        if content[0] == 0:
            shapes.append((None, None))
        elif content[0] in (1, 8):
            vertices = struct.iter_unpack(
                "<2d", content[4 if content[0] == 1 else 40 :]
            )
            shapes.append(("point", [[[vertex]] for vertex in vertices]))
        else:
            num_parts = int.from_bytes(content[36:40], "little")
            vertices = list(struct.iter_unpack("<2d", content[44 + 4 * num_parts :]))
            geometries = []
            for start, end in pairwise(
                [*struct.unpack_from(f"<{num_parts}i", content, 44), len(vertices)]
            ):
                ring = vertices[start:end]
                clockwise = (
                    sum(
                        (b[0] - a[0]) * (b[1] + a[1] - 2 * ring[0][1])
                        for a, b in pairwise(ring)
                    )
                    > 0
                )
                if content[0] == 3 or clockwise or not geometries:
                    geometries.append([])
                geometries[-1].append(ring)
            shapes.append(("line" if content[0] == 3 else "polygon", geometries))
    return shapes
