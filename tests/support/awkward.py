"""Small tables covering the edge cases the jobs must handle. All data, valid or malformed, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import shapefiles

TAXI_STAND = (-73.97, 40.75)

EDGE_CASE_POINTS = [
    *(
        None,
        "",
        "(,)",
        "no fix",
        "(NaN,NaN)",
        "(-73.9,Infinity)",
        "(-73.9 40.7)",
        "(−73.9,40.7)",
        "(-73.9)",
    ),
    *(
        "(-73.9d,40.7)",
        "(0x1p3,40.7)",
        "(-73.9,\t40.7)",
        "(-181,40.7)",
        "(-73.9,90)",
        "(1e999,1)",
        "(-7-3,4e)",
    ),
    *(
        "(0,0)",
        "(-0.0,0)",
        "(40.75,-73.97)",
        "(180,85)",
        "(-180,-89.5)",
        " (-73.95 , 40.78) ",
        "((-74,40.73))",
    ),
    *(
        "-73.695,40.51",
        "(-73.69,40.6)",
        "(-7.397E+1,+.4075e2)",
        "(-73.98,40.74,junk)",
        "(-74.5,40.5)",
        "(-74.,40.9)",
    ),
]
EDGE_CASE_TIMES = [
    *(
        None,
        "",
        "01/02/2012 10:00",
        "2012-02-30 10:00:00",
        "2012-01-05 24:00:00",
        "2012-01-05 10:00:60",
    ),
    *(
        "0000-01-01 00:00:00",
        "2012-01-05",
        "2012-01-05T10:00:00",
        "2012-1-5 10:00:00",
        "2012-01-05 10:00:00.5",
    ),
    *(
        " 2012-01-31 12:30:00 ",
        "2012-03-11 02:30:00",
        "2011-12-31 23:59:59",
        "1582-10-10 00:00:00",
    ),
    *(
        "2004-02-29 08:00:00",
        "2012-12-31 00:00:00",
        "2012-01-01 23:00:00",
        "2012-01-02 00:00:00",
    ),
]
EDGE_CASE_FARES = [
    None,
    "n/a",
    "0",
    "-3.00",
    "0.001",
    "1.005",
    "2.675",
    " 1e2 ",
    "9999.999",
    "10000",
]
EDGE_CASE_RECTANGLES = [
    *(
        None,
        None,
        "",
        "x1,y1,x2,y2",
        "-74,40.7,-73.9",
        "-74,40.7,NaN,40.8",
        "-74,40.7,-73.9,90",
    ),
    *(
        "-73.97,40.75,-73.97,40.75",
        "-73.97,40.6,-73.97,40.8",
        "-73.95,40.78,-74.00,40.73",
        "-74.0,40.73,-73.950,40.78",
    ),
    *(
        " -73.99, 40.74, -73.96, 40.76 ",
        '-73.98,40.74,-73.96,40.76,"quoted" \\',
        "-1,-1,1,1",
        "10,10,11,11",
    ),
]


def ring(
    x: float, y: float, size: float, clockwise: bool = True
) -> list[tuple[float, float]]:
    """Return a closed square ring with its south-west corner at ``x, y``."""
    corners = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return corners if clockwise else corners[::-1]


def make_star_ring(
    x: float, y: float, radius: float, n_spikes: int
) -> list[tuple[float, float]]:
    """Return a closed, concave ring with two vertices per spike."""
    polar_coords = [
        (math.pi * i / n_spikes, radius * (1 - i % 2 / 3)) for i in range(2 * n_spikes)
    ]
    return [
        (x + r * math.sin(angle), y + r * math.cos(angle))
        for angle, r in [*polar_coords, polar_coords[0]]
    ]


def _random_position(rng: random.Random) -> tuple[float, float]:
    """Sample a position. A third equal ``TAXI_STAND``, and many others are rounded onto cell and zone boundaries."""
    if rng.random() < 1 / 3:
        return TAXI_STAND
    digits = rng.choice([2, 3, 6, 6])
    stddev = rng.choice([0.001, 0.01, 0.2])
    return round(rng.gauss(TAXI_STAND[0], stddev), digits), round(
        rng.gauss(TAXI_STAND[1], stddev), digits
    )


def _generate_trips(rng: random.Random) -> list[tuple]:
    def make_trip(
        trip_id: int, pickup_time: datetime, **overrides: str | None
    ) -> tuple:
        delay = timedelta(
            seconds=rng.choice([0, 600, 900, 1800, 10800, 10801, 20 * 86400, -60])
        )
        raw_values = {
            "time": str(pickup_time),
            "point": "({},{})".format(*_random_position(rng)),
            "fare": "7.50",
        } | overrides
        vendor = rng.choice(["AAA", "aaa", " BBB ", "", None])
        dropoff = "({},{})".format(*_random_position(rng))
        fields = (
            raw_values["time"],
            None,
            "1",
            "2",
            raw_values["point"],
            rng.choice([dropoff] * 9 + [None]),
            "cash",
        )
        return trip_id, vendor, *fields, raw_values["fare"], None, pickup_time + delay

    def random_pickup_time() -> datetime:
        day = datetime(2012, 1, 1) + timedelta(
            days=rng.choice([rng.randrange(91), 69, 70, 90])
        )
        return day + timedelta(seconds=450 * rng.randrange(32))

    edge_cases = [
        *({"point": text} for text in EDGE_CASE_POINTS),
        *({"time": text} for text in EDGE_CASE_TIMES),
        *({"fare": text} for text in EDGE_CASE_FARES),
    ]
    rows = [
        make_trip(trip_id, random_pickup_time(), **overrides)
        for trip_id, overrides in enumerate([{}] * 500 + edge_cases)
    ]
    rows += [
        make_trip(rng.randrange(500), random_pickup_time(), **overrides)
        for overrides in [{}] * 40 + edge_cases[::3]
    ]
    rows += [make_trip(-(2**62), random_pickup_time()) for _ in range(200)]
    versions = list({(row[0], row[-1]): row for row in rows}.values())
    return versions + rng.choices(versions, k=60)


def _generate_shapes(rng: random.Random, size: float) -> list[tuple]:
    x, y = TAXI_STAND
    east, north = x + size, y + size
    square = ring(x, y, size)
    shapes = [
        *(
            (None, [[square]]),
            ("Polygon", [[square]]),
            ("polygon", None),
            ("polygon", []),
            ("line", [None]),
        ),
        *(
            ("polygon", [[]]),
            ("polygon", [[square, None]]),
            ("point", [[[]]]),
            ("point", [[[None]]]),
        ),
        *(
            ("line", [[[(x, y), (None, y)]]]),
            ("point", [[[(x, math.nan)]]]),
            ("point", [[[(x, 90.0)]]]),
        ),
        *(
            ("polygon", [[[(x, y), (east, north), (x, y)]]]),
            ("polygon", [[square[:-1]]]),
            ("polygon", [[[(east, y)] * 4]]),
        ),
        ("polygon", [[[(x, y), (east, y), (east + size, y), (x, y)]]]),
        (
            "polygon",
            [
                [
                    [
                        (x, north),
                        (east, north + size),
                        (east, north),
                        (x, north + 3 * size),
                        (x, north),
                    ]
                ]
            ],
        ),
        (
            "polygon",
            [
                [
                    [
                        (x, y),
                        (x, north),
                        (x + size / 4, y),
                        (east, north),
                        (east, y),
                        (x, y),
                    ]
                ]
            ],
        ),
        # The 1.01 factor keeps pickups off the radius boundaries around this centroid, where rounding would affect the count.
        (
            "polygon",
            [[[vertex for vertex in ring(east, north, 1.01 * size) for _ in range(2)]]],
        ),
        (
            "polygon",
            [
                [
                    ring(x - 2 * size, y - size, 4 * size),
                    ring(x - size / 2, y - size / 2, size, False),
                ]
            ],
        ),
        (
            "polygon",
            [
                [ring(x - size, y - size, 1.5 * size, False)],
                [ring(x - size / 3, y - size / 3, size)],
            ],
        ),
        ("polygon", [[make_star_ring(x + size / 7, y, 5 * size, 150)]]),
        *(
            (
                "line",
                [
                    [[(x, y), (x, north), (east, north)]],
                    [[(east, y), (east + size, y)]],
                ],
            ),
            ("line", [[[(x, north)]]]),
        ),
        *(
            ("point", [[[TAXI_STAND]]]),
            ("point", [[[(east, north)]], [[(east, y - size / 5)]]]),
            ("point", [[[(-60.0, 30.0)]]]),
        ),
        *[("polygon", [[square]])] * 15,
        *(
            (
                "polygon",
                [[make_star_ring(rng.gauss(x, 0.05), rng.gauss(y, 0.05), 3 * size, 4)]],
            )
            for _ in range(20)
        ),
    ]
    kinds = ["airport", " Museum ", "MUSEUM", "college", "hospital", "", None]
    return [
        (100 - index, None, rng.choice(kinds), *shape)
        for index, shape in enumerate(shapes)
    ]


def _generate_rectangles(rng: random.Random, sizes: list[float]) -> list[tuple]:
    rectangles = [
        (*_random_position(rng), rng.choice(sizes), rng.choice(sizes))
        for _ in range(40)
    ]
    texts = [
        f"{x},{y},{x + width:.6f},{y - height:.6f}"
        for x, y, width, height in rectangles
    ]
    return list(enumerate(EDGE_CASE_RECTANGLES + texts + texts[:1] * 20))


def generate_tables() -> dict[str, list[tuple]]:
    """Generate test rows, keyed by table name."""
    rng = random.Random(7)
    trips = _generate_trips(rng)
    lines = [";".join(field or "" for field in row[1:10]) for row in trips]
    lines += ["", ";;;;", ";;;;;", "a,b,c", '"' + lines[0], lines[1] + ";" * 30_000]
    coords = [
        tuple(f"{value:.15f}" for value in _random_position(rng)) for _ in range(400)
    ]
    coords += [
        (None, None),
        ("", "40.7"),
        ("NaN", "40.7"),
        (" -73.9 ", " 40.7"),
        ("-7390", "40.7"),
        ("-739e-1", "40."),
    ]
    export_coords = [
        ("Lon", "Lat"),
        *coords,
        ("Lon", "Lat"),
        ("lon", "lat"),
        ("0", "0"),
    ]
    polygons = [
        [make_star_ring(*TAXI_STAND, 0.05, 5)],
        None,
        [ring(*TAXI_STAND, 0.02), ring(-73.965, 40.755, 0.01, False)],
    ]
    files = shapefiles.make_shapefile_set(
        "a/areas", 5, polygons + polygons
    ) + shapefiles.make_shapefile_set("a/spots", 1, [[[TAXI_STAND]]])
    return {
        "cab_trips": trips,
        "trip_lines": [
            (index, f"in box/_{index % 4}.csv", line)
            for index, line in enumerate(lines)
        ],
        "trip_export": [
            (index, "export.csv", *"abcde", *coord, *"fghi")
            for index, coord in enumerate(export_coords)
        ][::-1],
        "pickup_points": [(1000 - index, *coord) for index, coord in enumerate(coords)],
        "zones": _generate_rectangles(rng, [0.01, 0.02, 0.05]),
        "curb_zones": _generate_rectangles(rng, [0.0002, 0.0004, 0.001, 0.03]),
        "landmarks": _generate_shapes(rng, 0.002),
        "footprints": _generate_shapes(rng, 0.001),
        "landmark_files": files + [("a/broken.shp", b"junk"), ("a/notes.txt", b"")],
        "survey_files": files + [("b/lonely.dbf", shapefiles.dbf([]))],
    }


def _string_fields(names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names.split(), pa.string())


_PIECES_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct({"lon": pa.float64(), "lat": pa.float64()})))
)
_TRIP_STRING_COLUMNS = "vendor pickup_time dropoff_time passengers miles pickup_point dropoff_point payment fare remark"
_TABLE_SCHEMAS = {
    "cab_trips": {"trip_id": pa.int64()}
    | _string_fields(_TRIP_STRING_COLUMNS)
    | {"received_at": pa.timestamp("us")},
    "trip_lines": {"line_id": pa.int64()} | _string_fields("file_name raw_line"),
    "trip_export": {"line_id": pa.int64()}
    | _string_fields("file_name c0 c1 c2 c3 c4 c5 c6 c7 c8 c9 c10"),
    "pickup_points": {"point_id": pa.int64()} | _string_fields("lon lat"),
    "zones": {"zone_id": pa.int64()} | _string_fields("rectangle"),
    "curb_zones": {"curb_id": pa.int64()} | _string_fields("rectangle"),
    "landmarks": {"landmark_id": pa.int64()}
    | _string_fields("site_name kind geom_type")
    | {"pieces": _PIECES_TYPE},
    "footprints": {"footprint_id": pa.int64()}
    | _string_fields("site_name kind geom_type")
    | {"pieces": _PIECES_TYPE},
    "landmark_files": {"file_path": pa.string(), "file_bytes": pa.binary()},
    "survey_files": {"file_path": pa.string(), "file_bytes": pa.binary()},
}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named table's schema."""
    return pa.Table.from_pylist(
        [dict(zip(_TABLE_SCHEMAS[name], row)) for row in rows],
        pa.schema(_TABLE_SCHEMAS[name]),
    )


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in _TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def trip_row(
    trip_id: int,
    pickup_time: str | None,
    received_at: str,
    point: str | None = str(TAXI_STAND),
) -> tuple:
    """Build a single ``cab_trips`` row."""
    received_ts = datetime.fromisoformat(received_at)
    return (
        trip_id,
        "AAA",
        pickup_time,
        None,
        "1",
        "2",
        point,
        None,
        "cash",
        "5",
        None,
        received_ts,
    )
