"""Tests for projection, centroids, validation and the point-in-polygon join, using shapes with known results."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import lit

from hailgrid.functions import earth, shapes
from hailgrid.functions.planar import Box, rect_contains
from hailgrid.operators.shape_join import count_points_by_shape
from hailgrid.operators.validation import validate_shapes
from hailgrid.plans import layers, layers_sql, proximity, proximity_sql
from tests.support.awkward import ring, make_star_ring, trip_row, write_tables
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.session import frame, collect_sorted_tuples


def layer(spark, *geometries):
    rows = [(shape_id, *shape) for shape_id, shape in enumerate(geometries)]
    return frame(spark, f"id long, geom_type string, pieces {shapes.PIECES_TYPE}", rows)


def test_web_mercator(spark):
    point = (
        frame(spark, "lon double, lat double", [(-74, 40.7)])
        .withColumns(earth.to_web_mercator())
        .first()
    )
    assert (point.x, point.y) == pytest.approx((-8237642.319, 4968191.930), abs=1e-3)
    assert earth.project_box(Box(-74, 0, 0, 40.7)) == pytest.approx(
        (point.x, 0, 0, point.y), abs=1e-6
    )


def test_haversine_distance_and_spherical_area(spark):
    quarter_circumference = earth.haversine_distance(*map(lit, (-45, 0, 45, 0)))
    measurements = (
        spark.range(1)
        .select(quarter_circumference, earth.spherical_box_area(-180, -90, 180, 90))
        .first()
    )
    radius = earth.EARTH_RADIUS_M
    assert tuple(measurements) == pytest.approx(
        (math.pi * radius / 2, 4 * math.pi * radius**2)
    )


@pytest.mark.parametrize("corners", [(0, 0, 2, 2), (2, 2, 0, 0), (0, 2, 2, 0)])
def test_containment_includes_edges_in_any_corner_order(spark, corners):
    points = frame(
        spark,
        "x double, y double",
        [(1, 1), (2, 2), (0, 1), (2.1, 1), (math.nan, 1), (None, 1)],
    )
    assert collect_sorted_tuples(points.filter(rect_contains(corners, "x", "y"))) == [
        (0, 1),
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize(
    ("shape", "expected"),
    [
        (("polygon", [[[(0, 0), (0, 3), (6, 0), (0, 0)]]]), ("area", 2, 1)),
        (
            ("polygon", [[ring(0, 0, 6), ring(1, 1, 2, clockwise=False)]]),
            ("area", 3.125, 3.125),
        ),
        (
            (
                "polygon",
                [[ring(0, 0, 6, clockwise=False), ring(1, 1, 2, clockwise=False)]],
            ),
            ("area", 3.125, 3.125),
        ),
        (("polygon", [[ring(0, 0, 2)], [ring(3, 3, 4)]]), ("area", 4.2, 4.2)),
        (
            ("polygon", [[ring(-73.97, 40.75, 2e-8)]]),
            ("area", -73.96999999, 40.75000001),
        ),
        (("polygon", [[[(0, 1), (4, 1), (1, 1), (0, 1)]]]), ("length", 2, 1)),
        (("line", [[[(0, 0), (0, 2)]], [[(1, 0), (7, 0)]]]), ("length", 3, 0.25)),
        (("polygon", [[[(5, 6)] * 4]]), ("vertices", 5, 6)),
        (("point", [[[(0, 0)]], [[(2, 4)]]]), ("vertices", 1, 2)),
    ],
)
def test_centroid(spark, shape, expected):
    assert tuple(
        layer(spark, shape).select(shapes.centroid()).first()[0]
    ) == pytest.approx(expected, abs=1e-12)


def test_validation_reports_status_for_each_defect(spark):
    self_intersecting = make_star_ring(0, 0, 1, 500)
    self_intersecting[300], self_intersecting[302] = (
        self_intersecting[302],
        self_intersecting[300],
    )
    cases = [
        ("bad_type", ("Polygon", None)),
        ("empty", ("polygon", [[ring(0, 0, 1), []]])),
        ("bad_vertex", ("line", [[[(0, 0), (None, 1)]]])),
        ("short_ring", ("polygon", [[[(0, 0), (1, 1), (2, 0)]]])),
        ("open_ring", ("polygon", [[ring(0, 0, 1)[:-1]]])),
        (
            "flat_ring",
            ("polygon", [[ring(0, 0, 9), [(1, 1), (1, 1), (2, 2), (4, 4), (1, 1)]]]),
        ),
        ("self_crossing", ("polygon", [[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]])),
        (
            "self_crossing",
            ("polygon", [[[(0, 0), (0, 2), (1, 0), (2, 2), (2, 0), (0, 0)]]]),
        ),
        ("self_crossing", ("polygon", [[self_intersecting]])),
        ("ok", ("polygon", [[make_star_ring(0, 0, 1, 500)]])),
        (
            "ok",
            (
                "polygon",
                [[[(0, 0), (0, 0), (0, 1), (0, 1), (1, 1), (1, 0), (0, 0), (0, 0)]]],
            ),
        ),
        ("ok", ("line", [[[(0, 0), (2, 2), (2, 0), (0, 2)]]])),
    ]
    statuses, geometries = zip(*cases)
    assert collect_sorted_tuples(
        validate_shapes(layer(spark, *geometries), "id")
    ) == list(enumerate(statuses))


def test_points_in_and_near_shapes(spark, either_join):
    outer, inner = ring(0, 0, 10), ring(2, 2, 6)
    geometries = layer(
        spark,
        ("polygon", [[outer, inner]]),
        ("polygon", [[outer], [inner]]),
        ("polygon", [[outer, inner]]),
        ("line", [[outer]]),
        ("point", [[[(50, 50)]]]),
    )
    interior = (1, 1)
    on_hole_edge = (2, 5)
    near_hole_edge = (2.5, 5)
    hole_center = (5, 5)
    corner = (10, 10)
    outside = [(11, 5), (10.9, 10.9), (-3, 10)]
    points = [
        interior,
        interior,
        on_hole_edge,
        near_hole_edge,
        hole_center,
        corner,
        *outside,
    ]
    counts = count_points_by_shape(
        frame(spark, "lon double, lat double", points),
        geometries,
        "id",
        1.0,
        "lon",
        "lat",
    )
    assert collect_sorted_tuples(counts) == [
        (0, 4, 2, 8),
        (1, 6, 1, 8),
        (2, 4, 2, 8),
        (3, 0, 4, 8),
        (4, 0, 0, 0),
    ]


def test_random_lattice_polygons_match_brute_force(spark, tmp_path):
    """Use lattice coordinates so that edges often touch, overlap, or pass exactly through pickup points."""
    rng = random.Random(11)

    def random_ring() -> list[tuple[float, float]]:
        max_offset = rng.choice([2, 4, 12])
        vertex_count = rng.choice([3, 4, 5, 6, 5 * max_offset])
        offsets = [
            (rng.randint(-max_offset, max_offset), rng.randint(-max_offset, max_offset))
            for _ in range(vertex_count)
        ]
        if rng.random() < 0.8:
            offsets.sort(key=lambda offset: math.atan2(*offset))
        return [(-74 + dx / 64, 41 + dy / 64) for dx, dy in [*offsets, offsets[0]]]

    def random_multipolygon() -> list:
        return [
            [random_ring() for _ in range(rng.choice([1, 1, 2]))]
            for _ in range(rng.choice([1, 1, 2]))
        ]

    footprints = [
        (footprint_id, None, None, "polygon", random_multipolygon())
        for footprint_id in range(600)
    ]
    points = [
        f"({-74 + dx / 64},{41 + dy / 64})"
        for dx in range(-6, 7)
        for dy in range(-6, 7)
    ]
    trips = [
        trip_row(trip_id, None, "2012-01-01", point)
        for trip_id, point in enumerate(points)
    ]
    data_dir = write_tables(tmp_path, footprints=footprints, cab_trips=trips)
    statuses = run_duckdb_query(data_dir, layers_sql.VALIDATE_GEOMETRIES)
    assert set(statuses["status"].to_pylist()) == {"ok", "flat_ring", "self_crossing"}
    assert_same_rows(layers.validate_geometries(spark, data_dir), statuses)
    assert_same_rows(
        layers.geometry_centroids(spark, data_dir),
        run_duckdb_query(data_dir, layers_sql.GEOMETRY_CENTROIDS),
    )
    assert_same_rows(
        proximity.pickups_in_footprints(spark, data_dir),
        run_duckdb_query(data_dir, proximity_sql.PICKUPS_IN_FOOTPRINTS),
    )
