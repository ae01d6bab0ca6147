"""Test analyses on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

from hailgrid.plans import cells, ingest, maps
from tests.support.awkward import ring, trip_row, write_tables
from tests.support.session import collect_sorted_tuples


def test_emerging_hot_spots_classifies_all_five_patterns(spark, tmp_path):
    # With at most five pickups a week across 3,321 locations, the hot spots are exactly their 3x3 neighbourhoods.
    active_weeks_by_x = {
        -7441: range(1, 13),
        -7431: [*range(1, 6), *range(7, 14)],
        -7421: [13],
        -7411: [11, 12, 13],
        -7401: [2, 13],
    }
    last_day = date(2012, 3, 31)
    trips = [
        trip_row(
            1,
            f"{last_day + timedelta(weeks=week - 13)} 23:59:59",
            "2012-04-01",
            f"({x / 100 + 0.005},40.705)",
        )
        for x, weeks in active_weeks_by_x.items()
        for week in weeks
    ]
    expected = {
        -7441: (12, 1, "former"),
        -7431: (12, 1, "persistent"),
        -7421: (1, 13, "new"),
        -7411: (3, 11, "consecutive"),
        -7401: (2, 2, "sporadic"),
    }
    actual = collect_sorted_tuples(
        cells.emerging_hot_spots(spark, write_tables(tmp_path, cab_trips=trips))
    )
    assert actual == [
        (x + dx, 4070 + dy, *row)
        for x, row in expected.items()
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    ]


def test_fare_strings_round_half_up_to_cents(spark, tmp_path):
    trip = trip_row(1, "2012-01-05 10:00:00", "2012-01-05 11:00")
    fares = ["1.005", "2.675", "0.004", "0", "-1", "10000", "free"]
    data_dir = write_tables(
        tmp_path, cab_trips=[(*trip[:9], fare, *trip[10:]) for fare in fares]
    )
    assert collect_sorted_tuples(
        cells.hot_cells_by_fare(spark, data_dir).drop("score")
    ) == [(1, -7397, 4075, 5, 101 + 268, 101 + 268)]


def test_heat_change_is_up_for_all_pixels_after_empty_month(spark, tmp_path):
    landmarks = [(1, None, None, "polygon", [[ring(-74.0, 40.7, 0.1)]])]
    trips = [
        trip_row(1, f"2012-{month}-05 10:00:00", "2012-04-01", "(-74.0,40.7)")
        for month in ("02", "03")
    ]
    actual = collect_sorted_tuples(
        maps.heat_change_map(
            spark, write_tables(tmp_path, cab_trips=trips, landmarks=landmarks)
        )
    )
    assert actual == [
        (0, 998, 0, 2, "up"),
        (0, 999, 0, 4, "up"),
        (1, 998, 0, 1, "up"),
        (1, 999, 0, 2, "up"),
    ]


def test_quality_profile_counts_duplicates_and_corrections(spark, tmp_path):
    def with_vendor(vendor: str | None, trip: tuple) -> tuple:
        return (trip[0], vendor, *trip[2:])

    original = with_vendor(
        " aaa", trip_row(1, "2012-01-05 10:00:00", "2012-01-05 13:00")
    )
    correction = with_vendor(
        None, trip_row(1, "2012-01-05 10:00:00", "2012-01-06 09:00", "(0,0)")
    )
    malformed = with_vendor("AAA", trip_row(2, "soon", "2012-01-05 14:00", "here"))
    data_dir = write_tables(
        tmp_path, cab_trips=[original] * 3 + [correction] * 2 + [malformed]
    )
    assert collect_sorted_tuples(ingest.trip_quality_profile(spark, data_dir)) == [
        ("AAA", date(2012, 1, 5), 4, 2, 0, 1, 1, 0, 0, 0),
        ("UNKNOWN", date(2012, 1, 6), 2, 1, 2, 0, 0, 2, 2, 2),
    ]
