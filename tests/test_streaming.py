"""Tests that each streaming job produces correct results after being interrupted in its second batch and restarted."""

from __future__ import annotations

import os
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq

from hailgrid.functions.earth import to_web_mercator
from hailgrid.sources import records
from hailgrid.streaming.alerts import DemandSurges, LandmarkBursts
from hailgrid.streaming.counts import BusiestLocations, LiveHotCells, ZoneHourlyCounts
from hailgrid.streaming.ingest import TripFileIngest, line_stream
from hailgrid.streaming.job import trip_stream
from tests.support.awkward import TAXI_STAND, to_arrow_table, trip_row
from tests.support.session import frame, collect_sorted_tuples
from tests.support.stops import stop_before_publishing

AIRPORT = "(-73.785,40.645)"
at = datetime.fromisoformat


def make_trip_stream(spark, tmp_path, *batches):
    """Create a file stream that emits one list of trip rows per micro-batch."""
    (tmp_path / "inbox").mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            to_arrow_table("cab_trips", rows), tmp_path / f"inbox/{batch_id}.parquet"
        )
        os.utime(
            tmp_path / f"inbox/{batch_id}.parquet", (1e9 + batch_id, 1e9 + batch_id)
        )
    return trip_stream(spark, f"{tmp_path}/inbox", files_per_batch=1)


def run_with_restart(make_job, stream, table):
    with stop_before_publishing(f"/{table}/ledger/0000000001"):
        make_job().catch_up(stream)
    job = make_job()
    job.catch_up(stream)
    return job


def test_files_are_loaded_exactly_once(spark, tmp_path):
    valid_line = "a;2012-01-04 12:30:00;b;c;d;(-73.9,40.7)\n"
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.csv").write_text(valid_line * 2 + "\n")
    (tmp_path / "inbox/b.csv").write_text("short;line\n")
    stream = line_stream(spark, f"{tmp_path}/inbox", files_per_batch=1)
    job = run_with_restart(
        lambda: TripFileIngest(spark, f"{tmp_path}/job"), stream, "quarantine"
    )
    (tmp_path / "inbox/c.csv").write_text(valid_line)
    loaded = [
        (name[-5:], *rest)
        for name, *rest in collect_sorted_tuples(job.catch_up(stream))
    ]
    pickup_time = at("2012-01-04 12:30")
    assert loaded == [
        ("a.csv", 2, 1, pickup_time, pickup_time),
        ("b.csv", 0, 1, None, None),
        ("c.csv", 1, 0, pickup_time, pickup_time),
    ]


def test_zone_counts_deduplicate_and_keep_late_trips(spark, tmp_path):
    duplicate = trip_row(1, "2012-03-11 02:30:00", "2012-03-11 05:30")
    clock_skewed = trip_row(2, "2012-03-11 07:00:00", "2012-03-11 06:00")
    correction = (*duplicate[:-1], at("2012-04-20"))
    stream = make_trip_stream(
        spark, tmp_path, [duplicate, duplicate], [duplicate, clock_skewed, correction]
    )
    zones_df = records.parse_zone_boxes(
        frame(spark, "rectangle string", [("-74,40,-73,41",)] * 2)
    )
    job = run_with_restart(
        lambda: ZoneHourlyCounts(spark, f"{tmp_path}/job", zones_df), stream, "counts"
    )
    assert collect_sorted_tuples(job.result()) == [
        ("-74,40,-73,41", at("2012-03-11 02:00"), 1, 1)
    ]


def test_corrections_move_trips_between_hot_cells(spark, tmp_path):
    originals = [
        trip_row(trip_id, "2012-01-05 10:00:00", "2012-01-05 11:00")
        for trip_id in (1, 2, 3)
    ]
    corrections = [
        trip_row(trip_id, "2012-02-09 10:00:00", "2012-03-01 00:00", AIRPORT)
        for trip_id in (1, 2)
    ]
    stream = make_trip_stream(spark, tmp_path, originals, corrections)
    job = run_with_restart(
        lambda: LiveHotCells(spark, f"{tmp_path}/job"), stream, "ranking"
    )
    assert collect_sorted_tuples(job.result(), "place", "x", "z", "pickups") == [
        (1, -7379, 9, 2),
        (2, -7397, 5, 1),
    ]
    assert job.ranking.batches() == ["0", "1"]


def test_sliding_windows_include_pickups_up_to_three_hours_late(spark, tmp_path):
    latest_trip = trip_row(1, "2012-03-11 05:15:00", "2012-03-11 05:15")
    late_trips = [
        trip_row(trip_id, "2012-03-11 02:15:00", "2012-03-11 05:15", AIRPORT)
        for trip_id in (2, 3)
    ]
    too_late_trip = trip_row(4, "2012-03-11 02:15:00", "2012-03-11 05:15:01")
    first_batch = [trip_row(5, "2012-03-11 02:14:59", "2012-03-11 02:20"), latest_trip]
    stream = make_trip_stream(
        spark,
        tmp_path,
        first_batch,
        [latest_trip, late_trips[0]],
        [late_trips[1], too_late_trip],
    )
    job = run_with_restart(
        lambda: BusiestLocations(spark, f"{tmp_path}/job", k=1), stream, "counts"
    )
    top_locations = collect_sorted_tuples(job.result(), "window_start", "x", "pickups")
    assert [(f"{start:%H:%M}", x, pickups) for start, x, pickups in top_locations] == [
        ("01:15", -7397, 1),
        *((start, -7379, 2) for start in ("01:30", "01:45", "02:00", "02:15")),
        *((start, -7397, 1) for start in ("04:30", "04:45", "05:00", "05:15")),
    ]


def test_each_surge_is_written_once_after_its_hour_is_finalized(spark, tmp_path):
    trip_ids = count()

    def make_trips(day: int, num_trips: int, received_time: str = "11:00"):
        return [
            trip_row(
                next(trip_ids),
                f"2012-01-{day:02} 10:59:59",
                f"2012-01-{day:02} {received_time}",
            )
            for _ in range(num_trips)
        ]

    stream = make_trip_stream(
        spark,
        tmp_path,
        make_trips(3, 3),
        make_trips(3, 3, "13:59:59") + make_trips(10, 3),
        make_trips(11, 3),
    )
    job = run_with_restart(
        lambda: DemandSurges(spark, f"{tmp_path}/job"), stream, "counts"
    )
    first_surge = (-7397, 4075, at("2012-01-03 10:00"), 6, 0)
    last_surge = (-7397, 4075, at("2012-01-11 10:00"), 3, 3)
    assert collect_sorted_tuples(job.result()) == [first_surge]
    assert (
        collect_sorted_tuples(job.close())
        == collect_sorted_tuples(job.close())
        == [first_surge, last_surge]
    )


def test_out_of_order_row_merges_two_bursts(spark, tmp_path):
    def make_trip(trip_id: int, pickup_time: str, received_time: str):
        return trip_row(
            trip_id, f"2012-01-05 {pickup_time}", f"2012-01-05 {received_time}"
        )

    stream = make_trip_stream(
        spark,
        tmp_path,
        [
            make_trip(1, "10:00:00", "10:10"),
            make_trip(2, "10:30:00", "10:40"),
            make_trip(3, "10:45:01", "13:15"),
        ],
        [make_trip(4, "10:15:00", "13:15"), make_trip(5, "22:00:00", "22:10")],
        [
            make_trip(6, "22:00:00", "22:20"),
            trip_row(7, "2012-01-05 22:01:00", "2012-01-05 22:30", AIRPORT),
        ],
    )
    centres_df = frame(spark, "landmark_id long", [(9,)]).withColumns(
        to_web_mercator(*TAXI_STAND, ("cx", "cy"))
    )
    job = run_with_restart(
        lambda: LandmarkBursts(spark, f"{tmp_path}/job", centres_df), stream, "slots"
    )
    assert collect_sorted_tuples(job.result()) == [
        (9, at("2012-01-05 10:00"), at("2012-01-05 10:30"), 3),
        (9, at("2012-01-05 22:00"), at("2012-01-05 22:00"), 2),
    ]


def make_out_of_order_stream(spark, tmp_path):
    """Create a stream of seven on-time trips, five in a file that arrives 12 hours late and is then redelivered."""
    latest_trips = [
        trip_row(trip_id, "2012-01-05 22:00:00", "2012-01-05 22:10")
        for trip_id in (1, 2)
    ]
    delayed_trips = [
        trip_row(trip_id, "2012-01-05 10:00:00", "2012-01-05 10:10")
        for trip_id in range(3, 8)
    ]
    return make_trip_stream(spark, tmp_path, latest_trips, delayed_trips, delayed_trips)


def test_zone_counts_include_out_of_order_file_exactly_once(spark, tmp_path):
    zones_df = records.parse_zone_boxes(
        frame(spark, "rectangle string", [("-74,40,-73,41",)])
    )
    stream = make_out_of_order_stream(spark, tmp_path)
    job = run_with_restart(
        lambda: ZoneHourlyCounts(spark, f"{tmp_path}/job", zones_df), stream, "seen"
    )
    assert collect_sorted_tuples(job.result(), "pickups", "late_pickups") == [
        (2, 0),
        (5, 0),
    ]


def test_windows_and_bursts_include_out_of_order_file(spark, tmp_path):
    stream = make_out_of_order_stream(spark, tmp_path)
    assert (
        collect_sorted_tuples(
            BusiestLocations(spark, f"{tmp_path}/busiest").catch_up(stream), "pickups"
        )
        == [(2,)] * 4 + [(5,)] * 4
    )
    centres_df = frame(spark, "landmark_id long", [(9,)]).withColumns(
        to_web_mercator(*TAXI_STAND, ("cx", "cy"))
    )
    assert collect_sorted_tuples(
        LandmarkBursts(spark, f"{tmp_path}/bursts", centres_df).catch_up(stream),
        "pickups",
    ) == [(2,), (5,)]


def test_pickups_for_finalized_hour_are_counted_as_late(spark, tmp_path):
    job = run_with_restart(
        lambda: DemandSurges(spark, f"{tmp_path}/job"),
        make_out_of_order_stream(spark, tmp_path),
        "seen",
    )
    assert collect_sorted_tuples(job.late.read()) == [
        (-7397, 4075, at("2012-01-05 10:00"), 5)
    ]
    assert collect_sorted_tuples(job.counts.read(), "pickups") == [(2,), (5,)]
    assert collect_sorted_tuples(job.close()) == []
