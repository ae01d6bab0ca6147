"""Tests that incremental results stay correct across replays, corrections and crashes."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from hailgrid import workspace
from hailgrid.plans.incremental import (
    CubeStore,
    TripStore,
    backfill_monthly_hot_zones,
    incremental_cube_refresh,
    upsert_trip_store,
)
from hailgrid.sources import batch_table
from hailgrid.sources.batch_table import BatchTable, sum_combiner
from hailgrid.sources.folders import Folder
from hailgrid.sources.tables import SCHEMAS
from tests.support.awkward import trip_row, write_tables
from tests.support.session import frame, collect_sorted_tuples
from tests.support.stops import stop_before_publishing

COUNT_SCHEMA = "week int, value long"
JANUARY = [
    *[trip_row(1, "2012-01-03 10:00:00", "2012-01-03 10:30")] * 2,
    trip_row(2, "2012-01-20 10:00:00", "2012-01-20 10:30"),
    trip_row(3, "2012-01-20 11:00:00", "2012-01-20 11:30"),
]
FEBRUARY = [
    trip_row(1, "2012-01-20 09:00:00", "2012-02-01 08:00", "(-73.805,40.655)"),
    trip_row(2, "2012-01-20 10:00:00", "2012-02-02 08:00", None),
    trip_row(4, "2012-02-03 10:00:00", "2012-02-03 10:30"),
]


def make_trip_batch(spark, rows):
    return frame(spark, SCHEMAS["cab_trips"], rows)


def make_count_table(spark, path) -> BatchTable:
    return BatchTable(
        spark, str(path), COUNT_SCHEMA, col("week"), sum_combiner("value")
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = make_count_table(spark, tmp_path)
    table.append(
        "first", frame(spark, COUNT_SCHEMA, [(1, 10), (2, 20), (3, 30)]), {"rows": 3}
    )
    with stop_before_publishing("/ledger/"):
        make_count_table(spark, tmp_path).append(
            "second", frame(spark, COUNT_SCHEMA, [(1, 99)]), {"rows": 4}
        )
    assert (collect_sorted_tuples(table.read(["1"])), table.notes()) == (
        [(1, 10)],
        {"rows": 3},
    )

    table.append("second", frame(spark, COUNT_SCHEMA, [(2, 1), (3, -30)]))
    table.append("first", frame(spark, COUNT_SCHEMA, [(1, 99)]))
    assert (table.batches(), collect_sorted_tuples(table.read())) == (
        ["first", "second"],
        [(1, 10), (2, 21)],
    )
    assert [folder[-6:] for folder in table.superseded_folders()] == ["part=1"]
    table.replace("third", frame(spark, COUNT_SCHEMA, [(4, 40)]))
    assert collect_sorted_tuples(table.read()) == [(4, 40)]


def test_compaction_bounds_folder_count_and_restart_reads_one_log_entry(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "FOLDERS_PER_MERGE", 3)
    monkeypatch.setattr(batch_table, "READABLE_VERSIONS", 1)
    table = make_count_table(spark, tmp_path)
    reader = make_count_table(spark, tmp_path)
    max_folders = 0
    for batch_id in range(30):
        table.append(str(batch_id), frame(spark, COUNT_SCHEMA, [(1, 1)]))
        max_folders = max(max_folders, len(list(tmp_path.glob("data/*"))))
        if batch_id == 0:
            assert collect_sorted_tuples(reader.read()) == [(1, 1)]
    assert max_folders <= 7 and len(list(tmp_path.glob("ledger/*.json"))) == 2
    assert collect_sorted_tuples(reader.read()) == [(1, 30)]

    read_text, reads = Folder.read_text, []
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: reads.append(name) or read_text(folder, name),
    )
    restarted = make_count_table(spark, tmp_path).read()
    assert (
        collect_sorted_tuples(restarted),
        len(restarted.inputFiles()),
        len(reads),
    ) == ([(1, 30)], 2, 1)


def test_crash_during_compaction_loses_no_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr(batch_table, "READABLE_VERSIONS", 0)
    table = make_count_table(spark, tmp_path)
    table.append("first", frame(spark, COUNT_SCHEMA, [(1, 1), (2, 5)]))
    with stop_before_publishing("/ledger/0000000002"):
        table.append("second", frame(spark, COUNT_SCHEMA, [(1, 2)]))
    partitions_before_restart = set(tmp_path.glob("data/*/part=*"))

    restarted = make_count_table(spark, tmp_path)
    assert collect_sorted_tuples(restarted.read()) == [(1, 3), (2, 5)]
    restarted.append("second", frame(spark, COUNT_SCHEMA, [(1, 2)]))
    assert (
        collect_sorted_tuples(restarted.read()),
        len(restarted.read().inputFiles()),
    ) == ([(1, 3), (2, 5)], 2)
    assert partitions_before_restart <= set(tmp_path.glob("data/*/part=*"))


@pytest.mark.parametrize(
    "order", [[JANUARY, FEBRUARY, JANUARY], [FEBRUARY, JANUARY + FEBRUARY]]
)
def test_trip_store_keeps_latest_version(spark, tmp_path, order):
    for rows in order:
        TripStore(spark, str(tmp_path)).apply(make_trip_batch(spark, rows))
    current = collect_sorted_tuples(
        TripStore(spark, str(tmp_path)).current(), "trip_id", "lon", "versions"
    )
    assert current == [(1, -73.805, 2), (2, None, 2), (3, -73.97, 1), (4, -73.97, 1)]


def test_upsert_reads_only_affected_partitions(spark, tmp_path):
    store = TripStore(spark, str(tmp_path))
    trip_ids = [-(2**63), 1, 20_000, 40_000, 60_000, 2**63 - 1]
    store.apply(
        make_trip_batch(
            spark,
            [
                trip_row(trip_id, "2012-01-03 10:00:00", "2012-01-03 10:30")
                for trip_id in trip_ids
            ],
        )
    )
    store.apply(
        make_trip_batch(
            spark,
            [
                trip_row(trip_id, "2012-01-04 10:00:00", "2012-02-03 10:30")
                for trip_id in (1, 70_000)
            ],
        )
    )
    changes = store.last_changes()
    assert {path.split("/")[-2] for path in changes.inputFiles()} == {
        "part=0",
        "part=65536",
    }
    assert collect_sorted_tuples(changes, "sign") == [(-1,), (1,), (1,)]


@pytest.mark.parametrize("table", ["trips", "cube"])
def test_cube_applies_trip_corrections_after_crash(spark, tmp_path, table):
    CubeStore(spark, str(tmp_path)).apply(make_trip_batch(spark, JANUARY))
    with stop_before_publishing(f"/{table}/ledger"):
        CubeStore(spark, str(tmp_path)).apply(make_trip_batch(spark, FEBRUARY))
    store = CubeStore(spark, str(tmp_path))
    for rows in (JANUARY, FEBRUARY, FEBRUARY):
        store.apply(make_trip_batch(spark, rows))
    assert collect_sorted_tuples(store.table.read()) == [
        (-7397, 4075, date(2012, 1, 20), 1),
        (-7397, 4075, date(2012, 2, 3), 1),
        (-7381, 4065, date(2012, 1, 20), 1),
    ]


@pytest.mark.parametrize("refresh", [upsert_trip_store, incremental_cube_refresh])
def test_incremental_refresh_within_month_matches_full_refresh(
    spark, tmp_path, refresh
):
    appended, inserted = JANUARY[2:], JANUARY
    for run_index, rows in enumerate([JANUARY[2:3], appended, inserted]):
        data_dir = write_tables(tmp_path / f"data{run_index}", cab_trips=rows)
        assert collect_sorted_tuples(
            refresh(spark, data_dir, f"{tmp_path}/store")
        ) == collect_sorted_tuples(refresh(spark, data_dir))
    with pytest.raises(ValueError, match="lost 2 rows of 2012-01"):
        refresh(spark, f"{tmp_path}/data1", f"{tmp_path}/store")


def test_backfill_reprocesses_only_incomplete_months(spark, tmp_path):
    zones = list(enumerate(["-74,40.7,-73.9,40.8", "-73.9,40.6,-73.8,40.7"]))
    data_dir = write_tables(
        tmp_path / "data", cab_trips=JANUARY + FEBRUARY, zones=zones
    )
    output_dir = tmp_path / "months"
    with stop_before_publishing("2012-02/_SUCCESS"):
        backfill_monthly_hot_zones(spark, data_dir, str(output_dir))
    (january_report,) = output_dir.glob("pickup_month=2012-01/*.csv")
    (output_dir / "pickup_month=2012-02/part-left-over.csv").write_text("half a li")

    for _ in range(2):
        assert collect_sorted_tuples(
            backfill_monthly_hot_zones(spark, data_dir, str(output_dir))
        ) == [
            ("2012-01", "-73.9,40.6,-73.8,40.7", 1),
            ("2012-01", "-74,40.7,-73.9,40.8", 4),
            ("2012-02", "-74,40.7,-73.9,40.8", 1),
        ]
    assert (
        january_report.read_text()
        == '"-73.9,40.6,-73.8,40.7",1\n"-74,40.7,-73.9,40.8",4\n'
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized = workspace.materialize(spark.range(3))
    assert all(
        workspace.get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized.inputFiles()
    )
    assert collect_sorted_tuples(materialized) == [(0,), (1,), (2,)]


def test_scratch_scope_deletes_only_its_own_folders(spark, tmp_path):
    existing_path = workspace.create_scratch_folder(spark, "earlier")
    with workspace.scratch_scope():
        scoped_path = workspace.create_scratch_folder(spark, "inside")
        result = workspace.save_table(
            workspace.materialize(spark.range(3)), f"{tmp_path}/result"
        )
    assert (
        Folder(spark, existing_path).exists()
        and not Folder(spark, scoped_path).exists()
    )
    assert result.count() == 3


def test_retained_result_outlives_scope_until_released(spark):
    with workspace.scratch_scope() as retain:
        retained = retain(workspace.materialize(spark.range(3)))
    folder = Folder(spark, retained.inputFiles()[0].rpartition("/")[0])
    assert retained.count() == 3
    workspace.release(retained)
    assert not folder.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
