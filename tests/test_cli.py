"""Test the CLI commands for listing and running built-in analyses and streaming jobs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from hailgrid import cli
from tests.support.awkward import to_arrow_table, trip_row
from tests.support.session import collect_sorted_tuples


def test_list_prints_analysis_descriptions(capsys):
    cli.main(["list"])
    assert (
        "cells.gi_star_scores\n    The Gi* score and place of every occupied cell."
        in capsys.readouterr().out
    )


def test_run_writes_result_and_output_tables(spark, awkward_dir, tmp_path):
    result_path = f"{tmp_path}/result"
    output_path = f"{tmp_path}/catalog"
    cli.main(
        [
            "run",
            "ingest.load_zone_catalog",
            awkward_dir,
            "--result",
            result_path,
            "--output",
            output_path,
        ]
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(result_path))
        == collect_sorted_tuples(spark.read.parquet(output_path))
        != []
    )


def test_stream_processes_available_input_files(spark, awkward_dir, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    trips = to_arrow_table(
        "cab_trips", [trip_row(1, "2012-01-05 10:20:00", "2012-01-05 11:00")]
    )
    pq.write_table(trips, tmp_path / "inbox/trips.parquet")
    cli.main(
        [
            "stream",
            "zone-counts",
            f"{tmp_path}/inbox",
            f"{tmp_path}/job",
            "--data-dir",
            awkward_dir,
        ]
    )
    assert "2012-01-05 10:00:00" in capsys.readouterr().out


def test_close_flag_flushes_final_surge_windows(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    trips = to_arrow_table(
        "cab_trips",
        [
            trip_row(trip_id, "2012-01-05 10:20:00", "2012-01-05 11:00")
            for trip_id in range(3)
        ],
    )
    pq.write_table(trips, tmp_path / "inbox/trips.parquet")
    for close_args in ([], ["--close"]):
        cli.main(
            ["stream", "surges", f"{tmp_path}/inbox", f"{tmp_path}/job", *close_args]
        )
        assert ("2012-01-05 10:00:00" in capsys.readouterr().out) == bool(close_args)


@pytest.mark.parametrize(
    "command",
    [
        "",
        "run cells.missing data",
        "run cells.gi_star_scores data --output out",
        "stream bursts inbox job",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split())
