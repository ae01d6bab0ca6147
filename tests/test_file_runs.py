"""Tests for the file-based jobs and the CLI. Malformed input lines are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from hailgrid import cli
from hailgrid.plans import hot_spot_runs, ingest
from hailgrid.plans.study_runs import Study, run_colocation_study
from hailgrid.sources import delimited
from tests.support.awkward import ring
from tests.support.images import rows_to_pixels, read_png, read_svg
from tests.support.session import frame, collect_sorted_tuples, using_settings
from tests.support.shapefiles import make_shapefile_set

TRIP_LINES = [
    *["a;2012-01-04 12:30:00;b;c;d;(-73.985,40.755);cash;5"] * 2,
    '"a;2012-02-20 13:52:00;b;c;d;(-73.805,40.655)',
    "a;yesterday;b;c;d;(-73.985,40.755)",
    "a;2012-01-04 12:30:00;b;c;d;(oops)",
    "short;line",
    "",
]
ZONE_LINES = [
    "-74.0,40.7,-73.9,40.8",
    "-74.0,40.7,-73.9,40.8",
    " -73.80,40.60,-73.81,40.66",
    "1,1,2,2",
]


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_report_lines(folder: Path) -> list[str]:
    (part_file,) = folder.glob("*.csv")
    return part_file.read_text().splitlines()


@pytest.fixture
def trips(tmp_path):
    return write_lines(tmp_path / "trips.csv", TRIP_LINES)


@pytest.fixture
def zones(tmp_path):
    return write_lines(tmp_path / "zones.csv", ZONE_LINES)


@pytest.fixture
def landmarks(tmp_path):
    (tmp_path / "landmarks").mkdir()
    polygon_files = make_shapefile_set("areas", 5, [[ring(-74.0, 40.7, 0.1)], None])
    for name, data in polygon_files + make_shapefile_set(
        "spots", 1, [[[(-60.0, 30.0)]]]
    ):
        (tmp_path / "landmarks" / name).write_bytes(data)
    return str(tmp_path / "landmarks")


def test_rerun_preserves_zone_report_and_overwrites_cell_report(
    spark, tmp_path, trips, zones, capsys
):
    command = [
        "analyze",
        f"{tmp_path}/out",
        "HotZoneAnalysis",
        trips,
        zones,
        "HOTCELLANALYSIS",
        trips,
    ]
    zone_report = ['" -73.80,40.60,-73.81,40.66",1', '"-74.0,40.7,-73.9,40.8",6']
    cli.main(command)
    assert read_report_lines(tmp_path / "out0") == zone_report
    assert read_report_lines(tmp_path / "out1") == ["-7399,4075,4", "-7381,4065,20"]
    assert "out1: 2 lines" in capsys.readouterr().out

    write_lines(Path(trips), TRIP_LINES[2:3])
    cli.main(command)
    assert read_report_lines(tmp_path / "out0") == zone_report
    assert read_report_lines(tmp_path / "out1") == ["-7381,4065,20"]


@pytest.mark.parametrize(
    "words",
    [
        ["coldanalysis", "a"],
        ["hotzoneanalysis", "a"],
        ["hotcellanalysis", "a", "b"],
        ["hotcellanalysis", "a", "hotcellanalysis"],
    ],
)
def test_invalid_arguments_are_rejected_before_any_job_runs(spark, tmp_path, words):
    with pytest.raises(ValueError):
        hot_spot_runs.run_analyses(spark, f"{tmp_path}/out", words)
    with pytest.raises(SystemExit):
        cli.main(["analyze", f"{tmp_path}/out", *words])
    assert not list(tmp_path.iterdir())


def test_strict_mode_fails_without_leaving_partial_report(
    spark, tmp_path, trips, zones
):
    with pytest.raises(SparkRuntimeException, match="oops"):
        hot_spot_runs.run_hot_zones(
            spark, trips, zones, f"{tmp_path}/zones", on_invalid="error"
        )
    assert (
        hot_spot_runs.run_hot_zones(spark, trips, zones, f"{tmp_path}/zones").count()
        == 2
    )

    hot_spot_runs.run_hot_cells(spark, trips, f"{tmp_path}/cells")
    with pytest.raises(SparkRuntimeException, match="yesterday"):
        hot_spot_runs.run_hot_cells(
            spark, trips, f"{tmp_path}/cells", on_invalid="error"
        )
    assert len(read_report_lines(tmp_path / "cells")) == 2


def test_only_exact_matches_of_first_line_are_headers(spark, tmp_path):
    write_lines(tmp_path / "export/0 empty.csv", [])
    write_lines(
        tmp_path / "export/1 first.csv",
        ["h,h,h,h,h,X,Y", *["a,b,c,d,e, 1 ,2"] * 50, "a,b,c,d,e,,2"],
    )
    write_lines(
        tmp_path / "export/2.csv",
        ["h,h,h,h,h,x,y", *["a,b,c,d,e,3,4,more"] * 99, "other,,,,,X,Y"],
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        points, row_count, header_count = ingest.clean_export(
            spark, f"{tmp_path}/export"
        )
    assert collect_sorted_tuples(points.groupBy("x", "y").count()) == [
        (None, "2", 1),
        (" 1 ", "2", 50),
        ("3", "4", 99),
        ("x", "y", 1),
    ]
    assert (row_count, header_count) == (151, 2)
    assert (
        delimited.read_export_points(
            spark, f"{tmp_path}/export", header=("3", "4")
        ).count()
        == 54
    )


def test_ingest_routes_each_line_to_one_table_idempotently(spark, tmp_path):
    lines = frame(spark, "line_id long, raw_line string", enumerate(TRIP_LINES))
    for _ in range(2):
        statuses = collect_sorted_tuples(
            ingest.run_trip_ingest(lines, str(tmp_path)), "line_id", "status"
        )
        assert statuses == list(
            enumerate(
                ["ok", "ok", "ok", "bad_time", "bad_point", "short_line", "short_line"]
            )
        )
    partitions = sorted(path.name for path in tmp_path.glob("pickups/pickup_date=*"))
    assert partitions == ["pickup_date=2012-01-04", "pickup_date=2012-02-20"]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert (
        collect_sorted_tuples(quarantine, "line_id", "raw_line")
        == list(enumerate(TRIP_LINES))[3:]
    )


def test_study_writes_map_report_and_success_marker(spark, tmp_path, landmarks):
    points_path = write_lines(
        tmp_path / "points.csv",
        ["-73.95,40.75", " -73.95 ,40.75", "-74.2,40.6", "n/a,1"],
    )
    output_dir = tmp_path / "study"
    summary = run_colocation_study(spark, points_path, landmarks, str(output_dir))
    assert collect_sorted_tuples(summary.drop("xmin", "ymin", "xmax", "ymax")) == [
        ("map", 1, 2, None),
        ("report", 2, 3, 10),
    ]
    width, height, pixels = read_png((output_dir / "colocation_map.png").read_bytes())
    assert (width, height, len(pixels), pixels[0, 0]) == (
        1000,
        1000,
        4 * 999 + 9,
        (0, 255, 0, 255),
    )
    header, *lines = read_report_lines(output_dir / "colocation_report")
    assert header == "distance(meter),observedL,difference,coLocationStatus"
    radii = [float(line.split(",")[0]) for line in lines]
    assert radii == pytest.approx([step * radii[0] for step in range(1, 11)])
    assert (output_dir / "_SUCCESS").exists()
    with pytest.raises(FileExistsError):
        cli.main(["study", points_path, landmarks, str(output_dir)])
    with pytest.raises(SparkRuntimeException, match="n/a"):
        cli.main(["study", "--strict", points_path, landmarks, f"{tmp_path}/strict"])
    assert not (tmp_path / "strict").exists()


def test_corrupt_shapefile_raises_in_strict_mode_and_is_logged_otherwise(
    spark, tmp_path, landmarks, caplog
):
    points_path = write_lines(tmp_path / "points.csv", ["-73.95,40.75"])
    for name, data in make_shapefile_set("cut", 5, [[ring(0, 0, 1)]]):
        Path(landmarks, name).write_bytes(data[:-8])
    with pytest.raises(ValueError, match=r"cut \(bad_shp\)"):
        run_colocation_study(
            spark, points_path, landmarks, f"{tmp_path}/strict", on_invalid="error"
        )
    assert not (tmp_path / "strict").exists()
    assert Study.of_point_files(spark, points_path, landmarks).landmarks.count() == 2
    assert "cut (bad_shp)" in caplog.text


def test_cli_clean_and_export_study_commands(spark, tmp_path, landmarks, capsys):
    fields = ["X,Y", "-73.95,40.75", "X,Y", "-74.2,40.6", "n/a,1"]
    export_path = write_lines(
        tmp_path / "export.csv", [f"a,b,c,d,e,{pair}" for pair in fields]
    )
    cli.main(["clean", export_path, f"{tmp_path}/points"])
    assert "3 lines, without 2 header lines" in capsys.readouterr().out
    assert read_report_lines(tmp_path / "points") == [
        "-73.95,40.75",
        "-74.2,40.6",
        "n/a,1",
    ]

    cli.main(["export-study", export_path, landmarks, f"{tmp_path}/study"])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(
        row in stdout
        for row in (
            "|clean|3|2|NULL|NULL|NULL|",
            "|map|1|4|1|NULL|NULL|",
            "|report|2|3|2|1|",
        )
    )
    assert read_svg((tmp_path / "study/colocation_map.svg").read_text())[:2] == (
        1000,
        1000,
    )
    assert (
        len(read_report_lines(tmp_path / "study/colocation_report")) == 11
        and (tmp_path / "study/_SUCCESS").exists()
    )


def test_study_accepts_dataframe_input(spark, tmp_path, landmarks):
    study = Study(
        frame(spark, "X double, Y double", [(-73.95, 40.75), (-73.91, 40.71)]),
        landmarks,
    )
    pixels = study.write_map(str(tmp_path), "map.svg", size=50)
    assert read_svg((tmp_path / "map.svg").read_text()) == (
        50,
        50,
        rows_to_pixels(pixels.collect()),
    )
    with pytest.raises(ValueError, match="png"):
        study.write_map(str(tmp_path), "map.gif")
