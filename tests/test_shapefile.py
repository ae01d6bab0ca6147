"""Tests for the shapefile reader. Invalid files are corrupted on purpose, and all data is synthetic."""

from __future__ import annotations

import random
import struct

import pyarrow.parquet as pq
import pytest

from hailgrid.functions.earth import project_box
from hailgrid.functions.planar import Box
from hailgrid.plans import ingest
from hailgrid.sources.folders import Folder
from hailgrid.sources.shapefile import Shapefiles, read_folder
from tests.support.awkward import ring, write_tables
from tests.support.session import frame, collect_sorted_tuples
from tests.support.shapefiles import dbf, read_shp, make_shapefile_set, shp

FILE_SCHEMA = "file_path string, file_bytes binary"


def test_reads_shapefile_hand_encoded_from_spec(spark, tmp_path):
    shp_header = (
        "0000270a" + "00" * 20 + "00000040" + "e8030000" + "01000000" + "00" * 64
    )
    shp_record = (
        "00000001" + "0000000a" + "01000000" + "00000000008052c0" + "0000000000404440"
    )
    dbf_header = "03000000" + "01000000" + "4100" + "0600" + "00" * 20
    dbf_field = b"name".hex() + "00" * 7 + "43" + "00" * 4 + "05" + "00" * 15 + "0d"
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep/one.v2.SHP").write_bytes(bytes.fromhex(shp_header + shp_record))
    (tmp_path / "deep/one.v2.dbf").write_bytes(
        bytes.fromhex(dbf_header + dbf_field) + b" Caf\xe9 "
    )
    (tmp_path / "deep/notes.txt").write_text("not a member")
    (row,) = Shapefiles(read_folder(spark, str(tmp_path))).geometries().collect()
    assert row.set_path.endswith("deep/one.v2")
    assert row[1:] == (1, "point", [[[(-74.0, 40.5)]]], {"NAME": "Café"})


def test_audit_reports_status_for_each_error_type(spark):
    shp_bytes = shp(5, [[ring(0, 0, 1)], None])
    dbf_bytes = dbf([("a", "b")] * 2)

    def patch_bytes(data: bytes, offset: int, fmt: str, value: int) -> bytes:
        return (
            data[:offset]
            + struct.pack(fmt, value)
            + data[offset + struct.calcsize(fmt) :]
        )

    cases = [
        ("sound", {"SHP": shp_bytes, "Dbf": dbf_bytes, "shx": b"", "txt": b""}),
        ("missing_shp", {"prj": b""}),
        ("missing_dbf", {"shp": b"junk"}),
        ("ambiguous", {"shp": shp_bytes, "SHP": shp_bytes, "dbf": dbf_bytes}),
        ("bad_shp", {"shp": b"", "dbf": b""}),
        ("bad_shp", {"shp": shp_bytes[:-2], "dbf": dbf_bytes}),
        ("bad_shp", {"shp": patch_bytes(shp_bytes, 0, ">i", 1), "dbf": dbf_bytes}),
        ("bad_shp", {"shp": patch_bytes(shp_bytes, 104, ">i", -4), "dbf": dbf_bytes}),
        ("bad_shp", {"shp": patch_bytes(shp_bytes, 108, "<i", 3), "dbf": dbf_bytes}),
        (
            "bad_shp",
            {"shp": patch_bytes(shp_bytes, 148, "<i", 2**31 - 1), "dbf": dbf_bytes},
        ),
        ("bad_shp", {"shp": patch_bytes(shp_bytes, 152, "<i", 2), "dbf": dbf_bytes}),
        ("unsupported_type", {"shp": shp(15, [[ring(0, 0, 1)]]), "dbf": b""}),
        ("bad_dbf", {"shp": shp_bytes, "dbf": dbf_bytes[:-5]}),
        ("bad_dbf", {"shp": shp_bytes, "dbf": patch_bytes(dbf_bytes, 10, "<H", 7)}),
        ("count_mismatch", {"shp": shp_bytes, "dbf": dbf([])}),
    ]
    files = [
        (f"d.{i:02}/s.{ext}", data)
        for i, (_, members) in enumerate(cases)
        for ext, data in members.items()
    ]
    audit = collect_sorted_tuples(
        Shapefiles(
            frame(spark, FILE_SCHEMA, files + [("shp", b""), ("x.shp/readme", b"")])
        ).audit()
    )
    assert [row[2] for row in audit] == [status for status, _ in cases]
    assert audit[:2] == [("d.00/s", 3, "sound", 2), ("d.01/s", 1, "missing_shp", None)]


def test_audit_reports_hidden_and_empty_files(spark, tmp_path):
    folder = tmp_path / "_top"
    (folder / ".old").mkdir(parents=True)
    for stem in ("_parks", ".old/parks", "cut short", "sound"):
        for name, data in make_shapefile_set(stem, 5, [[ring(0, 0, 1)]]):
            (folder / name).write_bytes(b"" if name == "cut short.shp" else data)
    (folder / "sound.prj").touch()
    audit = collect_sorted_tuples(
        Shapefiles(read_folder(spark, str(folder))).audit(),
        "set_path",
        "files",
        "status",
    )
    assert [(path.partition("_top/")[2], *rest) for path, *rest in audit] == [
        (".old/parks", 2, "hidden"),
        ("_parks", 2, "hidden"),
        ("cut short", 2, "bad_shp"),
        ("sound", 3, "sound"),
    ]


def test_small_files_are_listed_in_bulk_and_read_in_few_partitions(
    spark, tmp_path, monkeypatch
):
    expected = [(f"file:{tmp_path}/{i:04}.prj", str(i).encode()) for i in range(1000)]
    for path, data in expected:
        (tmp_path / path.rpartition("/")[2]).write_bytes(data)
    monkeypatch.setattr(
        Folder, "walk", lambda self: pytest.fail("The files were listed one by one")
    )
    files_df = read_folder(spark, str(tmp_path))
    assert collect_sorted_tuples(files_df) == expected
    assert files_df.selectExpr("spark_partition_id()").distinct().count() <= 4


def test_read_folder_returns_same_files_with_hadoop_fallback(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "50% of a+b"
    (folder / "bare").mkdir(parents=True)
    for name in (
        "a.shp",
        "a.DBF",
        "shp",
        "a.txt",
        "b c/%20.shp",
        "b c/d.shp/e.cst",
        "b c/_f/g.shx",
        "b c/.h.prj",
    ):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(name)
    (folder / "empty.dbf").touch()
    files = collect_sorted_tuples(read_folder(spark, f"{folder}/"))
    assert (
        len(files) == 7
        and collect_sorted_tuples(read_folder(spark, f"{folder}/bare")) == []
    )
    monkeypatch.setattr(Folder, "uri", "unknown://store/shapefiles")
    assert collect_sorted_tuples(read_folder(spark, f"{folder}/")) == files


def test_geometries_and_attributes_stay_aligned_across_blocks(spark):
    files = make_shapefile_set("many", 8, [[[(i / 100, 1)]] for i in range(1300)])
    geometries_df = Shapefiles(frame(spark, FILE_SCHEMA, files)).geometries()
    actual = collect_sorted_tuples(
        geometries_df.selectExpr(
            "record_no", "pieces[0][0][0].lon", "attributes['NAME']"
        )
    )
    assert actual == [(i + 1, i / 100, f"Site {i}") for i in range(1300)]


def test_random_corruption_does_not_fail_job(spark):
    rng, files = random.Random(8), []
    for i in range(600):
        for path, data in make_shapefile_set(
            str(i), rng.choice([3, 5, 8]), [[ring(0, 0, 3), ring(1, 1, 1)]]
        ):
            corrupted = bytearray(data)
            corrupted[rng.randrange(len(data))] = rng.randrange(256)
            files.append((path, bytes(corrupted)))
        files.append(
            (
                f"{i}.cst",
                rng.choice(
                    [b"", b"\xff\x00", b"hex", b"idna", b"utf-16", b"UTF-8\r\n"]
                ),
            )
        )
    shapefiles = Shapefiles(frame(spark, FILE_SCHEMA, files))
    valid_df = shapefiles.audit().filter("status = 'sound'")
    assert 0 < valid_df.count() < 600
    assert collect_sorted_tuples(
        shapefiles.geometries(), "set_path"
    ) == collect_sorted_tuples(valid_df, "set_path")


def test_ingest_handles_all_geometry_types_charsets_and_holes(spark, tmp_path):
    two_polygons = [
        ring(0, 0, 4, clockwise=False),
        ring(1, 1, 1, clockwise=False),
        ring(5, 5, 1),
    ]
    files = [
        ("a.shp", shp(5, [None, two_polygons, [ring(0, 0, 1)[:-1]]])),
        (
            "a.dbf",
            dbf(
                [("", ""), ("Park", " Żabka "), ("", "open")], ("KIND", "NAME"), "utf-8"
            ),
        ),
        ("a.cst", b"UTF-8\n"),
        *make_shapefile_set("b", 3, [[[(0, 0), (1, 2)], [(3, 3), (4, 4)]]]),
        *make_shapefile_set("c", 8, [[[(1, 2), (3, 1)]]]),
        ("d.shp", shp(1, [])),
    ]
    data_dir = write_tables(tmp_path / "data", survey_files=files)
    assert collect_sorted_tuples(
        ingest.ingest_shapefile_geometries(spark, data_dir, f"{tmp_path}/out")
    ) == [
        ("a", 1, None, None, None, 0, None, None, None, None),
        ("a", 2, "polygon", "Żabka", "Park", 15, 0, 0, 6, 6),
        ("a", 3, "polygon", "open", None, 4, None, None, None, None),
        ("b", 1, "line", "Site 0", "park", 4, 0, 0, 4, 4),
        ("c", 1, "point", "Site 0", "park", 2, 1, 1, 3, 2),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/rejected_sets")
    ) == [("d", 1, "missing_dbf")]
    outer_area, hole_area, island_area = (
        project_box(Box(*box)).area
        for box in [(0, 0, 4, 4), (1, 1, 2, 2), (5, 5, 6, 6)]
    )
    assert collect_sorted_tuples(ingest.ingest_shapefile_polygons(spark, data_dir)) == [
        ("a", 2, 1, 1, 10, pytest.approx(outer_area - hole_area)),
        ("a", 2, 2, 0, 5, pytest.approx(island_area)),
    ]


def test_sample_geometries_match_reference_reader(spark, sample_dir):
    path = f"{sample_dir}/survey_files.parquet"
    shapefiles = Shapefiles(spark.read.parquet(path))
    contents = {
        name.lower(): data
        for name, data in zip(*pq.read_table(path).to_pydict().values())
    }
    expected = [
        (stem, record_no, *shape)
        for (stem,) in collect_sorted_tuples(
            shapefiles.audit().filter("status = 'sound'"), "set_path"
        )
        for record_no, shape in enumerate(
            read_shp(contents[f"{stem}.shp".lower()]), start=1
        )
    ]
    assert len(expected) > 100
    assert collect_sorted_tuples(shapefiles.geometries().drop("attributes")) == expected
