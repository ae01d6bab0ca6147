"""Read shapefile folders into DataFrames.

The input is a DataFrame of files (``file_path, file_bytes``). Each file is validated and split into record blocks once,
by the task that reads it. Spark then aggregates the per-file results into a status for each shapefile set. Shape and
attribute blocks are joined on set path and block index before decoding, so no row holds two files and a large set
doesn't cause a straggler task. An invalid set gets an error status instead of failing the job.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from hailgrid.functions.shapes import PIECES_TYPE, is_valid_shape
from hailgrid.sources import file_trees
from hailgrid.sources.folders import Folder
from hailgrid.sources.records import OnInvalid
from hailgrid.sources.shapefile_format import (
    DEFAULT_CHARSET,
    Pieces,
    Unsound,
    resolve_charset,
    decode_shape,
    split_dbf,
    split_shp,
)
from hailgrid.workspace import materialize, create_small_df

logger = logging.getLogger(__name__)

COMPONENT_EXTENSIONS = ("shp", "shx", "dbf", "prj", "cst")

_RECORDS_PER_BLOCK = 512
_BLOCKS_PER_BATCH = 64
_MAX_REPORTED_SETS = 5
# Each file produces one row with a null `block` for its validation result, plus one row per block of records.
_PART_SCHEMA = pa.schema(
    {
        "set_path": pa.string(),
        "ending": pa.string(),
        "fault": pa.string(),
        "records": pa.int64(),
        "charset": pa.string(),
        "block": pa.int32(),
        "contents": pa.list_(pa.binary()),
        "fields": pa.list_(
            pa.struct({"name": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all shapefile component files in a folder as ``file_path, file_bytes``.

    A file is hidden, and has null ``file_bytes``, if its name or a subfolder in its path starts with ``_`` or a dot.
    The executors list and read the files, unless only Hadoop can access the file system.
    """
    folder = Folder(spark, path)
    if not file_trees.is_reachable(folder.arrow_uri):
        return _read_with_hadoop(spark, path)
    listing_df = file_trees.list_files(spark, folder.arrow_uri)
    listing_df = listing_df.where(
        expr("lower(substring_index(name, '.', -1))").isin(*COMPONENT_EXTENSIONS)
    )
    is_hidden = col("name").rlike("/[_.]")
    files_df = file_trees.read_files(listing_df.where(~is_hidden), folder.arrow_uri)
    files_df = files_df.unionByName(
        listing_df.where(is_hidden).select("name"), allowMissingColumns=True
    )
    file_path = concat(lit(folder.absolute_path.rstrip("/")), "name")
    return files_df.select(
        file_path.alias("file_path"), col("content").alias("file_bytes")
    )


def _read_with_hadoop(spark: SparkSession, path: str) -> DataFrame:
    """Read with Spark's ``binaryFile`` source. It skips empty and hidden files, so add those from a folder listing."""
    extension_globs = ",".join(
        "".join(f"[{char}{char.upper()}]" for char in ext)
        for ext in COMPONENT_EXTENSIONS
    )
    files_df = spark.read.load(
        path,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{{{extension_globs}}}",
    )
    files_df = files_df.where("length > 0").selectExpr(
        "path AS file_path", "content AS file_bytes"
    )
    folder, skipped_files = Folder(spark, path), []
    root = folder.absolute_path.rstrip("/")
    for file_path, size in folder.walk():
        is_hidden = any(
            prefix in file_path.removeprefix(root) for prefix in ("/_", "/.")
        )
        if (is_hidden or not size) and file_path.rpartition(".")[
            2
        ].lower() in COMPONENT_EXTENSIONS:
            skipped_files.append((file_path, None if is_hidden else b""))
    return (
        files_df.union(
            create_small_df(spark, skipped_files, "file_path string, file_bytes binary")
        )
        if skipped_files
        else files_df
    )


class Shapefiles:
    """Shapefile sets from a DataFrame of files, read and validated once and materialized for reuse."""

    def __init__(self, files_df: DataFrame):
        components_df = files_df.selectExpr(
            r"regexp_replace(file_path, r'\.[^.]*\z', '') AS set_path",
            r"lower(regexp_extract(file_path, r'\.([^.]*)\z')) AS ending",
            "file_bytes",
        ).where(col("ending").isin(*COMPONENT_EXTENSIONS))
        self._parts = materialize(
            components_df.mapInArrow(_split_files, from_arrow_schema(_PART_SCHEMA))
        )
        status_expr = """CASE
            WHEN count_if(fault = 'hidden') > 0 THEN 'hidden'
            WHEN count_if(ending = 'shp') = 0 THEN 'missing_shp'
            WHEN count_if(ending = 'dbf') = 0 THEN 'missing_dbf'
            WHEN count_if(ending IN ('shp', 'dbf')) > 2 THEN 'ambiguous'
            WHEN count(fault) > 0 THEN coalesce(max(fault) FILTER (WHERE ending = 'shp'), max(fault))
            WHEN min(records) < max(records) THEN 'count_mismatch'
            ELSE 'sound' END AS status"""
        agg_exprs = [
            "int(count(*)) AS files",
            status_expr,
            "max(records) AS records",
            "max(charset) AS charset",
        ]
        self._sets = (
            self._parts.where("block IS NULL")
            .groupBy("set_path")
            .agg(*map(expr, agg_exprs))
        )

    def audit(self) -> DataFrame:
        """Return one row per set: ``set_path``, the number of ``files``, ``status``, and ``records`` if it is valid.

        The statuses, in order of precedence, are hidden (see ``read_folder``), missing_shp, missing_dbf, ambiguous,
        bad_shp, unsupported_type, bad_dbf, count_mismatch and sound (valid).
        """
        return self._sets.selectExpr(
            "set_path",
            "files",
            "status",
            "if(status = 'sound', records, NULL) AS records",
        )

    def check(self, on_invalid: OnInvalid) -> None:
        """Report the first few invalid sets: raise if ``on_invalid`` is ``error``, otherwise log a warning."""
        invalid_sets = (
            self._sets.where("status != 'sound'")
            .orderBy("set_path")
            .take(_MAX_REPORTED_SETS + 1)
        )
        if invalid_sets:
            details = [
                f"{row.set_path} ({row.status})"
                for row in invalid_sets[:_MAX_REPORTED_SETS]
            ]
            message = f"Unsound shapefile sets: {', '.join(details)}{' and more' if invalid_sets[_MAX_REPORTED_SETS:] else ''}"
            if on_invalid == "error":
                raise ValueError(message)
            logger.warning("%s. They are left out.", message)

    def geometries(self) -> DataFrame:
        """Return each record of the valid sets as ``set_path, record_no``, its shape, and an ``attributes`` map."""
        shp_df = self._parts.where("ending = 'shp'").selectExpr(
            "set_path", "block", "contents AS shapes"
        )
        dbf_df = self._parts.where("ending = 'dbf'").selectExpr(
            "set_path", "block", "contents AS rows", "fields"
        )
        valid_sets_df = self._sets.where("status = 'sound'").select(
            "set_path", "charset"
        )
        blocks_df = shp_df.join(
            dbf_df.join(valid_sets_df, "set_path"), ["set_path", "block"]
        )
        shape_schema = (
            f"set_path string, record_no int, geom_type string, pieces {PIECES_TYPE}"
        )
        return blocks_df.mapInArrow(
            _decode_blocks, f"{shape_schema}, attributes map<string, string>"
        )

    def polygons(self) -> DataFrame:
        """Explode valid polygon records into one row per polygon, with ``polygon_no`` and ``rings``, exterior first."""
        valid_df = (
            self.geometries().where("geom_type = 'polygon'").where(is_valid_shape())
        )
        polygons_df = valid_df.selectExpr(
            "set_path",
            "record_no",
            "posexplode(pieces) AS (polygon_no, rings)",
            "attributes",
        )
        return polygons_df.withColumn("polygon_no", expr("polygon_no + 1"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Convert Arrow rows to dicts one at a time, since rows can be large."""
    return (
        row
        for batch in batches
        for index in range(len(batch))
        for row in batch.slice(index, 1).to_pylist()
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        {"set_path": file["set_path"], "ending": file["ending"], **part}
        for file in _iter_rows(batches)
        for part in _split_file(file["ending"], file["file_bytes"])
    )
    while batch_rows := list(islice(parts, _BLOCKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _PART_SCHEMA)


def _split_file(extension: str, data: bytes | None) -> Iterator[dict]:
    if data is None:
        yield {"fault": "hidden"}
    elif extension not in ("shp", "dbf"):
        yield {"charset": resolve_charset(data)} if extension == "cst" else {}
    else:
        try:
            fields, records = (
                split_dbf(data) if extension == "dbf" else (None, split_shp(data))
            )
        except Unsound as error:
            yield {"fault": str(error)}
            return
        yield {"records": len(records)}
        for block_index, start in enumerate(range(0, len(records), _RECORDS_PER_BLOCK)):
            yield {
                "block": block_index,
                "contents": records[start : start + _RECORDS_PER_BLOCK],
                "fields": fields,
            }


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        record for block in _iter_rows(batches) for record in _decode_records(block)
    )
    while batch_rows := list(islice(records, 4 * _RECORDS_PER_BLOCK)):
        set_paths, record_numbers, geom_types, shapes, attributes = zip(*batch_rows)
        yield pa.record_batch(
            {
                "set_path": pa.array(set_paths),
                "record_no": pa.array(record_numbers, pa.int32()),
                "geom_type": pa.array(geom_types, pa.string()),
                "pieces": _build_pieces_array(shapes),
                "attributes": pa.array(attributes, pa.map_(pa.string(), pa.string())),
            }
        )


def _decode_records(block: dict) -> Iterator[tuple]:
    charset = block["charset"] or DEFAULT_CHARSET
    fields = [field.values() for field in block["fields"]]
    for record_no, shape, row in zip(
        count(block["block"] * _RECORDS_PER_BLOCK + 1), block["shapes"], block["rows"]
    ):
        attributes = [
            (name, row[start:end].decode(charset, "replace").strip(" ") or None)
            for name, start, end in fields
        ]
        yield block["set_path"], record_no, *decode_shape(shape), attributes


def _build_pieces_array(shapes: Sequence[Pieces | None]) -> pa.Array:
    """Build a nested Arrow array from the shapes without iterating over individual vertices."""
    pieces = [piece for shape in shapes for piece in shape or []]
    rings = [ring for piece in pieces for ring in piece]
    lon, lat = np.concatenate([np.empty((0, 2)), *rings]).T

    def build_offsets(lists) -> pa.Array:
        return pa.array(
            np.cumsum([0, *(0 if items is None else len(items) for items in lists)]),
            pa.int32(),
        )

    nested = pa.StructArray.from_arrays([pa.array(lon), pa.array(lat)], ["lon", "lat"])
    nested = pa.ListArray.from_arrays(
        build_offsets(pieces), pa.ListArray.from_arrays(build_offsets(rings), nested)
    )
    return pa.ListArray.from_arrays(
        build_offsets(shapes),
        nested,
        mask=pa.array([shape is None for shape in shapes]),
    )
