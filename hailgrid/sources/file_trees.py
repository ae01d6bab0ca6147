"""List and read directory trees with many small files on the executors, using PyArrow.

Spark's built-in file reader keeps every file status on the driver and launches a task for every few dozen files.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hailgrid.workspace import materialize, create_small_df

_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "is_folder": pa.bool_(), "size": pa.int64()}
)
_CONTENT_SCHEMA = pa.schema({"name": pa.string(), "content": pa.binary()})
_MIN_FILES_PER_TASK = 256
_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 8 << 20


def is_reachable(uri: str) -> bool:
    """Return whether ``uri`` is a folder that PyArrow can access."""
    try:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        return file_system.get_file_info(root).type == arrow_fs.FileType.Directory
    except (OSError, ValueError, NotImplementedError):
        return False


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively list the ``name`` and ``size`` of every file in a folder, including hidden files.

    Each name is a path relative to that folder, with a leading slash. Folders at the same depth are listed in parallel.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        for folder in (name for batch in batches for name in batch["name"].to_pylist()):
            entries = [
                {
                    "name": f"{folder}/{entry.base_name}",
                    "is_folder": not entry.is_file,
                    "size": entry.size,
                }
                for entry in file_system.get_file_info(
                    arrow_fs.FileSelector(root + folder)
                )
                if entry.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)

    listing_dfs = []
    folders_df = create_small_df(spark, [("",)], "name string")
    num_folders = 1
    while num_folders:
        num_partitions = min(num_folders, spark.sparkContext.defaultParallelism)
        listing_dfs.append(
            materialize(
                folders_df.repartition(num_partitions).mapInArrow(
                    list_folders, from_arrow_schema(_LISTING_SCHEMA)
                )
            )
        )
        folders_df = listing_dfs[-1].where("is_folder").select("name")
        num_folders = folders_df.count()
    return (
        reduce(DataFrame.union, listing_dfs)
        .where("NOT is_folder")
        .select("name", "size")
    )


def read_files(listing_df: DataFrame, uri: str) -> DataFrame:
    """Return the ``name`` and ``content`` of each file in a subset of the ``list_files`` output for ``uri``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            files, buffered_bytes = [], 0
            for row_number, name in enumerate(batch["name"].to_pylist(), start=1):
                with file_system.open_input_file(root + name) as stream:
                    files.append({"name": name, "content": stream.read()})
                buffered_bytes += len(files[-1]["content"])
                if buffered_bytes >= _BYTES_PER_BATCH or row_number == len(batch):
                    yield pa.RecordBatch.from_pylist(files, _CONTENT_SCHEMA)
                    files, buffered_bytes = [], 0

    num_files, total_bytes = listing_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    num_cores = listing_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_files // _MIN_FILES_PER_TASK, num_cores),
        math.ceil(total_bytes / _BYTES_PER_TASK),
        1,
    )
    return (
        listing_df.select("name")
        .repartition(num_partitions)
        .mapInArrow(read_partition, from_arrow_schema(_CONTENT_SCHEMA))
    )
