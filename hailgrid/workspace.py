"""Storage for intermediate results in the cluster's shared folder, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, partial
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailgrid.sources.folders import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")
_materialized: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="hailgrid-")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in shared storage for the lifetime of the active ``scratch_scope``, or else the application."""
    return _create_temp_folder(spark, label, _current_scope.get(None)).path


def _create_temp_folder(
    spark: SparkSession, label: str, scope: ExitStack | None
) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_folder(spark), label)
    if scope:
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's intermediate results on exit. Recommended for long-lived sessions.

    DataFrames built in the block may depend on those results, so write or collect them before exiting.
    Alternatively, pass them to the yielded function, which materializes them outside this scope.
    """
    materialize_in_parent_scope = partial(
        _checkpoint_to_parquet, scope=_current_scope.get(None)
    )
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield materialize_in_parent_scope


def resolve_output_path(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if provided, otherwise an unused path in a scratch folder."""
    return output or f"{create_scratch_folder(spark, label)}/{label}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to Parquet and read it back. An already materialized DataFrame is returned unchanged.

    This truncates the lineage like ``checkpoint()``, but Parquet is compressed, supports column pruning,
    and gives the optimizer an actual size instead of an estimate that drifts with every join in a loop.
    """
    return (
        rows
        if rows in _materialized
        else _checkpoint_to_parquet(rows, _current_scope.get(None))
    )


def release(*dfs: DataFrame) -> None:
    """Delete checkpoints created by ``materialize``, such as a previous iteration's. They must no longer be in use."""
    for df in dfs:
        _materialized.pop(df).remove()


def _checkpoint_to_parquet(rows: DataFrame, scope: ExitStack | None) -> DataFrame:
    folder = _create_temp_folder(rows.sparkSession, "step", scope)
    with _eager_shuffle_cleanup(rows.sparkSession):
        materialized_df = save_table(rows, f"{folder.path}/step")
    _materialized[materialized_df] = folder
    return materialized_df


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    with ExitStack() as stack:
        if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(spark.conf.unset, SHUFFLE_CLEANUP_SETTING)
        yield


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "error"
) -> DataFrame:
    """Write ``rows`` as the Parquet table at ``path`` with the given save mode, and return the table.

    Partitioned tables are rebalanced first: each small partition becomes one file, and large ones are split
    across tasks.
    """
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    output_df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return table.select(*rows.columns) if partition_by else table


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as model parameters."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
