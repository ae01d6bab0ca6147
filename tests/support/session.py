"""Local SparkSession and DataFrame helpers for tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hailgrid.workspace import create_small_df


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local session in a DST time zone to expose unintended conversions of wall-clock timestamps."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session configs. They are unset on exit, so previous values are not restored."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a test DataFrame from tuples or the rows of an array."""
    return create_small_df(spark, rows, schema)


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = map(tuple, rows.select(*columns or "*").collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_concurrently(
    spark: SparkSession, jobs: Mapping[object, Callable[[], DataFrame]]
) -> dict[object, Future]:
    """Collect job results as Arrow tables in a thread pool, since a single small job leaves most cores idle."""

    def collect(job: Callable[[], DataFrame]) -> pa.Table:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return job().toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(collect, job) for name, job in jobs.items()}
