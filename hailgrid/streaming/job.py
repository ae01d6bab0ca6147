"""The streaming trip source and base classes for exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from hailgrid import city
from hailgrid.sources import records, tables
from hailgrid.sources.batch_table import BatchTable
from hailgrid.workspace import materialize, scratch_scope


def trip_stream(
    spark: SparkSession, inbox: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream trips from the Parquet files in ``inbox``. Files may arrive out of order."""
    reader = spark.readStream.schema(tables.SCHEMAS["cab_trips"]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(inbox, recursiveFileLookup=True)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one shared ``folder``.

    Spark replays an interrupted batch on restart. The tables commit each batch ID only once, so a job restarted
    on the same folder neither loses nor double-counts rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        """Update the job's tables with one micro-batch of prepared rows. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def close(self) -> DataFrame:
        """Finalize any pending state once the feed has ended, and return the result."""
        return self.result()

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval``, it processes all available input and then stops."""
        writer = self.prepare(stream).writeStream.foreachBatch(self._apply_stored)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _apply_stored(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(str(batch_id), materialize(batch_df))


class PickupJob(StreamJob):
    """Base class for jobs that count each valid ``trip_stream`` row once, however late it or its duplicates arrive.

    A correction counts as a separate row. Rows received before their pickup time indicate clock skew and are dropped.

    A watermark would drop rows from files that arrive out of order. Instead, processed keys are stored, partitioned
    by arrival date, and each batch is deduplicated against the keys in its own ``received_at`` range.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        arrival_date = col("received_at").cast("date")
        self._seen = BatchTable(
            spark,
            f"{folder}/seen",
            "trip_id bigint, received_at timestamp_ntz",
            arrival_date,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed_trips = records.parse_trip_times_and_locations(
            stream.select("trip_id", "received_at", "pickup_time", "pickup_point")
        )
        return parsed_trips.filter("pickup_ts <= received_at").drop(
            "pickup_time", "pickup_point"
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        bound_exprs = (
            expr(f"string({agg_func}(received_at))") for agg_func in ("min", "max")
        )
        daily_ranges = (
            batch_df.groupBy(expr("string(date(received_at))"))
            .agg(*bound_exprs)
            .collect()
        )
        if not daily_ranges:
            return
        arrival_dates, min_times, max_times = zip(*daily_ranges)
        range_filter = f"received_at BETWEEN TIMESTAMP_NTZ '{min(min_times)}' AND TIMESTAMP_NTZ '{max(max_times)}'"
        seen_keys = self._seen.read(arrival_dates).filter(range_filter)
        new_pickups = materialize(
            batch_df.distinct().join(seen_keys, seen_keys.columns, "left_anti")
        )
        on_time = expr(
            f"received_at <= pickup_ts + INTERVAL {city.LATE_AFTER_HOURS} HOURS"
        )
        self.count(batch_id, new_pickups.withColumn("on_time", on_time))
        # Commit the keys last, so that if the job stops between writes, the replayed batch finds the same new rows.
        self._seen.append(batch_id, new_pickups.select(seen_keys.columns))

    @abstractmethod
    def count(self, batch_id: str, pickups: DataFrame) -> None:
        """Add new rows of ``received_at, pickup_ts, lon, lat, on_time`` to the job's tables. Must be idempotent."""
