"""Streaming ingestion of raw trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hailgrid.sources import records
from hailgrid.sources.batch_table import BatchTable
from hailgrid.streaming.job import StreamJob


def line_stream(
    spark: SparkSession, inbox: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the text files arriving in ``inbox`` as rows of ``file_name`` (the full path) and ``raw_line``."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        inbox, recursiveFileLookup=True
    )
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS raw_line")


class TripFileIngest(StreamJob):
    """Write each line of a ``line_stream`` exactly once, to the typed ``pickups`` table or to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        pickups_schema = (
            "file_name string, pickup_ts timestamp_ntz, lon double, lat double"
        )
        quarantine_schema = "file_name string, raw_line string, status string"
        self.pickups = BatchTable(spark, f"{folder}/pickups", pickups_schema)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", quarantine_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return records.classify_trip_lines(stream).withColumn(
            "raw_line", expr("if(status = 'ok', NULL, raw_line)")
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self.pickups.append(
            batch_id, batch_df.filter("status = 'ok'").drop("raw_line", "status")
        )
        self.quarantine.append(
            batch_id, batch_df.filter("status != 'ok'").drop("pickup_ts", "lon", "lat")
        )

    def result(self) -> DataFrame:
        """Return each file's ``accepted`` and ``rejected`` line counts and its first and last pickup times."""
        lines = self.pickups.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines.groupBy("file_name").agg(
            expr("count(pickup_ts) AS accepted"),
            expr("count(status) AS rejected"),
            expr("min(pickup_ts) AS first_pickup"),
            expr("max(pickup_ts) AS last_pickup"),
        )
