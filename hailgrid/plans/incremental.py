"""Tables that are updated incrementally from batches of the trip feed and can resume after an interruption."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, to_date, trunc

from hailgrid import city
from hailgrid.functions import clock
from hailgrid.operators.boxes import BoxIndex
from hailgrid.operators.grid import Grid, points_on_grid
from hailgrid.operators.ranking import get_latest_versions
from hailgrid.operators.zones import deduplicate_zones
from hailgrid.sources import records, tables
from hailgrid.sources.batch_table import BatchTable, sum_combiner
from hailgrid.sources.delimited import CSV_DIALECT
from hailgrid.sources.folders import Folder
from hailgrid.workspace import resolve_output_path, create_small_df


class TripStore:
    """A typed merge-on-read table exposing the latest version of each trip and its number of ``versions``.

    Corrections are rare but can affect old trips, so rewriting the affected files would cost far more than writing
    the batch itself. A merge instead appends only new versions, and readers select the latest version of each trip.
    Merges are therefore idempotent, regardless of row order or batching.

    Trips are partitioned by ID range, and a merge reads only the affected partitions. A range spans 16,384 IDs, or
    for large IDs less than 1% of their value, so even sparse IDs produce only a few thousand partitions.
    """

    SCHEMA = (
        "trip_id bigint, received_at timestamp_ntz, pickup_ts timestamp_ntz, lon double, lat double, fare double, "
        "merge_no int"
    )

    def __init__(self, spark: SparkSession, path: str):
        shift_bits = "greatest(14, length(bin(if(trip_id < 0, ~trip_id, trip_id))) - 8)"
        self.table = BatchTable(
            spark,
            path,
            self.SCHEMA,
            expr(f"shiftleft(shiftright(trip_id, {shift_bits}), {shift_bits})"),
        )

    def current(self) -> DataFrame:
        """Return the latest version of each trip."""
        return get_latest_versions(
            self.table.read().drop("merge_no"), expr("int(count(*)) AS versions")
        )

    def merges(self) -> int:
        """Return the number of batches merged so far."""
        return self.notes().get("merges", 0)

    def notes(self) -> dict:
        """Return the metadata committed by previous merges."""
        return self.table.notes()

    def apply(self, batch_df: DataFrame, metadata: Mapping | None = None) -> None:
        """Merge a batch of feed rows and record ``metadata`` in the same commit."""
        merge_no = self.merges() + 1
        affected_partitions = self.table.partitions_of(batch_df)
        incoming = records.parse_trips(batch_df).distinct()
        new_versions = incoming.join(
            self.table.read(affected_partitions),
            ["trip_id", "received_at"],
            "left_anti",
        )
        metadata = {
            **(metadata or {}),
            "merges": merge_no,
            "touched": affected_partitions,
        }
        self.table.append(
            str(merge_no), new_versions.withColumn("merge_no", lit(merge_no)), metadata
        )

    def last_changes(self) -> DataFrame:
        """Return ``pickup_ts, lon, lat`` for the last merge's trips, after (``sign`` 1) and before (``sign`` -1) it."""
        merge_no = self.merges()
        versions = self.table.read(self.notes().get("touched", []))
        latest_expr = "max_by((pickup_ts, lon, lat), received_at)"
        return (
            versions.join(
                versions.filter(f"merge_no = {merge_no}").select("trip_id"),
                "trip_id",
                "left_semi",
            )
            .groupBy("trip_id")
            .agg(
                expr(f"{latest_expr} AS after"),
                expr(f"{latest_expr} FILTER (WHERE merge_no < {merge_no}) AS before"),
            )
            .selectExpr("stack(2, 1L, after, -1L, before) AS (sign, pickup)")
            .select("sign", "pickup.*")
            .dropna()
        )


class CubeStore:
    """Pickup counts per location and date, based on the latest version of each trip.

    If ``grid`` has a time axis, its index ``z`` replaces the date. Batches are merged into a ``TripStore`` alongside
    the cube. Its change records add new trips to the counts and retract corrected trips from their previous cells.
    """

    def __init__(self, spark: SparkSession, path: str, grid: Grid = city.LOCATIONS):
        self.grid = grid
        self.trips = TripStore(spark, f"{path}/trips")
        time_field, partition_expr = (
            ("z int", None)
            if grid.z
            else ("pickup_date date", clock.week_start("pickup_date"))
        )
        self.table = BatchTable(
            spark,
            f"{path}/cube",
            f"x int, y int, {time_field}, pickups bigint",
            partition_expr,
            sum_combiner("pickups"),
        )

    def apply(self, batch_df: DataFrame, metadata: Mapping | None = None) -> None:
        """Merge a batch of feed rows, passing ``metadata`` to the trip store. Already merged rows have no effect."""
        self.resume()
        self.trips.apply(batch_df, metadata)
        self.resume()

    def resume(self) -> None:
        """Apply the trip store's last merge to the cube if it is still pending, e.g. after an interrupted run."""
        merge_no = self.trips.merges()
        if merge_no and str(merge_no) not in self.table.batches():
            time_expr = "z" if self.grid.z else "date(pickup_ts) AS pickup_date"
            deltas = points_on_grid(self.trips.last_changes(), self.grid)
            self.table.append(
                str(merge_no), deltas.selectExpr("x", "y", time_expr, "sign AS pickups")
            )


def iter_pending_batches(
    trips: DataFrame, store: TripStore
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield potentially unmerged feed rows as one ``(batch, metadata)`` pair per arrival month, oldest first.

    The metadata checkpoints a month's row count and high-water mark (its latest ``received_at``). If a month has
    grown, its batch holds the rows after that mark, or all its rows if any were inserted at or before it. A month
    that has lost rows raises ``ValueError`` because the store is append-only; dropping an entire month is allowed.
    """
    checkpoints = store.notes()
    monthly_stats = trips.groupBy(clock.month_label("received_at")).agg(
        count("*"), expr("string(max(received_at))")
    )
    for month, row_count, max_received_at in sorted(monthly_stats.collect()):
        if checkpoints.get(month) == [row_count, max_received_at]:
            continue
        # A range predicate on the raw column can be pushed down, so the scan skips other months' files.
        month_start = f"TIMESTAMP_NTZ '{month}-01'"
        batch_df = trips.filter(
            f"received_at >= {month_start} AND received_at < {month_start} + INTERVAL 1 MONTH"
        )
        if month in checkpoints:
            checkpoint_count, high_water_mark = checkpoints[month]
            new_rows = batch_df.filter(
                f"received_at > TIMESTAMP_NTZ '{high_water_mark}'"
            )
            earlier_count = row_count - new_rows.count()
            if earlier_count < checkpoint_count:
                raise ValueError(
                    f"The feed has lost {checkpoint_count - earlier_count} rows of {month} that the store holds"
                )
            batch_df = new_rows if earlier_count == checkpoint_count else batch_df
        yield batch_df, {month: [row_count, max_received_at]}


def upsert_trip_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert pending feed rows into the trip store at ``output``, and return the latest version of each trip."""
    store = TripStore(spark, resolve_output_path(spark, output, "trips"))
    for batch_df, metadata in iter_pending_batches(
        tables.load(spark, data_dir, "cab_trips"), store
    ):
        store.apply(batch_df, metadata)
    return store.current()


def incremental_cube_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the daily cube at ``output`` with pending feed rows, and return the updated cube."""
    store = CubeStore(spark, resolve_output_path(spark, output, "cube"))
    store.resume()
    for batch_df, metadata in iter_pending_batches(
        tables.load(spark, data_dir, "cab_trips"), store.trips
    ):
        store.apply(batch_df, metadata)
    return store.table.read()


def backfill_monthly_hot_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each month's zone counts as sorted CSV to ``pickup_month=yyyy-MM`` under ``output``, and return them.

    A ``_SUCCESS`` file marks a partition as complete, and later runs skip it. All other months are counted
    in one pass over the trips, overwriting any partial output from an interrupted run.
    """
    output_dir = Folder(spark, resolve_output_path(spark, output, "months"))
    prefix = "pickup_month="

    def list_partitions() -> list[str]:
        return [name for name in output_dir.names() if name.startswith(prefix)]

    completed_partitions = [
        name for name in list_partitions() if output_dir.exists(f"{name}/_SUCCESS")
    ]
    pending_pickups = (
        tables.load_timestamped_pickups(spark, data_dir)
        .withColumn("month", trunc("pickup_ts", "month"))
        .filter(
            ~col("month").isin(
                [
                    to_date(lit(name.removeprefix(prefix)))
                    for name in completed_partitions
                ]
            )
        )
    )
    (
        BoxIndex(deduplicate_zones(tables.zone_lines(spark, data_dir)))
        .join(pending_pickups.drop("pickup_ts"))
        .groupBy("month", "rectangle")
        .agg(expr("sum(listings) AS pickups"))
        .select(
            clock.month_label("month").alias("pickup_month"), "rectangle", "pickups"
        )
        .orderBy("pickup_month", "rectangle")
        .write.partitionBy("pickup_month")
        .option("partitionOverwriteMode", "dynamic")
        .csv(output_dir.path, mode="overwrite", **CSV_DIALECT)
    )
    for name in sorted(set(list_partitions()) - set(completed_partitions)):
        output_dir.publish_text(f"{name}/_SUCCESS")

    schema = "pickup_month string, rectangle string, pickups bigint"
    if not list_partitions():
        return create_small_df(spark, [], schema)
    zone_counts = spark.read.csv(
        output_dir.path, schema=schema, multiLine=True, **CSV_DIALECT
    )
    return zone_counts.select("pickup_month", "rectangle", "pickups")
