"""Streaming counts and rankings over a ``trip_stream``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from hailgrid import city
from hailgrid.functions import clock
from hailgrid.operators.boxes import BoxIndex
from hailgrid.operators.grid import DAY_OF_MONTH, Grid, points_on_grid
from hailgrid.operators.hotspots import hottest_cells
from hailgrid.operators.ranking import get_top_k_rows
from hailgrid.operators.zones import deduplicate_zones
from hailgrid.plans.incremental import CubeStore
from hailgrid.sources.batch_table import BatchTable, sum_combiner
from hailgrid.streaming.job import PickupJob, StreamJob
from hailgrid.workspace import materialize


class ZoneHourlyCounts(PickupJob):
    """Count pickups per zone and hour, tracking late arrivals in ``late_pickups`` instead of dropping them."""

    def __init__(self, spark: SparkSession, folder: str, zone_lines: DataFrame):
        super().__init__(spark, folder)
        self.zones = BoxIndex(
            materialize(deduplicate_zones(zone_lines).drop("listings"))
        )
        schema = "rectangle string, hour_start timestamp_ntz, pickups bigint, late_pickups bigint"
        week = clock.week_start("hour_start")
        combiner = sum_combiner("pickups", "late_pickups")
        self.counts = BatchTable(spark, f"{folder}/counts", schema, week, combiner)

    def count(self, batch_id: str, pickups: DataFrame) -> None:
        pickups_with_hour = pickups.select(
            "lon", "lat", "on_time", clock.hour_start("pickup_ts").alias("hour_start")
        )
        zone_pickups = self.zones.join(pickups_with_hour).selectExpr(
            "rectangle",
            "hour_start",
            "bigint(on_time) AS pickups",
            "bigint(NOT on_time) AS late_pickups",
        )
        self.counts.append(batch_id, zone_pickups)

    def result(self) -> DataFrame:
        return self.counts.read()


class LiveHotCells(StreamJob):
    """Recompute the top ``k`` hotspot cells by day of month after each batch.

    Corrections can move trips between cells. The stored cube is aggregated across months, so the cost of ranking it
    does not grow with the length of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Grid = city.LOCATIONS,
        k: int = 50,
    ):
        super().__init__(spark, folder)
        self.grid = locations.over(DAY_OF_MONTH)
        self.k = k
        self.cube = CubeStore(spark, folder, self.grid)
        schema = "place int, x int, y int, z int, pickups bigint, neighbor_sum bigint, score double"
        self.ranking = BatchTable(spark, f"{folder}/ranking", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "trip_id", "received_at", "pickup_time", "pickup_point", "fare"
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self.cube.apply(batch_df)
        self.ranking.replace(
            batch_id,
            hottest_cells(materialize(self.cube.table.read()), self.grid, self.k),
        )

    def result(self) -> DataFrame:
        return self.ranking.read()


class BusiestLocations(PickupJob):
    """Rank the top ``k`` locations by on-time pickups in one-hour windows that slide every 15 minutes.

    Counts are stored in 15-minute buckets, and each bucket contributes to four windows on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Grid = city.LOCATIONS,
        k: int = 3,
    ):
        super().__init__(spark, folder)
        self.locations, self.k = locations, k
        schema = "quarter timestamp_ntz, x int, y int, pickups bigint"
        self.counts = BatchTable(
            spark,
            f"{folder}/counts",
            schema,
            clock.week_start("quarter"),
            sum_combiner("pickups"),
        )

    def count(self, batch_id: str, pickups: DataFrame) -> None:
        bucket_start = clock.hour_start("pickup_ts") + expr(
            "INTERVAL 15 MINUTES * (minute(pickup_ts) div 15)"
        )
        grid_pickups = points_on_grid(pickups.filter("on_time"), self.locations)
        self.counts.append(
            batch_id,
            grid_pickups.select(
                bucket_start.alias("quarter"), "x", "y", lit(1).alias("pickups")
            ),
        )

    def result(self) -> DataFrame:
        window_counts = (
            self.counts.read()
            .selectExpr("*", "explode(sequence(0, 3)) AS age")
            .groupBy(
                expr("quarter - INTERVAL 15 MINUTES * age AS window_start"), "x", "y"
            )
            .agg(expr("sum(pickups) AS pickups"))
        )
        top_locations = get_top_k_rows(
            window_counts, [desc("pickups"), "x", "y"], self.k, by=["window_start"]
        )
        return top_locations.select("window_start", "place", "x", "y", "pickups")
