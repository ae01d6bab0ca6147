"""Demand surge and burst detection over the on-time pickups in a ``trip_stream``."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, hour, lag, pmod, struct

from hailgrid import city
from hailgrid.functions import clock
from hailgrid.functions.earth import to_web_mercator
from hailgrid.operators.distance import join_within_distance
from hailgrid.operators.grid import Grid, points_on_grid
from hailgrid.sources.batch_table import BatchTable, sum_combiner
from hailgrid.streaming.job import PickupJob
from hailgrid.workspace import materialize

_HOURS_PER_WEEK = 7 * 24


def _hour_number(timestamp_col: str = "hour_start") -> Column:
    return clock.hours_since(timestamp_col, date.min)


class DemandSurges(PickupJob):
    """Emit an alert when a location's hourly pickup count far exceeds its baseline from the previous week.

    A surge needs at least ``min_pickups`` pickups and more than half the total for the same hour over the previous
    seven days. Each hour is evaluated once the feed is ``slack_hours`` past that hour's lateness cutoff, so alerts
    are written once and never updated. ``close`` evaluates the remaining hours when the feed has ended.

    Pickups that arrive after their hour was finalized are counted in the ``late`` table. They still contribute to
    the ``week_before`` baseline of later hours.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Grid = city.LOCATIONS,
        min_pickups: int = 3,
        slack_hours: int = 1,
    ):
        super().__init__(spark, folder)
        self.locations = locations
        self.least_pickups = min_pickups
        self.slack_hours = slack_hours
        schema = "x int, y int, hour_start timestamp_ntz, pickups bigint"
        week = floor(_hour_number() / _HOURS_PER_WEEK)
        self.counts = BatchTable(
            spark, f"{folder}/counts", schema, week, sum_combiner("pickups")
        )
        self.late = BatchTable(
            spark, f"{folder}/late", schema, week, sum_combiner("pickups")
        )
        self.alerts = BatchTable(
            spark, f"{folder}/alerts", f"{schema}, week_before bigint"
        )

    def count(self, batch_id: str, pickups: DataFrame) -> None:
        if batch_id in self.alerts.batches():
            return
        hourly_counts = materialize(
            points_on_grid(pickups.filter("on_time"), self.locations)
            .groupBy("x", "y", clock.hour_start("pickup_ts").alias("hour_start"))
            .agg(
                expr("count(*) AS pickups"),
                F.max(_hour_number("received_at")).alias("arrival"),
            )
        )
        min_pickup_hour, max_arrival_hour = hourly_counts.agg(
            F.min(_hour_number()), F.max("arrival")
        ).first()
        if min_pickup_hour is None:
            return
        if min_pickup_hour < self._first_open_hour():
            self.late.append(
                batch_id,
                hourly_counts.filter(_hour_number() < self._first_open_hour()).drop(
                    "arrival"
                ),
            )
        self.counts.append(
            batch_id,
            hourly_counts.drop("arrival"),
            {"newest": max(max_arrival_hour, self.counts.notes().get("newest", 0))},
        )
        self._assess(
            batch_id, max_arrival_hour - city.LATE_AFTER_HOURS - self.slack_hours
        )

    def close(self) -> DataFrame:
        end_hour = self.counts.notes().get("newest", -1) + 1
        self._assess(f"close-{end_hour}", end_hour)
        return self.result()

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _first_open_hour(self) -> int:
        return self.alerts.notes().get("first_open_hour", 0)

    def _assess(self, batch_id: str, end_hour: int) -> None:
        """Write alerts for the open hours before ``end_hour`` and finalize those hours in the same commit."""
        start_hour = self._first_open_hour()
        if end_hour <= start_hour:
            return
        first_week = start_hour // _HOURS_PER_WEEK - 1
        last_week = end_hour // _HOURS_PER_WEEK
        week_partitions = [
            week
            for week in self.counts.partitions()
            if first_week <= int(week) <= last_week
        ]
        same_hour_window = Window.partitionBy("x", "y", hour("hour_start")).orderBy(
            _hour_number()
        )
        surges = (
            self.counts.read(week_partitions)
            .filter(pmod(_hour_number() - start_hour, 24) < end_hour - start_hour)
            .withColumn(
                "week_before",
                F.sum("pickups").over(
                    same_hour_window.rangeBetween(-_HOURS_PER_WEEK, -1)
                ),
            )
            .fillna(0, ["week_before"])
            .filter(_hour_number().between(start_hour, end_hour - 1))
            .filter(f"pickups >= {self.least_pickups} AND 2 * pickups > week_before")
        )
        self.alerts.append(batch_id, surges, {"first_open_hour": end_hour})


class LandmarkBursts(PickupJob):
    """Sessionize the pickups near each landmark to detect bursts, such as a crowd leaving a venue.

    A gap longer than ``gap_seconds`` starts a new session. Pickups in one time bucket of that length always share a
    session, so only each bucket's first pickup, last pickup and count are stored. Buckets are merged into sessions on
    read, so a row can connect two sessions no matter how late it arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        centres: DataFrame,
        radius: float = 150.0,
        gap_seconds: int = 900,
    ):
        super().__init__(spark, folder)
        self.centres = centres.select("landmark_id", "cx", "cy")
        self.radius = radius
        self.gap_seconds = gap_seconds
        schema = "landmark_id bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, pickups bigint"
        week = clock.week_start("first_pickup")
        time_bucket = floor(clock.epoch_seconds("first_pickup") / gap_seconds)
        combiner = partial(_merge_sessions, together=struct(week, time_bucket))
        self.slots = BatchTable(spark, f"{folder}/slots", schema, week, combiner)

    def count(self, batch_id: str, pickups: DataFrame) -> None:
        projected_pickups = (
            pickups.filter("on_time")
            .withColumns(to_web_mercator())
            .select("pickup_ts", "x", "y")
        )
        nearby_pickups = join_within_distance(
            projected_pickups, self.centres, self.radius
        ).selectExpr(
            "landmark_id",
            "pickup_ts AS first_pickup",
            "pickup_ts AS last_pickup",
            "1L AS pickups",
        )
        self.slots.append(batch_id, nearby_pickups)

    def result(self) -> DataFrame:
        """Return all sessions with at least two pickups, including those still open."""
        landmark_window = Window.partitionBy("landmark_id").orderBy("first_pickup")
        session_cutoff = lag(
            expr(f"last_pickup + INTERVAL {self.gap_seconds} SECONDS")
        ).over(landmark_window)
        buckets = self.slots.read().withColumn(
            "breaks", col("first_pickup") > session_cutoff
        )
        return _merge_sessions(
            buckets, count_if("breaks").over(landmark_window)
        ).filter("pickups >= 2")


def _merge_sessions(runs: DataFrame, together: Column) -> DataFrame:
    """Merge partial sessions that share a landmark and the grouping key ``together``."""
    agg_exprs = [
        "min(first_pickup) AS first_pickup",
        "max(last_pickup) AS last_pickup",
        "sum(pickups) AS pickups",
    ]
    return (
        runs.withColumn("run", together)
        .groupBy("landmark_id", "run")
        .agg(*map(expr, agg_exprs))
        .drop("run")
    )
