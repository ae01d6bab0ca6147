"""Pickup hot spot statistics on space-time grids of the trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc,
    expr,
    floor,
    trunc,
    try_divide,
)

from hailgrid import city
from hailgrid.functions import clock
from hailgrid.functions.text import exact_decimal, parse_number
from hailgrid.operators import grid as grids
from hailgrid.operators import hotspots
from hailgrid.operators.ranking import get_top_k_rows, add_global_row_number
from hailgrid.operators.scan_statistic import find_top_scan_windows
from hailgrid.sources import records, tables
from hailgrid.workspace import materialize, resolve_output_path, save_table

# Fares at or above this value are treated as meter faults.
FARE_OUTLIER_THRESHOLD = 10_000


def pickup_cube(
    spark: SparkSession, data_dir: str, grid: grids.Grid = city.MONTH_GRID
) -> DataFrame:
    """Count trip rows per cell. The result is materialized so that reusing it does not rescan the trips."""
    return materialize(
        grids.count_by_cell(tables.load_timestamped_pickups(spark, data_dir), grid)
    )


def top_hot_cells(
    spark: SparkSession, data_dir: str, grid: grids.Grid = city.MONTH_GRID, k: int = 50
) -> DataFrame:
    """Return the top ``k`` cells by Gi*, with their scores. The time axis defaults to the day of the month."""
    return hotspots.hottest_cells(pickup_cube(spark, data_dir, grid), grid, k)


def hot_cells_by_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest cells using the day of the year as the time axis, so months are not combined."""
    return top_hot_cells(spark, data_dir, city.LOCATIONS.over(grids.DAY_OF_YEAR))


def hot_cells_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest cells by hour of the week. The time axis wraps around from Sunday to Monday."""
    return top_hot_cells(spark, data_dir, city.LOCATIONS.over(grids.HOUR_OF_WEEK))


def hot_cells_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest cells per calendar month, scored against that month's mean and standard deviation."""
    pickups = tables.load_timestamped_pickups(spark, data_dir).withColumn(
        "month", trunc("pickup_ts", "month")
    )
    cubes = materialize(grids.count_by_cell(pickups, city.MONTH_GRID, by=["month"]))
    top_cells = hotspots.hottest_cells(cubes, city.MONTH_GRID, by=["month"])
    return top_cells.select(clock.month_label("month").alias("pickup_month"), "*").drop(
        "month"
    )


def hot_cells_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 revenue hot spots by Gi* on the sum of valid fares, in integer ``cents``."""
    trips = tables.load(spark, data_dir, "cab_trips").select(
        "pickup_time", "pickup_point", "fare"
    )
    parsed_trips = records.parse_rows(
        records.parse_trip_times_and_locations(trips), {"amount": parse_number("fare")}
    )
    cents = (exact_decimal("fare", "decimal(12,2)") * 100).cast("long")
    cube = (
        grids.points_on_grid(
            parsed_trips.filter(f"amount > 0 AND amount < {FARE_OUTLIER_THRESHOLD}"),
            city.MONTH_GRID,
        )
        .groupBy("x", "y", "z")
        .agg(F.sum(cents).alias("cents"))
    )
    return hotspots.hottest_cells(materialize(cube), city.MONTH_GRID, value="cents")


def space_time_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save pickup counts per location and day of the month, with the grid's mean and standard deviation on each row."""
    cube = pickup_cube(spark, data_dir)
    cube_with_moments = grids.with_moments(
        cube, grids.grid_moments(cube, city.MONTH_GRID)
    )
    return save_table(cube_with_moments, resolve_output_path(spark, output, "cube"))


def cell_neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the space-time weights table, pairing each non-empty cell with its non-empty neighbours, sorted by day."""
    pairs = grids.neighbor_pairs(pickup_cube(spark, data_dir), city.MONTH_GRID)
    return pairs.orderBy("z", "x", "y")


def gi_star_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gi* score and ``place`` of every occupied cell."""
    scored = hotspots.gi_star(pickup_cube(spark, data_dir), city.MONTH_GRID).drop(
        "neighbors"
    )
    ranked = add_global_row_number(scored, hotspots.hotspot_sort_order(city.MONTH_GRID))
    return ranked.withColumn("place", expr("int(place)"))


def significant_hot_spots(
    spark: SparkSession, data_dir: str, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Classify every cell as hot, cold or neither by edge-corrected Gi*, with a multiple testing correction."""
    grid = city.MONTH_GRID
    scored = hotspots.gi_star(
        pickup_cube(spark, data_dir), grid, include_empty=True, edge_correction=True
    )
    scored = materialize(
        scored.select("x", "y", "z", "neighbors", "neighbor_sum", "score")
    )
    return hotspots.classify_hotspots(scored, grid.cells, false_discovery_rate)


def fine_grid_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street block's peak hour. Of the grid's 700 million cells, only non-empty ones produce rows."""
    grid = city.STREET_BLOCKS.over(city.HOUR_OF_PERIOD)
    scored = hotspots.gi_star(pickup_cube(spark, data_dir, grid), grid)
    return get_top_k_rows(scored, [desc("neighbor_sum"), "z"], 1, by=["x", "y"]).drop(
        "neighbors", "place"
    )


def cell_demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Kendall trend test on each location's daily pickups over the study period."""
    grid = city.LOCATIONS.over(city.DAY_OF_PERIOD)
    return hotspots.mann_kendall(
        grids.count_by_cell(tables.load_timestamped_pickups(spark, data_dir), grid),
        grid,
    )


def emerging_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Gi* on each week of the study period and classify the ``pattern`` of every location that is ever hot.

    The patterns are former (not hot in the last week), persistent (hot in all weeks but at most one), new (hot only
    in the last week), consecutive (hot in every week since its first) and sporadic.
    """
    num_weeks = city.PERIOD_DAYS // 7
    week = (floor(clock.days_since("pickup_ts", city.PERIOD_START) / 7) + 1).cast("int")
    pickups = (
        tables.load_timestamped_pickups(spark, data_dir)
        .withColumn("week", week)
        .filter(f"week BETWEEN 1 AND {num_weeks}")
    )
    cubes = materialize(grids.count_by_cell(pickups, city.LOCATIONS, by=["week"]))
    pattern = f"""CASE
        WHEN last_week < {num_weeks} THEN 'former'
        WHEN hot_weeks >= {num_weeks - 1} THEN 'persistent'
        WHEN hot_weeks = 1 THEN 'new'
        WHEN hot_weeks = last_week - first_week + 1 THEN 'consecutive'
        ELSE 'sporadic' END"""
    return (
        hotspots.gi_star(cubes, city.LOCATIONS, by=["week"], include_empty=True)
        .filter(hotspots.is_hot())
        .groupBy("x", "y")
        .agg(
            expr("int(count(*)) AS hot_weeks"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
        )
        .selectExpr("x", "y", "hot_weeks", "first_week", f"{pattern} AS pattern")
    )


def local_moran_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local Moran's I on all pickups. Unlike Gi*, it distinguishes clusters from spatial outliers."""
    cube = materialize(
        grids.count_by_cell(
            tables.load_pickup_locations(spark, data_dir), city.LOCATIONS
        )
    )
    return hotspots.local_moran(cube, city.LOCATIONS)


def compare_trip_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count both fleets' pickups per location. ``export_quotient`` exceeds 1 where the second is overrepresented."""
    feed = tables.load_pickup_locations(spark, data_dir).selectExpr(
        "lon", "lat", "false AS exported"
    )
    export = tables.export_pickups(spark, data_dir).selectExpr(
        "lon", "lat", "true AS exported"
    )
    counts = materialize(
        grids.points_on_grid(feed.unionByName(export), city.LOCATIONS)
        .groupBy("x", "y")
        .agg(
            expr("count_if(NOT exported) AS feed_pickups"),
            expr("count_if(exported) AS export_pickups"),
        )
    )
    overall_share = counts.selectExpr(
        "sum(export_pickups) / sum(feed_pickups + export_pickups)"
    ).scalar()
    local_share = expr("export_pickups / (feed_pickups + export_pickups)")
    return counts.withColumn("export_quotient", try_divide(local_share, overall_share))


def frequent_spots(spark: SparkSession, data_dir: str, one_in: int = 1000) -> DataFrame:
    """Return the street blocks with at least ``1 / one_in`` of all pickups, including those outside the city grid.

    Counts are exact. Partial aggregation shuffles one row per block per task, which costs no more than a
    frequent-items sketch and avoids merging all results in a single task.
    """
    pickups = grids.assign_cells(
        tables.load_pickup_locations(spark, data_dir), city.STREET_BLOCKS
    )
    counts = materialize(pickups.groupBy("x", "y").agg(expr("count(*) AS pickups")))
    return counts.filter(
        col("pickups") * one_in >= counts.selectExpr("sum(pickups)").scalar()
    )


def space_time_scan_clusters(
    spark: SparkSession, data_dir: str, k: int = 50
) -> DataFrame:
    """Return the top ``k`` clusters of excess pickups lasting up to a week, adjusted for location and date baselines."""
    pickups = tables.load_timestamped_pickups(spark, data_dir).withColumn(
        "day", expr("unix_date(date(pickup_ts))")
    )
    windows = find_top_scan_windows(
        materialize(grids.count_by_cell(pickups, city.LOCATIONS, by=["day"])),
        city.LOCATIONS,
        k,
    )
    dated_windows = windows.withColumn("first_day", date_from_unix_date("first_day"))
    return dated_windows.withColumnRenamed("first_day", "first_date")
