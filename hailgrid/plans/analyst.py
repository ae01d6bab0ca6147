"""Spark SQL analyses over named tables, using the registered functions as an analyst would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailgrid import city
from hailgrid.functions.sql import register_functions
from hailgrid.functions.statistics import SIGNIFICANT_SCORE
from hailgrid.operators.grid import Grid
from hailgrid.sources import tables
from hailgrid.workspace import materialize

_DESCRIBE_TRIPS = """
    WITH parsed AS (
        SELECT trip_id, received_at, strip_parens(pickup_point) AS bare_point,
               parse_point(pickup_point) AS point, parse_timestamp(pickup_time) AS pickup_ts
        FROM {trips}),
    placed AS (SELECT *, cell_index(point.x) AS x, cell_index(point.y) AS y, dayofmonth(pickup_ts) AS z FROM parsed)
    SELECT trip_id, received_at, bare_point, point.x AS lon, point.y AS lat, x, y, z,
           dayofyear(pickup_ts) AS year_day,
           between_corners(parse_corner(:box, 1), parse_corner(:box, 2), point) AS in_box,
           cells_adjacent(x, y, z, :x, :y, :z) AS near_cell
    FROM placed"""

# Grid bounds are applied to the materialized counts, because filtering here would re-parse every point.
_COUNT_CELLS = """
    WITH parsed AS (SELECT parse_point(pickup_point) AS point, cell_z(pickup_time) AS z FROM {trips}),
    placed AS (SELECT cell_index(point.x) AS x, cell_index(point.y) AS y, z FROM parsed)
    SELECT x, y, z, count(*) AS pickups FROM placed GROUP BY x, y, z"""

# Returns one row per location that has a hot cell, with its hot days encoded as a bitmask.
_FIND_HOT_CELLS = """
    WITH on_grid AS (
        SELECT * FROM {counts} WHERE x BETWEEN :west AND :east AND y BETWEEN :south AND :north AND z IS NOT NULL),
    moments AS (
        SELECT sum(pickups) / :cells AS mean,
               sqrt(greatest(sum(pow(pickups, 2)) / :cells - pow(sum(pickups) / :cells, 2), 0)) AS sd
        FROM on_grid),
    blocks AS (
        SELECT x + dx AS x, y + dy AS y, z + dz AS z, sum(pickups) AS neighbor_sum
        FROM on_grid
        LATERAL VIEW explode(array(-1, 0, 1)) AS dx
        LATERAL VIEW explode(array(-1, 0, 1)) AS dy
        LATERAL VIEW explode(array(-1, 0, 1)) AS dz
        GROUP BY 1, 2, 3
        HAVING any(dx = 0 AND dy = 0 AND dz = 0)),
    described AS (SELECT *, (SELECT (mean, sd) FROM moments) AS grid FROM blocks),
    scored AS (SELECT x, y, z, gi_star(neighbor_sum, grid.mean, grid.sd, :cells, 27) AS score FROM described)
    SELECT x, y, make_point(cell_centre(x), cell_centre(y)) AS centre,
           bit_or(shiftleft(1L, z)) AS hot_days, max(score) AS best_score
    FROM scored WHERE score >= :threshold
    GROUP BY x, y"""

# Equi-join each zone to the locations it covers on cell index to avoid a cross join.
_HOT_CELLS_PER_ZONE = """
    WITH corners AS (
        SELECT rectangle, parse_corner(rectangle, 1) AS a, parse_corner(rectangle, 2) AS b
        FROM (SELECT DISTINCT rectangle FROM {zones})),
    spans AS (
        SELECT *, least(greatest(cell_index(a.x), :west), :east) AS x1,
                  least(greatest(cell_index(b.x), :west), :east) AS x2,
                  least(greatest(cell_index(a.y), :south), :north) AS y1,
                  least(greatest(cell_index(b.y), :south), :north) AS y2
        FROM corners),
    under AS (
        SELECT rectangle, a, b, x, y FROM spans
        LATERAL VIEW explode(sequence(x1, x2)) AS x
        LATERAL VIEW explode(sequence(y1, y2)) AS y)
    SELECT rectangle, sum(bit_count(hot_days)) AS hot_cells, bit_count(bit_or(hot_days)) AS hot_days,
           max(best_score) AS best_score
    FROM under JOIN {hot_locations} USING (x, y)
    WHERE between_corners(a, b, centre)
    GROUP BY rectangle"""

# Pre-aggregate identical strings so that a repeated point (e.g. a cab stand) or rectangle is parsed and joined once.
_POSITIONS = """
    SELECT parse_point(pickup_point) AS point, z, pickups
    FROM (SELECT pickup_point, z, count(*) AS pickups
          FROM (SELECT pickup_point, cell_z(pickup_time) AS z FROM {trips}) GROUP BY ALL)"""

# Joins each distinct rectangle in `zones` to the `positions` it contains. Points only probe index levels in use.
_ZONE_CONTAINMENT_CTES = """
    corners AS (
        SELECT *, parse_corner(rectangle, 1) AS a, parse_corner(rectangle, 2) AS b
        FROM (SELECT rectangle, count(*) AS listings FROM {zones} GROUP BY rectangle)),
    covers AS (SELECT *, rect_level(a, b) AS level, rect_buckets(a, b) AS buckets FROM corners),
    visits AS (SELECT *, point_buckets(point) AS buckets FROM positions),
    held AS (
        SELECT *
        FROM (SELECT * EXCEPT (buckets), explode(buckets) AS bucket FROM covers)
        JOIN (SELECT * EXCEPT (buckets), explode(buckets) AS bucket FROM visits) USING (bucket)
        WHERE bit_get((SELECT bit_or(shiftleft(1, level)) FROM covers), bucket.level) = 1
          AND between_corners(a, b, point))"""

_ZONE_COUNTS = f"""
    WITH positions AS (TABLE {{positions}}), {_ZONE_CONTAINMENT_CTES}
    SELECT rectangle, sum(listings * pickups) AS count FROM held GROUP BY rectangle"""

_DEMAND_SHARES = f"""
    WITH positions AS (
        SELECT * FROM (SELECT *, cell_index(point.x) AS x, cell_index(point.y) AS y FROM {{positions}})
        WHERE x BETWEEN :west AND :east AND y BETWEEN :south AND :north AND z IS NOT NULL),
    {_ZONE_CONTAINMENT_CTES},
    cube AS (SELECT x, y, z, sum(pickups) AS pickups FROM positions GROUP BY ALL),
    blocks AS (
        SELECT x, y, z, sum(nearby) AS neighbor_sum
        FROM cube JOIN (SELECT pickups AS nearby, inline(block) FROM (SELECT *, cell_block(x, y, z) AS block FROM cube))
        USING (x, y, z)
        GROUP BY ALL)
    SELECT curb_id, x, y, z, pickups, neighbor_sum, pickups / neighbor_sum AS demand_share
    FROM (SELECT rectangle, x, y, z, sum(pickups) AS pickups FROM held GROUP BY ALL)
    JOIN blocks USING (x, y, z)
    JOIN {{zones}} USING (rectangle)"""


def describe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip row with its position, cell, day and whether it is in or near the central district."""
    register_functions(spark, city.LOCATIONS.step)
    parameters = {"box": city.CENTRAL_RECTANGLE} | dict(zip("xyz", city.CENTRAL_CELL))
    return spark.sql(
        _DESCRIBE_TRIPS, parameters, trips=tables.load(spark, data_dir, "cab_trips")
    )


def hot_cells_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct days and maximum score of the significant space-time cells centred in each zone."""
    grid = city.MONTH_GRID
    register_functions(spark, grid.step)
    bounds = _get_grid_bounds(grid)
    counts = materialize(
        spark.sql(_COUNT_CELLS, trips=tables.load(spark, data_dir, "cab_trips"))
    )
    significance_params = {"cells": grid.cells, "threshold": SIGNIFICANT_SCORE}
    hot_locations = materialize(
        spark.sql(_FIND_HOT_CELLS, bounds | significance_params, counts=counts)
    )
    zones = tables.load(spark, data_dir, "zones")
    return spark.sql(
        _HOT_CELLS_PER_ZONE, bounds, zones=zones, hot_locations=hot_locations
    )


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone using a point-in-rectangle join written in SQL."""
    return spark.sql(
        _ZONE_COUNTS,
        positions=_materialize_positions(spark, data_dir),
        zones=tables.load(spark, data_dir, "zones"),
    )


def curb_demand_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups per curb zone and space-time cell, and their share of the cell's neighbourhood total."""
    positions = _materialize_positions(spark, data_dir)
    zones = tables.load(spark, data_dir, "curb_zones")
    return spark.sql(
        _DEMAND_SHARES,
        _get_grid_bounds(city.MONTH_GRID),
        positions=positions,
        zones=zones,
    )


def _materialize_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the parsed positions so that downstream filters do not re-parse the point strings."""
    register_functions(spark, city.MONTH_GRID.step)
    return materialize(
        spark.sql(_POSITIONS, trips=tables.load(spark, data_dir, "cab_trips"))
    )


def _get_grid_bounds(grid: Grid) -> dict[str, int]:
    return {
        "west": grid.x.first,
        "east": grid.x.last,
        "south": grid.y.first,
        "north": grid.y.last,
    }
