"""DuckDB SQL equivalents of the queries in ``hailgrid.plans.incremental``, computed as a full refresh."""

from hailgrid.sources.tables_sql import IN_BOX, ON_GRID, TRIPS_CTE, boxes, number

UPSERT_TRIP_STORE = f"""
    WITH {TRIPS_CTE}
    SELECT trip_id, received_at, pickup_ts, lon, lat, {number("fare")} AS fare, versions
    FROM latest JOIN (SELECT trip_id, count(DISTINCT received_at)::INT AS versions FROM cab_trips GROUP BY ALL)
    USING (trip_id)"""

INCREMENTAL_CUBE_REFRESH = f"""
    WITH {TRIPS_CTE}
    SELECT x, y, pickup_ts::DATE AS pickup_date, count(*) AS pickups
    FROM latest WHERE pickup_ts IS NOT NULL AND {ON_GRID} GROUP BY ALL"""

BACKFILL_MONTHLY_HOT_ZONES = f"""
    WITH {TRIPS_CTE}, {boxes("zones")}
    SELECT strftime(pickup_ts, '%Y-%m') AS pickup_month, rectangle, count(*) AS pickups
    FROM timed JOIN boxes ON {IN_BOX} GROUP BY ALL"""
