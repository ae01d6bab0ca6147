"""DuckDB SQL equivalents of the queries in ``hailgrid.plans.ingest``."""

from hailgrid.sources.tables_sql import (
    LOCATION,
    ON_GRID,
    TRIP_LINES_CTE,
    TRIPS_CTE,
    position,
)

INGEST_TRIP_FILES = f"""
    WITH {TRIP_LINES_CTE}
    SELECT line_id, file_name, status, if(status = 'ok', pickup_ts, NULL) AS pickup_ts,
           if(status = 'ok', lon, NULL) AS lon, if(status = 'ok', lat, NULL) AS lat
    FROM (SELECT *, CASE WHEN len(fields) < 6 THEN 'short_line' WHEN pickup_ts IS NULL THEN 'bad_time'
                         WHEN lon IS NULL THEN 'bad_point' ELSE 'ok' END AS status FROM parsed_lines)"""

TRIP_QUALITY_PROFILE = f"""
    WITH {TRIPS_CTE}
    SELECT coalesce(nullif(upper(trim(vendor, ' ')), ''), 'UNKNOWN') AS vendor_code, received_at::DATE AS arrival_date,
           count(*) AS total_rows, count(*) - count(DISTINCT (trip_id, received_at)) AS repeats,
           count(*) FILTER (received_at > first_received) AS corrections,
           count(*) - count(lon) AS bad_points, count(*) - count(pickup_ts) AS bad_times,
           count(*) FILTER (lon = 0 AND lat = 0) AS zero_points, count(*) FILTER (NOT ({ON_GRID})) AS off_grid,
           count(*) FILTER (epoch_us(received_at) - epoch_us(pickup_ts) > 3 * 3600e6) AS late_rows
    FROM (SELECT *, {LOCATION}, min(received_at) OVER (PARTITION BY trip_id) AS first_received FROM trips)
    GROUP BY ALL"""

LOAD_ZONE_CATALOG = f"""
    WITH texts AS (
        SELECT zone_file, min(zone_id) AS first_line, rectangle, count(*) AS listings, string_split(rectangle, ',') AS f
        FROM (SELECT 'zones' AS zone_file, * FROM zones UNION ALL SELECT 'curb_zones', * FROM curb_zones)
        GROUP BY zone_file, rectangle),
    corners AS (SELECT * EXCLUDE (f), {position("f[1]", "f[2]")} AS a, {position("f[3]", "f[4]")} AS b FROM texts)
    SELECT * EXCLUDE (a, b),
           CASE WHEN a.lon = b.lon OR a.lat = b.lat THEN 'no_area' WHEN a.lon > b.lon OR a.lat > b.lat THEN 'swapped'
                ELSE 'ok' END AS status,
           least(a.lon, b.lon) AS xmin, least(a.lat, b.lat) AS ymin,
           greatest(a.lon, b.lon) AS xmax, greatest(a.lat, b.lat) AS ymax
    FROM corners WHERE a IS NOT NULL AND b IS NOT NULL
    UNION ALL BY NAME SELECT * EXCLUDE (a, b), 'unreadable' AS status FROM corners WHERE a IS NULL OR b IS NULL"""
