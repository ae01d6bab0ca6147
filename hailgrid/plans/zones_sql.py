"""DuckDB SQL equivalents of ``hailgrid.plans.zones``."""

from hailgrid.sources.tables_sql import IN_BOX, TRIPS_CTE, boxes, point

_DISTRICT_ZONE_CTES = f"{TRIPS_CTE}, {boxes('zones')}"
_CURB_ZONE_CTES = f"{TRIPS_CTE}, {boxes('curb_zones')}"
_BOXES_INTERSECT = (
    "a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax"
)

TAG_TRIPS_WITH_ZONES = f"""
    WITH {_DISTRICT_ZONE_CTES}
    SELECT trip_id, received_at, translate(pickup_point, '()', '') AS bare_point, zone_id, rectangle
    FROM trips LEFT JOIN boxes ON {IN_BOX}"""

ZONE_DENSITY_RANKING = f"""
    WITH {_DISTRICT_ZONE_CTES},
    merged AS (SELECT min(zone_id) AS zone_id, count(*) AS listings, xmin, ymin, xmax, ymax FROM boxes GROUP BY ALL),
    counted AS (
        SELECT zone_id, listings, count(trip_id) AS pickups,
               6378.137e0 ** 2 * radians(xmax - xmin) * (sin(radians(ymax)) - sin(radians(ymin))) AS area_km2
        FROM merged LEFT JOIN latest ON {IN_BOX} GROUP BY ALL)
    SELECT *, pickups / nullif(area_km2, 0) AS density,
           row_number() OVER (ORDER BY density DESC NULLS LAST, zone_id)::INT AS place
    FROM counted"""

HOT_CURB_ZONES = f"""
    WITH {_CURB_ZONE_CTES}
    SELECT rectangle, count(DISTINCT zone_id) AS listings, count(*) AS pickups
    FROM boxes JOIN located ON {IN_BOX} GROUP BY rectangle"""

ZONE_WEEKLY_PROFILE = f"""
    WITH {_DISTRICT_ZONE_CTES}
    SELECT *, pickups / sum(pickups) OVER (PARTITION BY rectangle) AS zone_share,
           row_number() OVER (PARTITION BY rectangle ORDER BY pickups DESC, week_day, day_hour) = 1 AS is_peak
    FROM (SELECT rectangle, isodow(pickup_ts)::INT AS week_day, hour(pickup_ts)::INT AS day_hour, count(*) AS pickups
          FROM (SELECT DISTINCT * EXCLUDE (zone_id) FROM boxes) JOIN timed ON {IN_BOX} GROUP BY ALL)"""

ZONE_TO_ZONE_FLOWS = f"""
    WITH {_DISTRICT_ZONE_CTES},
    dropoffs AS (SELECT trip_id, unnest({point("dropoff_point")}) FROM latest),
    origins AS (SELECT trip_id, min(zone_id) AS from_zone FROM latest JOIN boxes ON {IN_BOX} GROUP BY ALL),
    destinations AS (SELECT trip_id, min(zone_id) AS to_zone FROM dropoffs JOIN boxes ON {IN_BOX} GROUP BY ALL)
    SELECT from_zone, to_zone, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY from_zone) AS origin_share
    FROM origins JOIN destinations USING (trip_id) GROUP BY from_zone, to_zone"""

ZONE_OVERLAPS = f"""
    WITH {_CURB_ZONE_CTES},
    texts AS (SELECT * FROM boxes QUALIFY zone_id = min(zone_id) OVER (PARTITION BY rectangle)),
    shared AS (
        SELECT a.zone_id AS first_id, b.zone_id AS second_id, greatest(a.xmin, b.xmin) AS xmin,
               greatest(a.ymin, b.ymin) AS ymin, least(a.xmax, b.xmax) AS xmax, least(a.ymax, b.ymax) AS ymax
        FROM texts a JOIN texts b ON a.zone_id < b.zone_id AND {_BOXES_INTERSECT})
    SELECT shared.*, count(trip_id) AS shared_pickups FROM shared LEFT JOIN located ON {IN_BOX} GROUP BY ALL"""

MERGE_OVERLAPPING_ZONES = f"""
    WITH RECURSIVE {_CURB_ZONE_CTES},
    texts AS (SELECT min(zone_id) AS zone_id, count(*) AS lines, * EXCLUDE (zone_id) FROM boxes GROUP BY ALL),
    links AS (SELECT a.zone_id AS near, b.zone_id AS far FROM texts a JOIN texts b ON {_BOXES_INTERSECT}),
    reached(zone_id, other) AS (
        SELECT zone_id, zone_id FROM texts
        UNION SELECT far, other FROM reached JOIN links ON near = zone_id WHERE other < far),
    members AS (FROM texts JOIN (SELECT zone_id, min(other) AS group_id FROM reached GROUP BY ALL) USING (zone_id)),
    held AS (
        SELECT group_id, count(DISTINCT row_no) AS rows_held
        FROM members JOIN (SELECT row_number() OVER () AS row_no, lon, lat FROM located) ON {IN_BOX} GROUP BY ALL)
    SELECT group_id, sum(lines)::BIGINT AS listings, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax,
           max(ymax) AS ymax, coalesce(max(rows_held), 0) AS pickups
    FROM members LEFT JOIN held USING (group_id) GROUP BY group_id"""

UNCOVERED_PICKUP_CELLS = f"""
    WITH {_DISTRICT_ZONE_CTES}
    SELECT x, y, count(*) FILTER (outside) AS uncovered, count(*) AS pickups
    FROM (SELECT x, y, NOT EXISTS (FROM boxes WHERE {IN_BOX}) AS outside FROM located)
    GROUP BY x, y HAVING uncovered > 0"""
