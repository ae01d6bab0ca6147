"""DuckDB SQL equivalents of the queries in ``hailgrid.plans.colocation``."""

from hailgrid.sources.tables_sql import (
    DISTANCE,
    EXPORT_CTE,
    IN_STUDY_AREA,
    POINTS_CTE,
    EARTH_RADIUS,
    TRIPS_CTE,
    easting,
    northing,
    shapes,
)

STATUS = "if(observed_l > distance_m, 'Co-located', 'Dispersed') AS status"
WITHIN_MAX_RADIUS = "gap <= (SELECT max(distance_m) FROM radii)"
_SITES = f"{shapes('landmarks')}, sites AS (FROM centres WHERE {IN_STUDY_AREA})"

COLOCATION_STUDY_AREA = f"""
    WITH {EXPORT_CTE}, {_SITES}, spots AS (FROM exported WHERE {IN_STUDY_AREA}),
    radii AS (SELECT distance_m::INT AS distance_m FROM range(100, 1001, 100) AS steps(distance_m)),
    gaps AS (
        SELECT 2 * {EARTH_RADIUS} * asin(sqrt(sin(radians(p.lat - s.lat) / 2) ** 2
               + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(p.lon - s.lon) / 2) ** 2)) AS gap
        FROM spots p, sites s WHERE {WITHIN_MAX_RADIUS}),
    sizes AS (SELECT (SELECT count(*) FROM spots) * (SELECT count(*) FROM sites) AS possible)
    SELECT distance_m, count(gap) AS pairs,
           pairs * {EARTH_RADIUS} ** 2 * radians(0.8) * (sin(radians(40.9)) - sin(radians(40.5))) / possible AS observed_k,
           sqrt(observed_k / pi()) AS observed_l, {STATUS}
    FROM radii LEFT JOIN gaps ON gap <= distance_m, sizes WHERE possible > 0 GROUP BY distance_m, possible"""

COLOCATION_EDGE_CORRECTED = f"""
    WITH {POINTS_CTE}, {_SITES}, spots AS (SELECT x, y FROM points WHERE {IN_STUDY_AREA}),
    border AS (
        SELECT {easting("-74.5e0")} AS west, {easting("-73.7e0")} AS east,
               {northing("40.5e0")} AS south, {northing("40.9e0")} AS north,
               (east - west) * (north - south) / (SELECT count(*) FROM spots) / (SELECT count(*) FROM sites) AS share),
    steps AS (
        SELECT step::INT AS step, step * (east - west) / 1000 AS distance_m, share FROM border, range(1, 11) s(step)),
    arcs AS (
        SELECT {DISTANCE} AS gap,
               [if(side < gap, acos(side / gap), 0)
                FOR side IN [cx - west, cy - south, east - cx, north - cy]] AS halves
        FROM spots, sites, border WHERE gap <= (east - west) / 99),
    weights AS (
        SELECT gap, 2 * pi() / (2 * pi() - 2 * list_sum(halves)
               + list_sum([greatest(halves[i] + halves[i % 4 + 1] - pi() / 2, 0) FOR i IN [1, 2, 3, 4]])) AS weight
        FROM arcs)
    SELECT step, distance_m, count(gap) AS pairs, coalesce(sum(weight), 0) AS weighted_pairs,
           sqrt(pairs * share / pi()) AS observed_l, sqrt(weighted_pairs * share / pi()) AS corrected_l,
           if(corrected_l > distance_m, 'Co-located', 'Dispersed') AS status
    FROM steps LEFT JOIN weights ON gap <= distance_m WHERE isfinite(share) GROUP BY step, distance_m, share"""

COLOCATION_BY_KIND = f"""
    WITH {POINTS_CTE}, {shapes("landmarks")},
    kinds AS (SELECT id, coalesce(nullif(lower(trim(kind, ' ')), ''), 'unknown') AS kind FROM usable),
    gaps AS (SELECT id, {DISTANCE} AS gap FROM points, centres WHERE {WITHIN_MAX_RADIUS})
    SELECT kind, step, count(DISTINCT id) AS landmarks, distance_m, count(*) FILTER (gap <= distance_m) AS pairs,
           sqrt(pairs * area / (landmarks * n) / pi()) AS observed_l, {STATUS}
    FROM kinds LEFT JOIN gaps USING (id), radii, envelope GROUP BY kind, step, distance_m, area, n"""

COLOCATION_BY_HOUR = f"""
    WITH {TRIPS_CTE}, {_SITES},
    spots AS (
        SELECT hour(pickup_ts)::INT AS day_hour, {easting("lon")} AS x, {northing("lat")} AS y
        FROM timed WHERE {IN_STUDY_AREA}),
    area AS (
        SELECT {easting("-73.7e0")} - {easting("-74.5e0")} AS width,
               {northing("40.9e0")} - {northing("40.5e0")} AS height, (SELECT count(*) FROM sites) AS m),
    radii AS (
        SELECT step::INT AS step, step * greatest(width, height) / 1000 AS distance_m
        FROM area, range(1, 11) AS s(step)),
    gaps AS (SELECT day_hour, {DISTANCE} AS gap FROM spots, sites WHERE {WITHIN_MAX_RADIUS})
    SELECT day_hour, step, pickups, distance_m, count(*) FILTER (gap <= distance_m) AS pairs,
           sqrt(pairs * width * height / (m * pickups) / pi()) AS observed_l, {STATUS}
    FROM (SELECT day_hour, count(*) AS pickups FROM spots GROUP BY ALL) LEFT JOIN gaps USING (day_hour), radii, area
    WHERE m > 0 GROUP BY day_hour, step, pickups, distance_m, width, height, m"""

COLOCATION_SHIFT_TEST = f"""
    WITH {POINTS_CTE}, {shapes("landmarks")},
    moved AS (
        SELECT j, cx + width * j / 20 AS east, cy + height * (7 * j % 20) / 20 AS north,
               if(j > 0 AND east >= xmax, east - width, east) AS cx,
               if(j > 0 AND north >= ymax, north - height, north) AS cy
        FROM centres c, envelope, range(20) AS copies(j)
        WHERE c.cx BETWEEN xmin AND xmax AND c.cy BETWEEN ymin AND ymax),
    gaps AS (SELECT j, {DISTANCE} AS gap FROM points, moved WHERE {WITHIN_MAX_RADIUS}),
    tallies AS (
        SELECT j, step, distance_m, count(*) FILTER (gap <= distance_m) AS pairs
        FROM range(20) AS copies(j) LEFT JOIN gaps USING (j), radii GROUP BY ALL)
    SELECT step, distance_m, real.pairs, min(copy.pairs) AS shifted_min, max(copy.pairs) AS shifted_max,
           (1 + count(*) FILTER (copy.pairs >= real.pairs)) / 20 AS p_value
    FROM tallies AS real JOIN tallies AS copy USING (step, distance_m), envelope
    WHERE real.j = 0 AND copy.j > 0 AND area > 0 GROUP BY step, distance_m, real.pairs"""
