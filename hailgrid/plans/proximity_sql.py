"""DuckDB SQL reference queries for ``hailgrid.plans.proximity``."""

from hailgrid.sources.tables_sql import (
    DISTANCE,
    IN_STUDY_AREA,
    POINTS_CTE,
    TRIPS_CTE,
    easting,
    northing,
    point,
    shapes,
)

_LANDMARK_CTES = f"{POINTS_CTE}, {shapes('landmarks')}"

PICKUPS_NEAR_FOOTPRINTS = f"""
    WITH {POINTS_CTE}, {shapes("footprints")}
    SELECT id AS footprint_id, point_id, {DISTANCE} AS distance_m FROM points, centres WHERE distance_m <= 50"""

LANDMARK_CATCHMENTS = f"""
    WITH {_LANDMARK_CTES},
    gaps AS (SELECT id, {DISTANCE} AS gap FROM points, centres WHERE gap <= (SELECT max(distance_m) FROM radii))
    SELECT id AS landmark_id, step, distance_m, count(*) FILTER (gap <= distance_m) AS pickups,
           pickups * area / nullif(n * pi() * distance_m ** 2, 0) AS lift
    FROM centres LEFT JOIN gaps USING (id), radii, envelope GROUP BY id, step, distance_m, area, n"""

NEAREST_LANDMARK = f"""
    WITH {_LANDMARK_CTES},
    shortest AS (SELECT point_id, x, y, min({DISTANCE}) AS distance_m FROM points, centres GROUP BY ALL)
    SELECT point_id, min(id) AS landmark_id, distance_m
    FROM shortest, centres WHERE {DISTANCE} = distance_m GROUP BY ALL"""

NEAREST_PICKUPS_PER_LANDMARK = f"""
    WITH {_LANDMARK_CTES},
    reaches AS (SELECT id, cx, cy, list_max(min({DISTANCE}, 10)) AS reach FROM points, centres GROUP BY ALL)
    SELECT id AS landmark_id, row_number() OVER (PARTITION BY id ORDER BY {DISTANCE}, point_id)::INT AS place,
           point_id, {DISTANCE} AS distance_m
    FROM points, reaches WHERE distance_m <= reach QUALIFY place <= 10"""

# Point-in-polygon test and boundary distance per geometry part. Requires the ``spots`` and ``segments`` CTEs.
_PIECE_PREDICATE_CTES = """
    piece_tests AS (
        SELECT id, spot, piece_no,
               geom_type = 'polygon' AND (
                   count(*) FILTER ((y0 > y) != (y1 > y) AND x < x0 + (y - y0) / (y1 - y0) * (x1 - x0)) % 2 = 1
                   OR bool_or((x1 - x0) * (y - y0) = (y1 - y0) * (x - x0)
                              AND x BETWEEN least(x0, x1) AND greatest(x0, x1)
                              AND y BETWEEN least(y0, y1) AND greatest(y0, y1))) AS held,
               min(sqrt((x - x0 - t * (x1 - x0)) ** 2 + (y - y0 - t * (y1 - y0)) ** 2)) AS gap
        FROM (SELECT *, least(greatest(((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0))
                                       / nullif((x1 - x0) ** 2 + (y1 - y0) ** 2, 0), 0), 1) AS t
              FROM spots JOIN segments USING (id))
        GROUP BY id, spot, piece_no, geom_type),
    spot_tests AS (SELECT id, spot, bool_or(held) AS held, min(gap) AS gap FROM piece_tests GROUP BY ALL)"""

PICKUPS_IN_FOOTPRINTS = f"""
    WITH {TRIPS_CTE}, {shapes("footprints")},
    frames AS (
        SELECT id, min(lon) AS xmin, min(lat) AS ymin, max(lon) AS xmax, max(lat) AS ymax FROM vertices GROUP BY id),
    spots AS (
        SELECT id, spot, x, y FROM (SELECT row_number() OVER () AS spot, lon AS x, lat AS y FROM located)
        JOIN frames ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax),
    segments AS (SELECT id, geom_type, piece_no, lon0 AS x0, lat0 AS y0, lon1 AS x1, lat1 AS y1 FROM edges),
    {_PIECE_PREDICATE_CTES}
    SELECT id AS footprint_id, count(*) FILTER (held) AS pickups, count(spot) AS box_pickups
    FROM usable LEFT JOIN spot_tests USING (id) WHERE geom_type = 'polygon' GROUP BY id"""

PICKUPS_AROUND_LANDMARK_OUTLINES = f"""
    WITH {_LANDMARK_CTES},
    frames AS (SELECT id, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax FROM vertices GROUP BY id),
    spots AS (
        SELECT id, point_id AS spot, x, y
        FROM points JOIN frames ON x BETWEEN xmin - 101 AND xmax + 101 AND y BETWEEN ymin - 101 AND ymax + 101),
    segments AS (
        SELECT id, geom_type, piece_no, x0, y0, x1, y1 FROM edges WHERE geom_type != 'point'
        UNION ALL SELECT id, geom_type, piece_no, x, y, x, y FROM vertices WHERE geom_type != 'polygon'),
    {_PIECE_PREDICATE_CTES}
    SELECT id AS landmark_id, count(*) FILTER (held) AS inside, count(*) FILTER (NOT held AND gap <= 100) AS nearby
    FROM usable LEFT JOIN spot_tests USING (id) GROUP BY id"""

_GREEDY_SELECTION_CTES = ", ".join(
    f"""
    choice_{rank} AS MATERIALIZED (
        SELECT {rank} AS place, id, count(*) AS gain FROM open_{rank} GROUP BY id ORDER BY gain DESC, id LIMIT 1),
    open_{rank + 1} AS MATERIALIZED (
        FROM open_{rank} WHERE point_id NOT IN (SELECT point_id FROM open_{rank} JOIN choice_{rank} USING (id)))"""
    for rank in range(1, 11)
)

CHOOSE_STAND_SITES = f"""
    WITH {_LANDMARK_CTES}, open_1 AS MATERIALIZED (SELECT id, point_id FROM points, centres WHERE {DISTANCE} <= 300),
    {_GREEDY_SELECTION_CTES}
    SELECT place, id AS landmark_id, gain AS new_pickups, sum(gain) OVER (ORDER BY place) / n AS covered_share
    FROM ({" UNION ALL ".join(f"FROM choice_{rank}" for rank in range(1, 11))}), envelope"""

SHAREABLE_TRIPS = f"""
    WITH {TRIPS_CTE},
    starts AS (
        SELECT trip_id, epoch(pickup_ts)::BIGINT AS second, {easting("lon")} AS x, {northing("lat")} AS y,
               {point("dropoff_point")} AS goal
        FROM latest WHERE {IN_STUDY_AREA} AND pickup_ts IS NOT NULL),
    rides AS (
        SELECT *, {easting("lon")} AS to_x, {northing("lat")} AS to_y
        FROM (SELECT *, goal.* FROM starts) WHERE {IN_STUDY_AREA}),
    pairs AS (
        SELECT a.trip_id, b.trip_id AS partner, abs(a.second - b.second) AS gap
        FROM rides a JOIN rides b ON b.second BETWEEN a.second - 300 AND a.second + 300
        WHERE a.trip_id != b.trip_id AND sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 500
          AND sqrt((a.to_x - b.to_x) ** 2 + (a.to_y - b.to_y) ** 2) <= 500)
    SELECT trip_id, count(partner) AS partners, first(partner ORDER BY gap, partner) AS best_partner,
           min(gap)::INT AS gap_seconds
    FROM rides LEFT JOIN pairs USING (trip_id) GROUP BY trip_id"""
