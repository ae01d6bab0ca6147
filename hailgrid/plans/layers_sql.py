"""DuckDB SQL reference queries for ``hailgrid.plans.layers``."""

from hailgrid.sources.tables_sql import (
    EXPORT_CTE,
    POINTS_CTE,
    TRIPS_CTE,
    easting,
    northing,
    position,
    shapes,
)

PROJECT_PICKUP_POINTS = f"""
    SELECT *, {easting("lon::DOUBLE")} AS x_m, {northing("lat::DOUBLE")} AS y_m
    FROM (SELECT point_id, try_cast(trim(lon) AS DECIMAL(24, 14)) AS lon, try_cast(trim(lat) AS DECIMAL(24, 14)) AS lat
          FROM pickup_points p WHERE {position("p.lon", "p.lat")} IS NOT NULL)"""

PROJECT_FOOTPRINTS = f"""
    WITH {shapes("footprints")}
    SELECT id AS footprint_id, piece_no::INT AS piece_no, ring_no::INT AS ring_no, vertex_no::INT AS vertex_no,
           x AS x_m, y AS y_m
    FROM vertices"""

GEOMETRY_CENTROIDS = f"""
    WITH {shapes("footprints")} SELECT id AS footprint_id, basis, lon, lat FROM layer LEFT JOIN centres USING (id)"""


def _orientation_sql(edge: str, other_edge: str, endpoint: int) -> str:
    """Build SQL for the orientation (-1, 0 or 1) of an endpoint of ``other_edge`` relative to ``edge``."""
    return (
        f"sign(({edge}.lon1 - {edge}.lon0) * ({other_edge}.lat{endpoint} - {edge}.lat0)"
        f" - ({edge}.lat1 - {edge}.lat0) * ({other_edge}.lon{endpoint} - {edge}.lon0))"
    )


_ENDPOINT_ON_EDGE = " OR ".join(
    f"({_orientation_sql(edge, other_edge, endpoint)} = 0"
    f" AND ({other_edge}.lon{endpoint} - {edge}.lon0) * ({other_edge}.lon{endpoint} - {edge}.lon1) <= 0"
    f" AND ({other_edge}.lat{endpoint} - {edge}.lat0) * ({other_edge}.lat{endpoint} - {edge}.lat1) <= 0)"
    for edge, other_edge in ("ab", "ba")
    for endpoint in (0, 1)
)

VALIDATE_GEOMETRIES = f"""
    WITH {shapes("footprints")},
    sides AS (
        SELECT *, row_number() OVER (ring ORDER BY vertex_no) AS i, count(*) OVER ring AS n
        FROM edges WHERE geom_type = 'polygon' AND (lon0 != lon1 OR lat0 != lat1)
        WINDOW ring AS (PARTITION BY id, piece_no, ring_no)),
    compared AS (
        SELECT id, piece_no, ring_no, bool_or({_orientation_sql("a", "b", 0)} != 0) AS bent,
               bool_or(b.i - a.i BETWEEN 2 AND a.n - 2 AND ({_ENDPOINT_ON_EDGE}
                   OR ({_orientation_sql("a", "b", 0)} * {_orientation_sql("a", "b", 1)} < 0
                       AND {_orientation_sql("b", "a", 0)} * {_orientation_sql("b", "a", 1)} < 0)
               )) AS crossed
        FROM sides a JOIN sides b USING (id, piece_no, ring_no) GROUP BY ALL),
    findings AS (
        FROM defects
        UNION ALL SELECT id, 6, 'flat_ring' FROM all_rings LEFT JOIN compared USING (id, piece_no, ring_no)
                  WHERE geom_type = 'polygon' AND bent IS NOT TRUE
        UNION ALL SELECT id, 7, 'self_crossing' FROM compared WHERE crossed
        UNION ALL SELECT id, 8, 'ok' FROM layer)
    SELECT id AS footprint_id, min_by(status, precedence) AS status FROM findings GROUP BY id"""


def _layer_extent_sql(table: str, ctes: str, source: str, count_expr: str) -> str:
    return f"""(
        WITH {ctes}, projected AS (SELECT *, {easting("lon")} AS e, {northing("lat")} AS n FROM {source})
        SELECT '{table}' AS layer, (SELECT count(*) FROM {table}) AS total_rows, count({count_expr}) AS features,
               list_transform([min(e), min(n), max(e), max(n)], lambda b: if(abs(b) <= 1e-6, 0, b)) AS bounds
        FROM projected)"""


LAYER_EXTENTS = f"""
    SELECT * EXCLUDE (bounds), bounds[1] AS xmin, bounds[2] AS ymin, bounds[3] AS xmax, bounds[4] AS ymax,
           xmax - xmin AS width_m, ymax - ymin AS height_m, width_m * height_m AS area_m2
    FROM ({_layer_extent_sql("cab_trips", TRIPS_CTE, "located", "*")}
          UNION ALL {_layer_extent_sql("trip_export", EXPORT_CTE, "exported", "*")}
          UNION ALL {_layer_extent_sql("pickup_points", POINTS_CTE, "points", "*")}
          UNION ALL {_layer_extent_sql("landmarks", shapes("landmarks"), "vertices", "DISTINCT id")}
          UNION ALL {_layer_extent_sql("footprints", shapes("footprints"), "vertices", "DISTINCT id")})"""
