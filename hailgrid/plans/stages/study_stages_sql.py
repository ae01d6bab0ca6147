"""DuckDB SQL equivalents of ``hailgrid.plans.stages.study_stages``."""

from hailgrid.plans.colocation_sql import WITHIN_MAX_RADIUS, STATUS
from hailgrid.sources.tables_sql import DISTANCE, POINTS_CTE, shapes

_PAIR_DISTANCE_CTES = f"""{POINTS_CTE}, {shapes("landmarks")},
    gaps AS (SELECT id, point_id, {DISTANCE} AS gap FROM points, centres WHERE {WITHIN_MAX_RADIUS})"""

POLYGON_CENTRES = f"""
    WITH {shapes("footprints")}
    SELECT id AS footprint_id, lon AS centre_lon, lat AS centre_lat, cx, cy
    FROM centres JOIN usable USING (id) WHERE geom_type = 'polygon'"""

POINTS_IN_METRES = f"WITH {POINTS_CTE} SELECT point_id, x, y FROM points"

POINT_ENVELOPE = f"""
    SELECT count(*) AS points, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
    FROM ({POINTS_IN_METRES})"""

ENVELOPE_MEASURES = f"""
    SELECT xmax - xmin AS width_m, ymax - ymin AS height_m, width_m * height_m AS area_m2 FROM ({POINT_ENVELOPE})"""

STUDY_RADII = f"WITH {POINTS_CTE} SELECT * FROM radii"

SEARCH_CIRCLES = f"""
    WITH {_PAIR_DISTANCE_CTES}
    SELECT id AS landmark_id, cx, cy, radius_m,
           cx - radius_m AS xmin, cy - radius_m AS ymin, cx + radius_m AS xmax, cy + radius_m AS ymax
    FROM centres, (SELECT coalesce(max(distance_m), 0) AS radius_m FROM radii)"""

CLOSE_PAIRS = f"WITH {_PAIR_DISTANCE_CTES} SELECT id AS landmark_id, point_id, gap AS distance_m FROM gaps"

COLOCATION = f"""
    WITH {_PAIR_DISTANCE_CTES}
    SELECT step, distance_m, count(gap) AS pairs, pairs * area / (m * n) AS observed_k,
           sqrt(observed_k / pi()) AS observed_l, observed_l - distance_m AS difference, {STATUS}
    FROM radii LEFT JOIN gaps ON gap <= distance_m, envelope, (SELECT count(*) AS m FROM centres HAVING m > 0)
    GROUP BY step, distance_m, area, m, n"""

PAIR_COUNTS = f"SELECT step, distance_m, pairs FROM ({COLOCATION})"

K_FUNCTION = (
    f"SELECT step, observed_k, pi() * distance_m ** 2 AS expected_k FROM ({COLOCATION})"
)

L_FUNCTION = f"SELECT step, observed_l, difference FROM ({COLOCATION})"

VERDICTS = f"SELECT step, distance_m, status FROM ({COLOCATION})"

WRITE_VERDICTS = f"SELECT step AS line_no, distance_m, observed_l, difference, status FROM ({COLOCATION})"
