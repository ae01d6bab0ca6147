"""DuckDB reference queries for ``hailgrid.plans.areas``."""

from hailgrid.plans.cells_sql import MONTH_SCORES
from hailgrid.sources.tables_sql import POINTS_CTE

# Labels each node with the lowest node in its connected component. ``links`` must be symmetric and include self-loops.
_COMPONENT_LABEL_CTES = """
    reached(node, label) AS (
        SELECT near, near FROM links GROUP BY near HAVING near = min(far)
        UNION SELECT far, label FROM reached JOIN links ON near = node WHERE label < far),
    labelled AS (SELECT node, min(label) AS label FROM reached GROUP BY node)"""


def _grid_square_ctes(cell_size: int) -> str:
    return f"""{POINTS_CTE},
    squares AS (
        SELECT floor(x / {cell_size})::INT AS gx, floor(y / {cell_size})::INT AS gy, count(*) AS pickups, min(point_id) AS node
        FROM points GROUP BY ALL),
    around AS (
        SELECT a.node AS near, b.node AS far, b.gx, b.gy, b.pickups, (2 - abs(dx)) * (2 - abs(dy)) AS closeness
        FROM (SELECT *, gx + dx AS nx, gy + dy AS ny FROM squares, range(-1, 2) AS i(dx), range(-1, 2) AS j(dy)) a
        JOIN squares b ON b.gx = nx AND b.gy = ny)"""


HOT_SPOT_REGIONS = f"""
    WITH RECURSIVE {MONTH_SCORES},
    hot AS (SELECT *, place AS node FROM scores WHERE score >= 1.96),
    links AS (
        SELECT a.node AS near, b.node AS far FROM hot a, hot b
        WHERE abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1),
    {_COMPONENT_LABEL_CTES}
    SELECT min_by(x, node) AS x, min_by(y, node) AS y, min_by(z, node) AS z, count(*) AS cells,
           sum(pickups)::BIGINT AS pickups, min(z) AS first_day, max(z) AS last_day
    FROM hot JOIN labelled USING (node) GROUP BY label"""

PICKUP_DENSITY_CLUSTERS = f"""
    WITH RECURSIVE {_grid_square_ctes(50)},
    dense AS (
        SELECT near FROM around GROUP BY near HAVING sum(pickups) >= (SELECT greatest(5, n / 5000) FROM envelope)),
    links AS (SELECT near, far FROM around WHERE near IN (FROM dense) AND far IN (FROM dense)),
    {_COMPONENT_LABEL_CTES},
    claims AS (SELECT near AS node, min(label) AS cluster_id FROM around JOIN labelled ON far = node GROUP BY near)
    SELECT gx, gy, pickups,
           CASE WHEN node IN (FROM dense) THEN 'core' WHEN cluster_id IS NULL THEN 'noise'
                ELSE 'border' END AS membership,
           cluster_id
    FROM squares LEFT JOIN claims USING (node)"""

DENSITY_PEAK_BASINS = f"""
    WITH RECURSIVE {_grid_square_ctes(100)},
    heights AS (SELECT near AS node, sum(pickups * closeness)::BIGINT AS height FROM around GROUP BY near),
    uphill AS (
        SELECT near, far, gx, gy FROM around JOIN heights ON far = node
        QUALIFY row_number() OVER (PARTITION BY near ORDER BY height DESC, gx, gy) = 1),
    walks(node, here, peak_gx, peak_gy, moves) AS (
        SELECT node, node, gx, gy, 0 FROM squares
        UNION ALL SELECT node, far, gx, gy, moves + 1 FROM walks JOIN uphill ON near = here WHERE far != near)
    SELECT gx, gy, pickups, height, peak_gx, peak_gy, moves
    FROM squares JOIN heights USING (node) JOIN walks USING (node)
    QUALIFY moves = max(moves) OVER (PARTITION BY node)"""

ADAPTIVE_DENSITY_GRID = f"""
    WITH {POINTS_CTE},
    unit AS (SELECT point_id, lon + 74.5e0 AS u, lat - 40 AS v FROM points WHERE u >= 0 AND u < 1 AND v >= 0 AND v < 1),
    placed AS (
        SELECT *, count(*) OVER (PARTITION BY depth, gx, gy) AS pickups
        FROM (SELECT point_id, depth::INT AS depth, floor(u * 2 ** depth)::INT AS gx, floor(v * 2 ** depth)::INT AS gy
              FROM unit, range(15) AS depths(depth)))
    SELECT DISTINCT depth, gx, gy, pickups FROM placed
    WHERE depth = 14 OR pickups <= (SELECT greatest(20, count(*) / 1000) FROM unit)
    QUALIFY depth = min(depth) OVER (PARTITION BY point_id)"""
