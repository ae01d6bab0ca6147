"""DuckDB reference queries for ``hailgrid.plans.analyst``."""

from hailgrid.plans.cells_sql import MONTH_SCORES
from hailgrid.plans.stages import zone_stages_sql
from hailgrid.sources.tables_sql import IN_BOX, LOCATION, TRIPS_CTE, boxes

DESCRIBE_TRIPS = f"""
    WITH {TRIPS_CTE}
    SELECT trip_id, received_at, translate(pickup_point, '()', '') AS bare_point, lon, lat, {LOCATION},
           day(pickup_ts)::INT AS z, dayofyear(pickup_ts)::INT AS year_day,
           lon BETWEEN -74.00e0 AND -73.95e0 AND lat BETWEEN 40.73e0 AND 40.78e0 AS in_box,
           CASE WHEN x + y + z IS NOT NULL
                THEN greatest(abs(x + 7397), abs(y - 4074), abs(z - 15)) <= 1 END AS near_cell
    FROM trips"""

HOT_CELLS_BY_ZONE = f"""
    WITH {MONTH_SCORES}, {boxes("zones")},
    hot AS (SELECT *, (x + 0.5e0) * 1e-2 AS lon, (y + 0.5e0) * 1e-2 AS lat FROM scores WHERE score >= 1.96)
    SELECT rectangle, count(DISTINCT place) AS hot_cells, count(DISTINCT z)::INT AS hot_days, max(score) AS best_score
    FROM boxes JOIN hot ON {IN_BOX} GROUP BY rectangle"""

# The SQL implementation must produce the same counts as the DataFrame operator.
ZONE_COUNTS = zone_stages_sql.ZONE_COUNTS

CURB_DEMAND_SHARES = f"""
    WITH {MONTH_SCORES}, {boxes("curb_zones")},
    held AS (
        SELECT zone_id AS curb_id, x, y, day(pickup_ts)::INT AS z, count(*) AS pickups
        FROM boxes JOIN timed ON {IN_BOX} GROUP BY ALL)
    SELECT held.*, neighbor_sum, held.pickups / neighbor_sum AS demand_share FROM held JOIN scores USING (x, y, z)"""
