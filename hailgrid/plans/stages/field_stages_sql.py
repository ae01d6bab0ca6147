"""DuckDB SQL equivalents of ``hailgrid.plans.stages.field_stages``."""

from hailgrid.plans.layers_sql import PROJECT_PICKUP_POINTS
from hailgrid.sources.tables_sql import LOCATION, TRIPS_CTE, boxes

_SELECT_TRIP_KEYS = f"WITH {TRIPS_CTE} SELECT trip_id, received_at"

BARE_POINTS = f"{_SELECT_TRIP_KEYS}, pickup_point, translate(pickup_point, '()', '') AS bare_point FROM trips"

PICKUP_POSITIONS = f"{_SELECT_TRIP_KEYS}, pickup_point, lon, lat FROM trips"

PICKUP_LOCATIONS = f"{_SELECT_TRIP_KEYS}, pickup_point, lon, lat, {LOCATION} FROM trips"

PICKUP_TIMES = f"{_SELECT_TRIP_KEYS}, pickup_time, pickup_ts FROM trips"

PICKUP_MONTH_DAYS = f"WITH {TRIPS_CTE} SELECT day(pickup_ts)::INT AS z, count(*) AS count FROM trips GROUP BY z"

PICKUP_YEAR_DAYS = f"WITH {TRIPS_CTE} SELECT dayofyear(pickup_ts)::INT AS z, count(*) AS count FROM trips GROUP BY z"

CURB_BOXES = f"""
    WITH {boxes("curb_zones")}
    SELECT curb_zones.*, xmin, ymin, xmax, ymax FROM curb_zones LEFT JOIN boxes ON zone_id = curb_id"""

DECIMAL_COORDINATES = f"""
    SELECT point_id, exact.lon, exact.lat
    FROM pickup_points LEFT JOIN ({PROJECT_PICKUP_POINTS}) exact USING (point_id)"""

POINT_GEOMETRIES = (
    f"SELECT point_id, lon::DOUBLE AS x, lat::DOUBLE AS y FROM ({DECIMAL_COORDINATES})"
)

EXPORT_COORDINATES = "SELECT nullif(c5, '') AS x, nullif(c6, '') AS y FROM trip_export"

EXPORT_WITHOUT_HEADERS = f"""
    SELECT lines.* FROM ({EXPORT_COORDINATES}) lines, ({EXPORT_COORDINATES} ORDER BY line_id LIMIT 1) head
    WHERE lines.x IS DISTINCT FROM head.x OR lines.y IS DISTINCT FROM head.y"""

EXPORT_ROW_COUNT = f"SELECT count(*) AS row_count FROM ({EXPORT_WITHOUT_HEADERS})"
