"""DuckDB SQL equivalents of ``hailgrid.plans.stages.zone_stages``."""

from hailgrid.plans.stages.field_stages_sql import PICKUP_POSITIONS
from hailgrid.sources.tables_sql import IN_BOX, IN_STUDY_AREA, TRIPS_CTE, boxes

PICKUPS_IN_STUDY_AREA = (
    f"SELECT *, {IN_STUDY_AREA} AS in_area FROM ({PICKUP_POSITIONS})"
)

ZONE_PICKUP_PAIRS = f"""
    WITH {TRIPS_CTE}, {boxes("zones")} SELECT zone_id, trip_id, received_at, lon, lat FROM boxes JOIN trips ON {IN_BOX}"""

ZONE_COUNTS = f"""
    WITH {TRIPS_CTE}, {boxes("zones")}
    SELECT rectangle, count(*) AS count FROM boxes JOIN trips ON {IN_BOX} GROUP BY rectangle"""

SORTED_ZONE_COUNTS = (
    f"SELECT *, row_number() OVER (ORDER BY rectangle) AS place FROM ({ZONE_COUNTS})"
)

WRITE_ZONE_COUNTS = (
    f"SELECT place::INT AS line_no, rectangle, count FROM ({SORTED_ZONE_COUNTS})"
)
