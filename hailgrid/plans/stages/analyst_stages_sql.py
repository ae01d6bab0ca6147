"""DuckDB SQL reference queries for ``hailgrid.plans.stages.analyst_stages``."""

from hailgrid.plans.analyst_sql import DESCRIBE_TRIPS
from hailgrid.plans.stages import cell_stages_sql, field_stages_sql

CELL_COLUMNS = f"SELECT trip_id, received_at, x FROM ({DESCRIBE_TRIPS})"
CELL_ROWS = f"SELECT trip_id, received_at, y FROM ({DESCRIBE_TRIPS})"
CELL_DAYS = f"SELECT trip_id, received_at, z FROM ({DESCRIBE_TRIPS})"
BARE_POINTS = f"SELECT trip_id, received_at, bare_point FROM ({DESCRIBE_TRIPS})"
PICKUPS_IN_RECTANGLE = f"SELECT trip_id, received_at, in_box FROM ({DESCRIBE_TRIPS})"

# These must match the DataFrame API implementations of the same stages.
POINT_GEOMETRIES = field_stages_sql.POINT_GEOMETRIES
CELLS_NEAR_CENTRE = cell_stages_sql.CELLS_NEAR_CENTRE
CELL_SCORES = cell_stages_sql.CELL_SCORES
