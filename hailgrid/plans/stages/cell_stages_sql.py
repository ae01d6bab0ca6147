"""DuckDB SQL reference queries for ``hailgrid.plans.stages.cell_stages``."""

from hailgrid.plans.cells_sql import CELL_NEIGHBOR_PAIRS, MONTH_SCORES
from hailgrid.sources.tables_sql import ON_GRID, TRIPS_CTE

PICKUP_CELLS = f"WITH {TRIPS_CTE} SELECT pickup_ts, lon, lat, x, y, day(pickup_ts)::INT AS z FROM timed"

PICKUPS_ON_GRID = f"{PICKUP_CELLS} WHERE {ON_GRID}"

CELL_COUNTS = f"WITH {MONTH_SCORES} SELECT x, y, z, pickups FROM counts"

GRID_MEAN = (
    f"WITH {MONTH_SCORES} SELECT coalesce(max(mean), 0) AS grid_mean FROM moments"
)

GRID_DEVIATION = (
    f"WITH {MONTH_SCORES} SELECT coalesce(max(sd), 0) AS grid_sd FROM moments"
)

CELLS_NEAR_CENTRE = f"""
    SELECT *, greatest(abs(x + 7397), abs(y - 4074), abs(z - 15)) <= 1 AS adjacent FROM ({CELL_COUNTS})"""

NEIGHBOR_PAIRS = CELL_NEIGHBOR_PAIRS

NEIGHBOR_PAIRS_BY_DAY = f"SELECT *, row_number() OVER (ORDER BY z, x, y, nz, nx, ny) AS place FROM ({NEIGHBOR_PAIRS})"

BLOCK_TOTALS = f"WITH {MONTH_SCORES} SELECT x, y, z, pickups, neighbor_sum FROM scores"

CELL_SCORES = f"WITH {MONTH_SCORES} SELECT x, y, z, score FROM scores"

RANKED_CELLS = f"SELECT x, y, z, row_number() OVER (ORDER BY score DESC, x, y, z) AS place FROM ({CELL_SCORES})"

WRITE_TOP_CELLS = (
    f"SELECT place::INT AS line_no, x, y, z FROM ({RANKED_CELLS}) WHERE place <= 50"
)
