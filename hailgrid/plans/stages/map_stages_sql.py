"""DuckDB SQL equivalents of ``hailgrid.plans.stages.map_stages``."""

from hailgrid.plans.maps_sql import OUTLINES_OVER_HEAT, heat_layer_ctes, outline_ctes
from hailgrid.sources.tables_sql import POINTS_CTE

_LAYER_CTES = (
    f"WITH {POINTS_CTE}, {outline_ctes('landmarks')}, {heat_layer_ctes('points')}"
)

PIXEL_COUNTS = (
    f"{_LAYER_CTES} SELECT px, py, count(*) AS pickups FROM dots GROUP BY ALL"
)

BLURRED_WEIGHTS = f"{_LAYER_CTES} SELECT px, py, pickups, weight FROM weights"

HEAT_COLORS = f"{_LAYER_CTES} SELECT * FROM heat"

OUTLINE_PIXELS = f"{_LAYER_CTES} SELECT DISTINCT px, py FROM marks"

OUTLINE_COLORS = f"SELECT *, 0 AS r, 255 AS g, 0 AS b, 255 AS a FROM ({OUTLINE_PIXELS})"

OVERLAID_LAYERS = f"{_LAYER_CTES} {OUTLINES_OVER_HEAT}"
