"""DuckDB SQL reference queries for ``hailgrid.plans.maps``."""

from hailgrid.sources.tables_sql import TRIPS_CTE, easting, northing, shapes


def _pixel_coordinates_sql(x: str, y: str, size: int) -> tuple[str, str]:
    px = f"least({size - 1}, floor(({x} - xmin) / (xmax - xmin) * {size}))::INT"
    return (
        px,
        f"({size - 1} - least({size - 1}, floor(({y} - ymin) / (ymax - ymin) * {size})))::INT",
    )


def outline_ctes(table: str, size: int = 1000) -> str:
    """Build CTEs for the extent of a table's polygons (``viewport``) and their rasterized edges (``marks``)."""
    (px0, py0), (px1, py1) = _pixel_coordinates_sql(
        "x0", "y0", size
    ), _pixel_coordinates_sql("x1", "y1", size)
    return f"""{shapes(table)},
    viewport AS (
        SELECT min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
        FROM vertices WHERE geom_type = 'polygon' HAVING xmin < xmax AND ymin < ymax),
    strokes AS (
        SELECT id, {px0} AS p, {py0} AS q, {px1} - p AS dx, {py1} - q AS dy, greatest(abs(dx), abs(dy), 1) AS n
        FROM edges, viewport WHERE geom_type = 'polygon'),
    marks AS (
        SELECT id, (p + floor(dx * t / n + 0.5))::INT AS px, (q + floor(dy * t / n + 0.5))::INT AS py
        FROM (SELECT *, unnest(range(n + 1)) AS t FROM strokes))"""


def heat_layer_ctes(source: str, size: int = 1000, series: str = "0") -> str:
    """Build CTEs that rasterize (``dots``), blur (``weights``) and colour (``heat``) the points in the viewport."""
    px, py = _pixel_coordinates_sql("e", "n", size)
    return f"""
    dots AS (
        SELECT series, {px} AS px, {py} AS py
        FROM (SELECT {series} AS series, {easting("lon")} AS e, {northing("lat")} AS n FROM {source}), viewport
        WHERE e BETWEEN xmin AND xmax AND n BETWEEN ymin AND ymax),
    weights AS (
        SELECT series, (px + dx)::INT AS px, (py + dy)::INT AS py, count(*) FILTER (dx = 0 AND dy = 0) AS pickups,
               sum((2 - abs(dx)) * (2 - abs(dy)))::BIGINT AS weight
        FROM dots, range(-1, 2) AS i(dx), range(-1, 2) AS j(dy)
        WHERE dots.px + dx BETWEEN 0 AND {size - 1} AND dots.py + dy BETWEEN 0 AND {size - 1} GROUP BY ALL),
    heat AS (
        SELECT px, py, pickups, weight, 255 AS r,
               if(weight = peak, 0, 255 - least(254, floor(255 * ln(weight) / ln(peak))))::INT AS g, 0 AS b, 255 AS a
        FROM weights, (SELECT max(weight) AS peak FROM weights))"""


# Overlay the outlines on the heat layer. Requires the ``marks`` and ``heat`` CTEs.
OUTLINES_OVER_HEAT = """
    SELECT px, py, if(marked, 'landmark', 'heat') AS layer, coalesce(weight, 0) AS weight,
           if(marked, 0, r) AS r, if(marked, 255, g) AS g, 0 AS b, 255 AS a
    FROM heat FULL JOIN (SELECT DISTINCT px, py, true AS marked FROM marks) USING (px, py)"""

PICKUP_HEAT_LAYER = f"WITH {TRIPS_CTE}, {outline_ctes('landmarks')}, {heat_layer_ctes('located')} SELECT * FROM heat"

FOOTPRINT_OUTLINE_LAYER = f"""
    WITH {outline_ctes("footprints", 16384)}
    SELECT px, py, count(DISTINCT id) AS shapes, min(id) AS first_id FROM marks GROUP BY ALL"""

HEAT_TILE_PYRAMID = f"""
    WITH {TRIPS_CTE},
    pixels AS (
        SELECT zoom, least(256 * 2 ** zoom - 1, floor((lon + 180) / 360 * (256 * 2 ** zoom))) AS px,
               floor((0.5e0 - ln(tan(pi() / 4 + lat * pi() / 360)) / (2 * pi())) * (256 * 2 ** zoom)) AS py,
               count(*) AS c
        FROM located, range(17) AS zooms(zoom) WHERE abs(lat) <= 85 GROUP BY ALL)
    SELECT zoom::INT AS zoom, floor(px / 256)::INT AS tile_x, floor(py / 256)::INT AS tile_y,
           sum(c)::BIGINT AS pickups, count(*)::INT AS lit_pixels, max(c) AS peak
    FROM pixels GROUP BY ALL"""

HEAT_CHANGE_MAP = f"""
    WITH {TRIPS_CTE}, {outline_ctes("landmarks")}, {heat_layer_ctes("timed", series="strftime(pickup_ts, '%Y-%m')")},
    shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY series) AS share FROM weights)
    SELECT px, py, coalesce(a.weight, 0) AS weight_before, coalesce(b.weight, 0) AS weight_after,
           ['down', 'same', 'up'][2 + sign(coalesce(b.share, 0) - coalesce(a.share, 0))] AS direction
    FROM (FROM shares WHERE series = '2012-01') a FULL JOIN (FROM shares WHERE series = '2012-03') b USING (px, py)"""
