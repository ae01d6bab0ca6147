"""DuckDB common table expressions (CTEs) that parse the source tables and select their valid rows.

The field formats are defined independently here, so no code is shared with the Spark parsers they validate.
"""

EARTH_RADIUS = "6378137e0"


def number(column: str) -> str:
    """Return SQL that parses a string column as a finite double, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast(trim({column}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({column}, ' '), '{pattern}') AND isfinite({value}) THEN {value} END"


def position(lon: str, lat: str) -> str:
    """Return SQL that parses two string columns into a ``lon``/``lat`` struct, or null if invalid."""
    lon, lat = number(lon), number(lat)
    return f"CASE WHEN abs({lon}) <= 180 AND abs({lat}) < 90 THEN struct_pack(lon := {lon}, lat := {lat}) END"


def point(column: str) -> str:
    """Return SQL that parses a ``(lon,lat)`` string into a struct, or null if invalid."""
    fields = f"string_split(regexp_replace({column}, '[()]', '', 'g'), ',')"
    return position(f"{fields}[1]", f"{fields}[2]")


def time(column: str) -> str:
    """Return SQL that parses a string column as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    column = f"trim({column}, ' ')"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND {column} >= '0001'"
    return f"CASE WHEN {is_valid} THEN try_cast({column} AS TIMESTAMP) END"


def easting(lon: str) -> str:
    """Return SQL that projects a longitude to Web Mercator x."""
    return f"({EARTH_RADIUS} * {lon} * pi() / 180)"


def northing(lat: str) -> str:
    """Return SQL that projects a latitude to Web Mercator y."""
    return f"({EARTH_RADIUS} * ln(tan(pi() / 4 + {lat} * pi() / 360)))"


IN_BOX = "lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax"
IN_STUDY_AREA = "lon BETWEEN -74.5e0 AND -73.7e0 AND lat BETWEEN 40.5e0 AND 40.9e0"
LOCATION = "floor(lon / 1e-2)::INT AS x, floor(lat / 1e-2)::INT AS y"
ON_GRID = "x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090"
DISTANCE = "sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy))"

TRIPS_CTE = f"""
    trips AS (
        SELECT *, origin.lon AS lon, origin.lat AS lat
        FROM (SELECT *, {point("pickup_point")} AS origin, {time("pickup_time")} AS pickup_ts FROM cab_trips)),
    located AS (SELECT *, {LOCATION} FROM trips WHERE lon IS NOT NULL),
    timed AS (SELECT * FROM located WHERE pickup_ts IS NOT NULL),
    latest AS (
        SELECT *, {LOCATION} FROM trips
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1)"""

TRIP_LINES_CTE = f"""
    parsed_lines AS (
        SELECT *, origin.lon AS lon, origin.lat AS lat
        FROM (SELECT *, {point("fields[6]")} AS origin, {time("fields[2]")} AS pickup_ts
              FROM (SELECT *, string_split(raw_line, ';') AS fields FROM trip_lines)))"""

EXPORT_CTE = f"""
    exported AS (
        SELECT line_id, origin.lon AS lon, origin.lat AS lat
        FROM (SELECT line_id, {position("c5", "c6")} AS origin FROM trip_export) WHERE origin IS NOT NULL)"""

POINTS_CTE = f"""
    points AS (
        SELECT point_id, p.lon AS lon, p.lat AS lat, {easting("p.lon")} AS x, {northing("p.lat")} AS y
        FROM (SELECT point_id, {position("lon", "lat")} AS p FROM pickup_points) WHERE p IS NOT NULL),
    envelope AS (
        SELECT count(*) AS n, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax,
               xmax - xmin AS width, ymax - ymin AS height, width * height AS area
        FROM points HAVING n > 0),
    radii AS (
        SELECT step::INT AS step, step * greatest(width, height) / 1000 AS distance_m
        FROM envelope, range(1, 11) AS steps(step))"""


def boxes(table: str) -> str:
    """Return the ``boxes`` CTE, which parses the valid rows of a zone table into bounding boxes."""
    return f"""
    boxes AS (
        SELECT zone_id, rectangle, least(a.lon, b.lon) AS xmin, least(a.lat, b.lat) AS ymin,
               greatest(a.lon, b.lon) AS xmax, greatest(a.lat, b.lat) AS ymax
        FROM (SELECT *, {position("f[1]", "f[2]")} AS a, {position("f[3]", "f[4]")} AS b
              FROM (SELECT *, string_split(rectangle, ',') AS f FROM {table} AS lines(zone_id, rectangle)))
        WHERE a IS NOT NULL AND b IS NOT NULL)"""


def shapes(table: str) -> str:
    """Return CTEs for a table's valid geometries (``usable``) and their ``vertices``, ``edges`` and ``centres``."""
    return f"""
    layer AS (SELECT * FROM {table} AS shapes(id)),
    all_pieces AS (
        SELECT id, geom_type, generate_subscripts(pieces, 1) AS piece_no, unnest(pieces) AS piece FROM layer),
    all_rings AS (
        SELECT id, geom_type, piece_no, generate_subscripts(piece, 1) AS ring_no, unnest(piece) AS ring
        FROM all_pieces),
    all_vertices AS (
        SELECT id, geom_type, piece_no, ring_no, generate_subscripts(ring, 1) AS vertex_no, unnest(ring) AS v
        FROM all_rings),
    defects AS (
        SELECT id, 1 AS precedence, 'bad_type' AS status FROM layer
        WHERE coalesce(geom_type, '') NOT IN ('point', 'line', 'polygon')
        UNION ALL SELECT id, 2, 'empty' FROM layer WHERE coalesce(len(pieces), 0) = 0
        UNION ALL SELECT id, 2, 'empty' FROM all_pieces WHERE coalesce(len(piece), 0) = 0
        UNION ALL SELECT id, 2, 'empty' FROM all_rings WHERE coalesce(len(ring), 0) = 0
        UNION ALL SELECT id, 3, 'bad_vertex' FROM all_vertices
                  WHERE NOT coalesce(abs(v.lon) <= 180 AND abs(v.lat) < 90, false)
        UNION ALL SELECT id, 4, 'short_ring' FROM all_rings WHERE geom_type = 'polygon' AND len(ring) < 4
        UNION ALL SELECT id, 5, 'open_ring' FROM all_rings WHERE geom_type = 'polygon' AND ring[1] != ring[-1]),
    usable AS (SELECT * FROM layer WHERE id NOT IN (SELECT id FROM defects)),
    vertices AS (
        SELECT * EXCLUDE (v), v.lon AS lon, v.lat AS lat, {easting("v.lon")} AS x, {northing("v.lat")} AS y
        FROM all_vertices WHERE id IN (SELECT id FROM usable)),
    edges AS (
        SELECT a.id, a.geom_type, a.piece_no, a.ring_no, a.vertex_no, a.lon AS lon0, a.lat AS lat0,
               b.lon AS lon1, b.lat AS lat1, a.x AS x0, a.y AS y0, b.x AS x1, b.y AS y1
        FROM vertices a JOIN vertices b USING (id, piece_no, ring_no) WHERE b.vertex_no = a.vertex_no + 1),
    triangles AS (
        SELECT *, (lon0 - apex_lon) * (lat1 - apex_lat) - (lon1 - apex_lon) * (lat0 - apex_lat) AS size
        FROM (SELECT *, first(lon0) OVER ring AS apex_lon, first(lat0) OVER ring AS apex_lat FROM edges
              WHERE geom_type = 'polygon' WINDOW ring AS (PARTITION BY id, piece_no, ring_no ORDER BY vertex_no))),
    ring_centres AS (
        SELECT id, if(ring_no = 1, 1, -1) * abs(sum(size)) AS weight,
               sum(size * (apex_lon + lon0 + lon1)) / sum(size) / 3 AS lon,
               sum(size * (apex_lat + lat0 + lat1)) / sum(size) / 3 AS lat
        FROM triangles GROUP BY id, piece_no, ring_no HAVING sum(size) != 0),
    masses AS (
        SELECT 'area' AS basis, * FROM ring_centres
        UNION ALL SELECT 'length', id, sqrt((lon1 - lon0) ** 2 + (lat1 - lat0) ** 2),
                         (lon0 + lon1) / 2, (lat0 + lat1) / 2
                  FROM edges WHERE geom_type != 'point'
        UNION ALL SELECT 'vertices', id, 1, lon, lat FROM vertices),
    centres AS (
        SELECT *, {easting("lon")} AS cx, {northing("lat")} AS cy
        FROM (SELECT id, basis, sum(weight * lon) / sum(weight) AS lon, sum(weight * lat) / sum(weight) AS lat
              FROM masses GROUP BY id, basis HAVING sum(weight) != 0
              QUALIFY basis = min(basis) OVER (PARTITION BY id)))"""
