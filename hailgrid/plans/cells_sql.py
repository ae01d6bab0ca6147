"""DuckDB SQL equivalents of the queries in ``hailgrid.plans.cells``."""

from hailgrid.sources.tables_sql import EXPORT_CTE, LOCATION, ON_GRID, TRIPS_CTE, number


def gi_star(neighborhood_size: str, num_cells: int) -> str:
    """Return the Getis-Ord Gi* expression over the columns ``neighbor_sum``, ``mean`` and ``sd``."""
    denominator = f"sd * sqrt(({num_cells}e0 * {neighborhood_size} - {neighborhood_size} ** 2) / ({num_cells} - 1))"
    return f"(neighbor_sum - {neighborhood_size} * mean) / nullif({denominator}, 0)"


def cube(
    source: str = "timed",
    z: str = "day(pickup_ts)",
    series: str = "0",
    value: str = "count(*)",
) -> str:
    """Return the ``counts`` CTE, which aggregates ``value`` per cell for each independent ``series``."""
    return f"""
    counts AS (
        SELECT {series} AS series, x, y, ({z})::INT AS z, ({value})::BIGINT AS pickups
        FROM {source} WHERE {ON_GRID} GROUP BY ALL)"""


def gi_star_ctes(num_cells: int = 102951, neighbor_z: str = "z + dz") -> str:
    """Return CTEs ending in ``scores``: each row of ``counts`` with its neighborhood sum, Gi* score and rank."""
    return f"""
    moments AS (
        SELECT series, sum(pickups) / {num_cells} AS mean, sqrt(sum(pickups ** 2) / {num_cells} - mean ** 2) AS sd
        FROM counts GROUP BY series),
    adjacent AS (
        SELECT a.*, b.pickups AS neighbor_pickups
        FROM (SELECT counts.*, (x + dx)::INT AS nx, (y + dy)::INT AS ny, ({neighbor_z})::INT AS nz
              FROM counts, range(-1, 2) AS i(dx), range(-1, 2) AS j(dy), range(-1, 2) AS k(dz)) a
        JOIN counts b ON (b.series, b.x, b.y, b.z) = (a.series, nx, ny, nz)),
    scores AS (
        SELECT *, {gi_star("27", num_cells)} AS score,
               row_number() OVER (PARTITION BY series ORDER BY neighbor_sum DESC, x, y, z)::INT AS place
        FROM (SELECT series, x, y, z, pickups, sum(neighbor_pickups)::BIGINT AS neighbor_sum FROM adjacent GROUP BY ALL)
        JOIN moments USING (series))"""


MONTH_SCORES = f"{TRIPS_CTE}, {cube()}, {gi_star_ctes()}"
LOCATIONS = "locations AS (SELECT x::INT AS x, y::INT AS y FROM range(-7450, -7369) AS i(x), range(4050, 4091) AS j(y))"
TOP_50 = "place, x, y, z, pickups, neighbor_sum, score FROM scores WHERE place <= 50"
_DAY_OFFSET = "(pickup_ts::DATE - DATE '2012-01-01')"

TOP_HOT_CELLS = f"WITH {MONTH_SCORES} SELECT {TOP_50}"

HOT_CELLS_BY_DAY_OF_YEAR = f"WITH {TRIPS_CTE}, {cube(z='dayofyear(pickup_ts)')}, {gi_star_ctes(1215486)} SELECT {TOP_50}"

HOT_CELLS_BY_HOUR_OF_WEEK = f"""
    WITH {TRIPS_CTE}, {cube(z="(isodow(pickup_ts) - 1) * 24 + hour(pickup_ts)")}, {gi_star_ctes(557928, "(z + dz + 168) % 168")}
    SELECT {TOP_50}"""

HOT_CELLS_PER_MONTH = f"""
    WITH {TRIPS_CTE}, {cube(series="strftime(pickup_ts, '%Y-%m')")}, {gi_star_ctes()}
    SELECT series AS pickup_month, {TOP_50}"""

HOT_CELLS_BY_FARE = f"""
    WITH {TRIPS_CTE},
    paid AS (SELECT * FROM timed WHERE {number("fare")} > 0 AND {number("fare")} < 10000),
    {cube("paid", value="sum(round(try_cast(trim(fare) AS DECIMAL(38, 30)), 2) * 100)")}, {gi_star_ctes()}
    SELECT place, x, y, z, pickups AS cents, neighbor_sum, score FROM scores WHERE place <= 50"""

SPACE_TIME_CUBE = f"""
    WITH {MONTH_SCORES} SELECT x, y, z, pickups, mean AS grid_mean, sd AS grid_sd FROM counts, moments"""

CELL_NEIGHBOR_PAIRS = (
    f"WITH {MONTH_SCORES} SELECT x, y, z, nx, ny, nz, neighbor_pickups FROM adjacent"
)

GI_STAR_SCORES = f"WITH {MONTH_SCORES} SELECT x, y, z, pickups, neighbor_sum, score, place FROM scores"

# DuckDB has no error function, so the p-value comes from Laplace's continued fraction. That converges well for
# all scores that could be significant.
SIGNIFICANT_HOT_SPOTS = f"""
    WITH {MONTH_SCORES}, {LOCATIONS},
    dense AS (
        SELECT x, y, z::INT AS z, coalesce(pickups, 0) AS pickups
        FROM (FROM locations, range(1, 32) AS days(z)) LEFT JOIN counts USING (x, y, z)),
    blocks AS (
        SELECT a.x, a.y, a.z, count(*)::INT AS neighbors, sum(b.pickups)::BIGINT AS neighbor_sum
        FROM (SELECT *, x + dx AS nx, y + dy AS ny, z + dz AS nz
              FROM dense, range(-1, 2) AS i(dx), range(-1, 2) AS j(dy), range(-1, 2) AS k(dz)) a
        JOIN dense b ON b.x = nx AND b.y = ny AND b.z = nz GROUP BY ALL),
    tested AS (
        SELECT *, CASE WHEN abs(score) > 1.5 THEN 2 * exp(-score * score / 2) / sqrt(2 * pi()) / list_reduce(
            list_transform(range(150, 0, -1), lambda k: k::DOUBLE), lambda tail, k: abs(score) + k / tail) END AS p
        FROM (SELECT blocks.*, {gi_star("neighbors", 102951)} AS score FROM blocks LEFT JOIN moments ON true)),
    passing AS (SELECT p FROM tested QUALIFY p <= 0.05e0 * row_number() OVER (ORDER BY p NULLS LAST) / 102951)
    SELECT * EXCLUDE (p), if(p <= (SELECT max(p) FROM passing), if(score > 0, 'hot', 'cold'), 'neither') AS verdict
    FROM tested"""

FINE_GRID_PEAK_HOURS = f"""
    WITH {TRIPS_CTE},
    counts AS (
        SELECT 0 AS series, *, count(*) AS pickups
        FROM (SELECT floor(lon / 1e-3)::INT AS x, floor(lat / 1e-3)::INT AS y,
                     floor(epoch(pickup_ts - TIMESTAMP '2012-01-01') / 3600)::INT AS z FROM timed)
        WHERE x BETWEEN -74500 AND -73700 AND y BETWEEN 40500 AND 40900 AND z BETWEEN 0 AND 2183
        GROUP BY x, y, z),
    {gi_star_ctes(701502984)}
    SELECT x, y, z, pickups, neighbor_sum, score FROM scores QUALIFY place = min(place) OVER (PARTITION BY x, y)"""

CELL_DEMAND_TRENDS = f"""
    WITH {TRIPS_CTE}, {cube(z=_DAY_OFFSET)},
    daily AS (
        SELECT x, y, z, coalesce(pickups, 0) AS c
        FROM (FROM (SELECT DISTINCT x, y FROM counts WHERE z BETWEEN 0 AND 90), range(91) AS days(z))
        LEFT JOIN counts USING (x, y, z)),
    signs AS (
        SELECT x, y, sum(sign(b.c - a.c))::INT AS trend_s
        FROM daily a JOIN daily b USING (x, y) WHERE a.z < b.z GROUP BY ALL),
    ties AS (
        SELECT x, y, sum(c * t)::BIGINT AS pickups, (91 * 90 * 187 - sum(t * (t - 1) * (2 * t + 5))) / 18 AS v
        FROM (SELECT x, y, c, count(*) AS t FROM daily GROUP BY ALL) GROUP BY ALL)
    SELECT x, y, pickups, trend_s, if(trend_s = 0, 0, (trend_s - sign(trend_s)) / sqrt(v)) AS trend_z,
           CASE WHEN trend_z >= 1.96 THEN 'rising' WHEN trend_z <= -1.96 THEN 'falling' ELSE 'none' END AS trend
    FROM signs JOIN ties USING (x, y)"""

EMERGING_HOT_SPOTS = f"""
    WITH {TRIPS_CTE}, {cube(z="0", series=f"floor({_DAY_OFFSET} / 7)::INT + 1")}, {gi_star_ctes(3321)},
    blocks AS (
        SELECT series, (x + dx)::INT AS x, (y + dy)::INT AS y, sum(pickups) AS neighbor_sum
        FROM counts, range(-1, 2) AS i(dx), range(-1, 2) AS j(dy) GROUP BY ALL)
    SELECT x, y, count(*)::INT AS hot_weeks, min(series) AS first_week,
           CASE WHEN NOT bool_or(series = 13) THEN 'former' WHEN hot_weeks >= 12 THEN 'persistent'
                WHEN first_week = 13 THEN 'new' WHEN hot_weeks = 14 - first_week THEN 'consecutive'
                ELSE 'sporadic' END AS pattern
    FROM blocks JOIN moments USING (series)
    WHERE series BETWEEN 1 AND 13 AND {ON_GRID} AND {gi_star("9", 3321)} >= 1.96
    GROUP BY x, y"""

LOCAL_MORAN_CLUSTERS = f"""
    WITH {TRIPS_CTE}, {cube("located", z="0")}, {LOCATIONS},
    deviations AS (
        SELECT x, y, c, c * 3321 - sum(c) OVER () AS scaled
        FROM (SELECT x, y, coalesce(pickups, 0) AS c FROM locations LEFT JOIN counts USING (x, y)))
    SELECT a.x, a.y, a.c AS pickups, avg(b.scaled) / 3321 AS neighbor_lag,
           a.scaled * avg(b.scaled) / (SELECT nullif(avg(scaled ** 2), 0) FROM deviations) AS local_i,
           if(a.scaled > 0, 'H', 'L') || if(sum(b.scaled) > 0, 'H', 'L') AS quadrant
    FROM deviations a, deviations b WHERE greatest(abs(a.x - b.x), abs(a.y - b.y)) = 1
    GROUP BY a.x, a.y, a.c, a.scaled"""

COMPARE_TRIP_FEEDS = f"""
    WITH {TRIPS_CTE}, {EXPORT_CTE},
    both_feeds AS (
        FROM (SELECT x, y, 0 AS second FROM located UNION ALL SELECT {LOCATION}, 1 FROM exported) WHERE {ON_GRID})
    SELECT x, y, sum(1 - second)::BIGINT AS feed_pickups, sum(second)::BIGINT AS export_pickups,
           avg(second) / (SELECT nullif(avg(second), 0) FROM both_feeds) AS export_quotient
    FROM both_feeds GROUP BY x, y"""

FREQUENT_SPOTS = f"""
    WITH {TRIPS_CTE}
    SELECT floor(lon / 1e-3)::INT AS x, floor(lat / 1e-3)::INT AS y, count(*) AS pickups
    FROM located GROUP BY 1, 2 HAVING count(*) >= (SELECT count(*) / 1000 FROM located)"""
