"""SQL UDFs for point, timestamp, grid cell and containment operations.

They are defined in SQL, so Spark inlines them into the calling query and no Python worker is involved. Like
their Python counterparts, they return null for malformed input and never raise an error.

A join on ``rect_contains`` or ``cells_adjacent`` alone compares every pair of rows. Three functions provide equi-join
keys so Spark can use a hash join instead. A point inside a rectangle shares exactly one of its ``point_buckets`` with
that rectangle's ``rect_buckets`` (at most 81 buckets, sized to the rectangle). ``cell_block`` lists the 27 cells in a
cell's neighbourhood, including the cell itself. See ``hailgrid.plans.analyst`` for both joins.
"""

from __future__ import annotations

import itertools

from pyspark.sql import SparkSession

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.text import NUMBER_PATTERN, TIME_PATTERN

_POINT = "struct<x: double, y: double>"
_BUCKET = "struct<level: int, x: bigint, y: bigint>"

# Bucket width ranges from about 50 m at level 0 to 128 degrees at the coarsest level.
_MIN_BUCKET_SIZE = sql_double(2**-11)
_LEVEL_FACTOR = 8
_LEVELS = 7


def _function_definitions(step: float) -> list[str]:
    """Return the SQL function definitions in dependency order."""
    bucket_size = f"({_MIN_BUCKET_SIZE} * pow({_LEVEL_FACTOR}, level))"
    level_buckets = ", ".join(
        f"bucket_at({level}, p.x, p.y)" for level in range(_LEVELS)
    )
    offsets = itertools.product((-1, 0, 1), repeat=3)
    neighbours = ", ".join(
        f"named_struct('x', x + {dx}, 'y', y + {dy}, 'z', z + {dz})"
        for dx, dy, dz in offsets
    )
    return [
        "strip_parens(text string) RETURNS string RETURN replace(replace(text, '('), ')')",
        f"""parse_timestamp(text string) RETURNS timestamp_ntz
            RETURN if(text RLIKE r'{TIME_PATTERN}', try_cast(text AS timestamp_ntz), NULL)""",
        f"""make_point(x double, y double) RETURNS {_POINT}
            RETURN if(x IS NULL OR y IS NULL, NULL, named_struct('x', x, 'y', y))""",
        f"""parse_position(lon string, lat string) RETURNS {_POINT}
            RETURN if(lon RLIKE r'{NUMBER_PATTERN}' AND abs(try_cast(lon AS double)) <= 180
                      AND lat RLIKE r'{NUMBER_PATTERN}' AND abs(try_cast(lat AS double)) < 90,
                      named_struct('x', try_cast(lon AS double), 'y', try_cast(lat AS double)), NULL)""",
        f"""parse_point(text string) RETURNS {_POINT}
            RETURN parse_position(get(split(strip_parens(text), ',', 3), 0),
                                  get(split(strip_parens(text), ',', 3), 1))""",
        f"""parse_corner(rectangle string, corner int) RETURNS {_POINT}
            RETURN parse_position(get(split(rectangle, ','), 2 * corner - 2),
                                  get(split(rectangle, ','), 2 * corner - 1))""",
        f"cell_index(degrees double) RETURNS int RETURN try_cast(floor(degrees / {sql_double(step)}) AS int)",
        f"cell_centre(cell int) RETURNS double RETURN (cell + 0.5D) * {sql_double(step)}",
        "cell_x(point string) RETURNS int RETURN cell_index(parse_point(point).x)",
        "cell_y(point string) RETURNS int RETURN cell_index(parse_point(point).y)",
        "cell_z(text string) RETURNS int RETURN dayofmonth(parse_timestamp(text))",
        "day_of_year(text string) RETURNS int RETURN dayofyear(parse_timestamp(text))",
        """cells_adjacent(x1 int, y1 int, z1 int, x2 int, y2 int, z2 int) RETURNS boolean
            RETURN int(abs(bigint(x1) - x2) > 1) + int(abs(bigint(y1) - y2) > 1) + int(abs(bigint(z1) - z2) > 1) = 0""",
        f"""between_corners(a {_POINT}, b {_POINT}, p {_POINT}) RETURNS boolean
            RETURN signum(a.x - p.x) * signum(b.x - p.x) <= 0 AND signum(a.y - p.y) * signum(b.y - p.y) <= 0""",
        """rect_contains(rectangle string, point string) RETURNS boolean
            RETURN between_corners(parse_corner(rectangle, 1), parse_corner(rectangle, 2), parse_point(point))""",
        f"""bucket_at(level int, x double, y double) RETURNS {_BUCKET}
            RETURN named_struct('level', level, 'x', floor(x / {bucket_size}), 'y', floor(y / {bucket_size}))""",
        f"""point_buckets(p {_POINT}) RETURNS array<{_BUCKET}>
            RETURN if(p IS NULL, array(), array({level_buckets}))""",
        f"""buckets_between(a {_BUCKET}, b {_BUCKET}) RETURNS array<{_BUCKET}>
            RETURN flatten(transform(sequence(a.x, b.x), i -> transform(sequence(a.y, b.y),
                                     j -> named_struct('level', a.level, 'x', i, 'y', j))))""",
        f"""rect_level(a {_POINT}, b {_POINT}) RETURNS int
            RETURN int(log({_LEVEL_FACTOR}, greatest(abs(a.x - b.x), abs(a.y - b.y), {_MIN_BUCKET_SIZE}) / {_MIN_BUCKET_SIZE}))""",
        f"""rect_buckets(a {_POINT}, b {_POINT}) RETURNS array<{_BUCKET}>
            RETURN coalesce(buckets_between(bucket_at(rect_level(a, b), a.x, a.y),
                                            bucket_at(rect_level(a, b), b.x, b.y)), array())""",
        f"cell_block(x int, y int, z int) RETURNS array<struct<x: int, y: int, z: int>> RETURN array({neighbours})",
        """gi_star(block_sum double, mean double, sd double, n double, w double) RETURNS double
            RETURN try_divide(block_sum - w * mean, if(n > w, sd * sqrt(try_divide(n * w - w * w, n - 1)), NULL))""",
    ]


def register_functions(spark: SparkSession, step: float = 0.01) -> None:
    """Register the temporary SQL functions in this session, using a cell size of ``step`` degrees."""
    for definition in _function_definitions(step):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
