"""Strict parsers for string fields in the input feeds. Malformed input returns null and never raises an error.

Parsers with multiple outputs return a dictionary of columns that can be passed to ``DataFrame.withColumns`` or
``hailgrid.sources.records.parse_rows``.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    nullif,
    replace,
    split,
    substring_index,
    trim,
    when,
)

from hailgrid.functions.expressions import ColumnOrName, column

# Spark's casts also accept "NaN", "1f", hexadecimal floats, date-only strings and time zone suffixes. These patterns
# reject those forms and leave the remaining syntax and date validation to the cast.
NUMBER_PATTERN = r"^[ 0-9.eE+-]+\z"
TIME_PATTERN = r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} *\z"

COORDINATE_DECIMAL = "decimal(24,14)"


def strip_parens(text: ColumnOrName) -> Column:
    """Remove all ``(`` and ``)`` characters, preserving whitespace."""
    return replace(replace(text, lit("(")), lit(")"))


def parse_number(text: ColumnOrName, max_abs: float = sys.float_info.max) -> Column:
    """Parse a double, allowing an exponent and surrounding spaces; null if its absolute value exceeds ``max_abs``."""
    text = column(text)
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) <= max_abs), value)


def parse_position(
    lon: ColumnOrName, lat: ColumnOrName, output_cols: tuple[str, str] = ("lon", "lat")
) -> dict[str, Column]:
    """Parse a longitude and a latitude in degrees. The poles are excluded because they can't be projected."""
    return {
        output_cols[0]: parse_number(lon, 180.0),
        output_cols[1]: parse_number(lat, math.nextafter(90.0, 0.0)),
    }


def parse_point(
    text: ColumnOrName, output_cols: tuple[str, str] = ("lon", "lat")
) -> dict[str, Column]:
    """Parse a ``(lon,lat)`` string into coordinates. Parentheses are optional and extra fields are ignored."""
    # This runs on every trip. substring_index() slices bytes, so it is cheaper than split(), which decodes first.
    pair = substring_index(concat(strip_parens(text), lit(",")), ",", 2)
    return parse_position(
        substring_index(pair, ",", 1), substring_index(pair, ",", -1), output_cols
    )


def parse_rect(text: ColumnOrName) -> dict[str, Column]:
    """Parse an ``x1,y1,x2,y2`` string into two opposite corners, preserving their order."""
    fields = split(text, ",", 5)
    first_corner = parse_position(get(fields, 0), get(fields, 1), ("x1", "y1"))
    return first_corner | parse_position(get(fields, 2), get(fields, 3), ("x2", "y2"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a wall-clock timestamp, regardless of the session time zone."""
    text = column(text)
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def exact_decimal(text: ColumnOrName, decimal_type: str = COORDINATE_DECIMAL) -> Column:
    """Cast a numeric string directly to a decimal, rounding its original digits half away from zero."""
    text = column(text)
    # Rescaling a value such as 1e-999999999 would require a power of ten with a billion digits.
    normalized_text = when(text.try_cast("double") == 0, "0").otherwise(text)
    return normalized_text.try_cast(decimal_type)


def label(text: ColumnOrName, fallback: str) -> Column:
    """Return the trimmed text, or ``fallback`` if the result is null or empty."""
    return coalesce(nullif(trim(text), lit("")), lit(fallback))
