"""Parse raw string columns into typed columns."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hailgrid.functions.text import (
    exact_decimal,
    parse_number,
    parse_point,
    parse_position,
    parse_rect,
    parse_timestamp,
)

OnInvalid = Literal["drop", "error", "null"]


def parse_rows(
    df: DataFrame, parsed_cols: Mapping[str, Column], on_invalid: OnInvalid = "drop"
) -> DataFrame:
    """Add ``parsed_cols``, evaluating each exactly once per row.

    A row is invalid if any parsed column is null. ``on_invalid`` controls whether to ``drop`` the row, raise an
    ``error``, or keep it with all parsed columns set to ``null``.
    """
    if on_invalid not in ("drop", "error", "null"):
        raise ValueError(
            f"on_invalid must be 'drop', 'error' or 'null', not {on_invalid!r}"
        )
    passthrough_cols = [
        f"`{name}`"
        for name in df.columns
        if name.lower() not in map(str.lower, parsed_cols)
    ]
    is_valid_expr = " AND ".join(f"_parsed_{name} IS NOT NULL" for name in parsed_cols)
    struct_expr = (
        "struct(" + ", ".join(f"_parsed_{name} AS {name}" for name in parsed_cols) + ")"
    )
    source_cols = ", ".join(f"`{name}`" for name in df.columns)
    fallback_expr = {
        "drop": "NULL",
        "null": "array(NULL)",
        "error": f"raise_error('Unreadable row: ' || to_json(struct({source_cols})))",
    }[on_invalid]
    # The generator stops Catalyst inlining the parsers into filters and join keys, as in ``with_columns_no_inline``.
    return df.withColumns(
        {f"_parsed_{name}": column for name, column in parsed_cols.items()}
    ).selectExpr(
        *passthrough_cols,
        f"inline(if({is_valid_expr}, array({struct_expr}), {fallback_expr}))",
    )


def parse_trip_locations(
    trips_df: DataFrame, on_invalid: OnInvalid = "drop"
) -> DataFrame:
    """Add ``lon, lat`` from ``pickup_point``."""
    return parse_rows(trips_df, parse_point("pickup_point"), on_invalid)


def parse_trip_times_and_locations(
    trips_df: DataFrame, on_invalid: OnInvalid = "drop"
) -> DataFrame:
    """Add ``pickup_ts, lon, lat`` from ``pickup_time`` and ``pickup_point``; a valid row has all three."""
    parsed_cols = {"pickup_ts": parse_timestamp("pickup_time")} | parse_point(
        "pickup_point"
    )
    return parse_rows(trips_df, parsed_cols, on_invalid)


def parse_trips(trips_df: DataFrame) -> DataFrame:
    """Parse every row into ``trip_id, received_at, pickup_ts, lon, lat, fare``, with null for unparseable values."""
    return parse_trip_locations(trips_df, "null").select(
        "trip_id",
        "received_at",
        parse_timestamp("pickup_time").alias("pickup_ts"),
        "lon",
        "lat",
        parse_number("fare").alias("fare"),
    )


def parse_coordinates(
    df: DataFrame, lon_col: str, lat_col: str, on_invalid: OnInvalid = "drop"
) -> DataFrame:
    """Add ``lon, lat`` as doubles from two string columns."""
    return parse_rows(df, parse_position(lon_col, lat_col), on_invalid)


def parse_decimal_coordinates(
    df: DataFrame, lon_col: str, lat_col: str, on_invalid: OnInvalid = "drop"
) -> DataFrame:
    """Add ``lon, lat`` as decimals, parsed directly from two string columns and rounded to 14 places."""
    decimal_cols = {
        name: when(parsed_col.isNotNull(), exact_decimal(source_col))
        for (name, parsed_col), source_col in zip(
            parse_position(lon_col, lat_col).items(), (lon_col, lat_col)
        )
    }
    return parse_rows(df, decimal_cols, on_invalid)


def parse_zone_boxes(zones_df: DataFrame, on_invalid: OnInvalid = "drop") -> DataFrame:
    """Add the normalized bounding box ``xmin, ymin, xmax, ymax`` from each ``rectangle`` string."""
    return with_bounding_box(
        parse_rows(zones_df, parse_rect("rectangle"), on_invalid)
    ).drop("x1", "y1", "x2", "y2")


def with_bounding_box(corners_df: DataFrame) -> DataFrame:
    """Add ``xmin, ymin, xmax, ymax`` from the opposite corners ``x1, y1, x2, y2``."""
    return corners_df.selectExpr(
        "*",
        "least(x1, x2) AS xmin",
        "least(y1, y2) AS ymin",
        "greatest(x1, x2) AS xmax",
        "greatest(y1, y2) AS ymax",
    )


def classify_trip_lines(lines_df: DataFrame) -> DataFrame:
    """Add a parse ``status`` to each ``raw_line`` of the trip feed, plus ``pickup_ts, lon, lat`` for ``ok`` rows.

    The error statuses, in order of precedence, are ``short_line``, ``bad_time`` and ``bad_point``.
    """
    fields_df = lines_df.selectExpr(
        "*", "split(raw_line, ';', 7) AS _fields"
    ).selectExpr(
        "* EXCEPT (_fields)",
        "get(_fields, 1) AS pickup_time",
        "get(_fields, 5) AS pickup_point",
    )
    status = (
        when(col("pickup_ts").isNotNull(), "ok")
        .when(col("pickup_point").isNull(), "short_line")
        .when(parse_timestamp("pickup_time").isNull(), "bad_time")
        .otherwise("bad_point")
    )
    return (
        parse_trip_times_and_locations(fields_df, "null")
        .withColumn("status", status)
        .drop("pickup_time", "pickup_point")
    )
