"""Tests for the Python and SQL versions of the field parsers."""

from __future__ import annotations

import math
import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from hailgrid.functions import clock, text
from hailgrid.functions.sql import register_functions
from hailgrid.sources import records
from tests.support import awkward
from tests.support.session import frame, collect_sorted_tuples

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def evaluate(spark, expression, *values):
    df = frame(spark, "i int, value string", enumerate(values))
    return [result for _, result in collect_sorted_tuples(df.select("i", expression))]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0119.+-eE dfxp\t\n٣", max_size=5), min_size=150, max_size=150))
def test_parse_number_matches_grammar(spark, candidates):
    def reference_parse(value):
        is_valid = NUMBER_PATTERN.fullmatch(value.strip(" ")) and math.isfinite(
            float(value)
        )
        return float(value) if is_valid else None

    candidates = [*candidates, "NaN", "inf", "1e999", "0x1p3", "1d", "1\n", " +1.e1 "]
    assert evaluate(spark, text.parse_number("value"), *candidates) == list(
        map(reference_parse, candidates)
    )


def test_point_requires_two_valid_coordinates(spark):
    points = [
        "(1,2)",
        " ((1 , 2e0,x)) ",
        "(180,-89.9)",
        "(1)",
        "(1,)",
        "(1,90)",
        "(180.1,0)",
        None,
    ]
    df = frame(spark, "i int, pickup_point string", enumerate(points))
    parsed = [
        row[1:]
        for row in collect_sorted_tuples(
            records.parse_trip_locations(df, "null"), "i", "lon", "lat"
        )
    ]
    assert parsed == [(1, 2), (1, 2), (180, -89.9)] + [(None, None)] * 5
    assert records.parse_trip_locations(df, "drop").count() == 3


def test_strict_parsing_reports_invalid_row_despite_downstream_filter(spark):
    df = frame(spark, "pickup_time string, pickup_point string", [("noon", "(0,0)")])
    with pytest.raises(SparkRuntimeException, match="Unreadable row.*noon"):
        records.parse_trip_times_and_locations(df, "error").filter("lon < -70").count()
    with pytest.raises(ValueError, match="on_invalid"):
        records.parse_trip_times_and_locations(df, "ignore")


def test_parse_zone_boxes_normalizes_corners_and_requires_four_numbers(spark):
    zones_df = frame(
        spark,
        "rectangle string",
        [("2,0, 0,3,extra",), ("1,0,NaN,2",), ("1,2,3",), (None,)],
    )
    assert collect_sorted_tuples(records.parse_zone_boxes(zones_df)) == [
        ("2,0, 0,3,extra", 0, 0, 2, 3)
    ]


def test_parse_timestamp_preserves_wall_clock_time(spark):
    valid_times = [
        "2012-01-04 12:30:00",
        " 2012-03-11 02:30:00 ",
        "0001-01-01 00:00:00",
    ]
    parsed = evaluate(
        spark,
        text.parse_timestamp("value").cast("string"),
        *valid_times,
        *awkward.EDGE_CASE_TIMES[:11],
    )
    assert parsed == [value.strip() for value in valid_times] + [None] * 11


def test_calendar_arithmetic_ignores_daylight_saving(spark):
    dst_gap_time = F.expr("TIMESTAMP_NTZ '2012-03-11 02:30:00.000001'")
    expressions = [
        clock.hour_start(dst_gap_time),
        clock.epoch_seconds(dst_gap_time),
        clock.hour_of_week(dst_gap_time),
        clock.hours_since(dst_gap_time, datetime(2012, 3, 10).date()),
        clock.week_start(dst_gap_time),
        clock.month_label(dst_gap_time),
    ]
    assert tuple(
        spark.range(1).select([expr.cast("string") for expr in expressions]).first()
    ) == (
        *("2012-03-11 02:00:00", "1331433000.000001"),
        *("146", "26", "2012-03-05", "2012-03"),
    )


def test_exact_decimal_rounds_without_float_conversion(spark):
    rounded = evaluate(
        spark,
        text.exact_decimal("value"),
        "-73.968414306640625",
        " 5e-15 ",
        "1e-999999999",
        "0e99",
    )
    assert rounded == [Decimal("-73.96841430664063"), Decimal("1e-14"), 0, 0]


def test_sql_functions_match_python_api(spark):
    register_functions(spark)
    df = frame(
        spark, "pickup_point string", [(point,) for point in awkward.EDGE_CASE_POINTS]
    )
    sql_df = df.selectExpr(
        "pickup_point", "parse_point(pickup_point).x", "parse_point(pickup_point).y"
    )
    assert collect_sorted_tuples(sql_df) == collect_sorted_tuples(
        records.parse_trip_locations(df, "null")
    )
    timestamp_exprs = [F.expr("parse_timestamp(value)"), text.parse_timestamp("value")]
    assert all(
        evaluate(
            spark,
            timestamp_exprs[0].eqNullSafe(timestamp_exprs[1]),
            *awkward.EDGE_CASE_TIMES,
        )
    )


def test_sql_functions_on_literals(spark):
    register_functions(spark)
    row = spark.sql(
        """SELECT
        cell_x('(-73.991957,40.51)'), cell_y('(-73.991957,40.51)'), cell_z('2009-01-04 13:52:00'),
        rect_contains('2,2,0,0', '(0,1)'), rect_contains('0,0,2,2', '2.1,1'), rect_contains('1,0,NaN,2', '5,1'),
        cells_adjacent(1, 1, 1, 2, 0, 1), cells_adjacent(1, 1, NULL, 9, 9, 9), make_point(1.5, 2),
        round(gi_star(100, 2, 3, 102951, 27), 6), gi_star(1, 1, 0, 100, 27), trim(' (a) ')"""
    ).first()
    assert tuple(row) == (
        -7400,
        4050,
        4,
        True,
        False,
        None,
        True,
        None,
        (1.5, 2.0),
        2.951274,
        None,
        "(a)",
    )
