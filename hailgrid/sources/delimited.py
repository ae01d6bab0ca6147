"""Readers and writers for delimited feed files and reports.

Every reader uses an explicit schema to avoid a schema inference job. Feed columns are read as strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from hailgrid.workspace import materialize

TRIP_FIELDS = (
    "vendor",
    "pickup_time",
    "dropoff_time",
    "passengers",
    "miles",
    "pickup_point",
    "dropoff_point",
    "payment",
    "fare",
)
EXPORT_FIELDS = tuple(f"c{index}" for index in range(11))

# Use standard CSV quoting and preserve whitespace so that strings round-trip unchanged.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The CSV reader fails the whole job if any line has more fields than this, e.g. when line breaks are missing.
_MAX_FIELDS = 1_000_000


def _text_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in fields)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``;``-separated trips. Quoting is disabled, and missing fields are null."""
    return spark.read.csv(
        path,
        schema=_text_schema(TRIP_FIELDS),
        sep=";",
        quote="",
        maxColumns=_MAX_FIELDS,
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone file with one ``rectangle`` per line."""
    return spark.read.text(path).toDF("rectangle")


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV points, where ``x`` is the longitude and ``y`` the latitude."""
    return spark.read.csv(
        path, schema="x string, y string", maxColumns=_MAX_FIELDS, **CSV_DIALECT
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide CSV export as columns ``c0`` to ``c10``, including header rows."""
    schema = _text_schema(EXPORT_FIELDS)
    return spark.read.csv(
        path,
        schema=schema,
        recursiveFileLookup=True,
        maxColumns=_MAX_FIELDS,
        **CSV_DIALECT,
    )


def first_line(scan_df: DataFrame, columns: Sequence[str]) -> tuple | None:
    """Return ``columns`` from the first line of a file scan, in file name order, or None if all files are empty."""
    for uri in sorted(scan_df.inputFiles()):
        # File metadata uses a single slash in local URIs. Together, the two filters prune the scan to one block.
        file_filter = col("_metadata.file_path").isin(uri, uri.replace(":///", ":/", 1))
        first_row = (
            scan_df.filter(file_filter)
            .filter("_metadata.file_block_start = 0")
            .select(*columns)
            .first()
        )
        if first_row is not None:
            return tuple(first_row)
    return None


def is_header(df: DataFrame, header: Sequence[str | None] | None) -> Column:
    """Return a predicate matching rows that equal ``header`` in every column, using null-safe equality."""
    if header is None:
        return lit(False)
    header_cols = [
        lit(value).cast("string").alias(name)
        for name, value in zip(df.columns, header, strict=True)
    ]
    return struct(*df.columns).eqNullSafe(struct(*header_cols))


def drop_header_rows(df: DataFrame, header: Sequence[str | None] | None) -> DataFrame:
    """Filter out every row that matches ``header`` (see ``is_header``)."""
    return df.filter(~is_header(df, header))


def read_export_points(
    spark: SparkSession, path: str, header: Sequence[str] | None = None
) -> DataFrame:
    """Read the export's pickup coordinates as string columns ``x, y``, excluding header rows.

    By default, the header is inferred from those two fields of the first line. If the files may have no header,
    pass the two column names as ``header``; otherwise the first point and its duplicates would be dropped.
    """
    export_df = read_export(spark, path)
    points_df = export_df.selectExpr("c5 AS x", "c6 AS y")
    return drop_header_rows(points_df, header or first_line(export_df, ["c5", "c6"]))


def write_report(
    df: DataFrame,
    path: str,
    sort_columns: Sequence[str],
    columns: Sequence[str],
    mode: str = "error",
    header: Sequence[str] | None = None,
) -> None:
    """Write an aggregated result as a folder with one CSV file, sorted by ``sort_columns``.

    The result is materialized before writing to ``path``, so a failed run neither destroys an earlier report nor
    leaves an empty folder that could be mistaken for one. The single write task only handles the final rows. With
    ``mode="ignore"`` an existing folder is left unchanged.
    """
    report_df = (
        materialize(df)
        .coalesce(1)
        .sortWithinPartitions(*sort_columns)
        .select(*columns)
        .toDF(*(header or columns))
    )
    report_df.write.csv(path, mode=mode, header=header is not None, **CSV_DIALECT)


def read_report(
    spark: SparkSession, path: str, schema: str, header: bool = False
) -> DataFrame:
    """Read a report written by ``write_report`` and add a 1-based ``line_no``."""
    # With multiLine enabled, Spark never splits the file, so its rows are numbered in file order.
    report_df = spark.read.csv(
        path, schema=schema, header=header, multiLine=True, **CSV_DIALECT
    )
    return report_df.selectExpr(
        "int(monotonically_increasing_id() + 1) AS line_no", "*"
    )


def write_points(points_df: DataFrame, path: str) -> None:
    """Write ``lon, lat`` as headerless CSV files."""
    points_df.select("lon", "lat").write.csv(path)
