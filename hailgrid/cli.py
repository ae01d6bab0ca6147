"""Command-line interface. Run ``python -m hailgrid``, or pass this package's ``__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hailgrid.plans import catalog
from hailgrid.plans.hot_spot_runs import ANALYSES, parse_requests, run_analyses
from hailgrid.plans.ingest import clean_export
from hailgrid.plans.layers import landmark_centres
from hailgrid.plans.study_runs import (
    MAP_NAME,
    SVG_MAP_NAME,
    run_colocation_study,
    run_export_study,
)
from hailgrid.sources import tables
from hailgrid.sources.delimited import CSV_DIALECT
from hailgrid.streaming.alerts import DemandSurges, LandmarkBursts
from hailgrid.streaming.counts import BusiestLocations, LiveHotCells, ZoneHourlyCounts
from hailgrid.streaming.ingest import TripFileIngest, line_stream
from hailgrid.streaming.job import trip_stream

# Maps each streaming job name to (job class, stream reader, static table loader or None).
STREAM_JOBS = {
    "ingest": (TripFileIngest, line_stream, None),
    "zone-counts": (ZoneHourlyCounts, trip_stream, tables.zone_lines),
    "hot-cells": (LiveHotCells, trip_stream, None),
    "busiest": (BusiestLocations, trip_stream, None),
    "surges": (DemandSurges, trip_stream, None),
    "bursts": (LandmarkBursts, trip_stream, landmark_centres),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, or in a new one. Usage errors are reported before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    options.handler(parser, options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hailgrid", description="Spatial analyses of taxi pickups."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(name: str, handler) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(handler=handler)
        return command_parser

    usages = "; ".join(
        " ".join([name, *map(str.upper, job.inputs)]) for name, job in ANALYSES.items()
    )
    analyze = add_command("analyze", _analyze)
    analyze.add_argument(
        "output_base", help="analysis i, from 0, is written to this path followed by i"
    )
    analyze.add_argument("requests", nargs="+", help=f"any number of: {usages}")

    study = add_command("study", _run_study)
    export_study = add_command("export-study", _run_study_from_export)
    study.add_argument("points", help="headerless lon,lat files")
    export_study.add_argument("export", help="the files of the raw export")
    for subparser, map_name in ((study, MAP_NAME), (export_study, SVG_MAP_NAME)):
        subparser.add_argument("landmarks", help="a folder of shapefiles")
        subparser.add_argument("output", help="the folder for the map and the report")
        subparser.add_argument(
            "--map",
            default=map_name,
            help="the map's file name, .png or .svg (default: %(default)s)",
        )
    for subparser in (analyze, study, export_study):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="stop on unreadable input instead of dropping it",
        )

    clean = add_command("clean", _clean_export)
    clean.add_argument("export", help="the files of the raw export")
    clean.add_argument("output", help="a new folder for headerless lon,lat files")

    add_command("list", _list_analyses)

    run = add_command("run", _run_analysis)
    run.add_argument("name", help="an analysis from 'hailgrid list'")
    run.add_argument("data_dir", help="the folder of Parquet tables")
    run.add_argument(
        "--result",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    run.add_argument(
        "--output", help="where an analysis that stores tables or tiles keeps them"
    )

    stream = add_command("stream", _run_stream_job)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("inbox", help="the folder in which files arrive")
    stream.add_argument(
        "folder", help="the job's checkpoint and tables; give the same one to resume"
    )
    stream.add_argument(
        "--data-dir",
        help="the folder of Parquet tables, for jobs that need zones or landmarks",
    )
    mode_group = stream.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running with a batch at this interval, such as '1 minute'"
    )
    mode_group.add_argument(
        "--close",
        action="store_true",
        help="the feed has ended: also assess its last hours",
    )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("hailgrid").getOrCreate()


def _analyze(parser: ArgumentParser, options: Namespace) -> None:
    """Run a list of hot-zone and hot-cell analyses over trip files."""
    try:
        parse_requests(options.requests)
    except ValueError as error:
        parser.error(str(error))
    reports = run_analyses(
        _get_spark_session(),
        options.output_base,
        options.requests,
        "error" if options.strict else "drop",
    )
    for index, report in enumerate(reports):
        print(f"{options.output_base}{index}: {report.count()} lines")


def _run_study(parser: ArgumentParser, options: Namespace) -> None:
    """Draw the landmark heat map, then write the co-location report."""
    on_invalid = "error" if options.strict else "drop"
    run_colocation_study(
        _get_spark_session(),
        options.points,
        options.landmarks,
        options.output,
        on_invalid,
        options.map,
    ).show()


def _run_study_from_export(parser: ArgumentParser, options: Namespace) -> None:
    """Clean a raw trip export, draw its landmark heat map, then write its co-location report."""
    on_invalid = "error" if options.strict else "drop"
    run_export_study(
        _get_spark_session(),
        options.export,
        options.landmarks,
        options.output,
        on_invalid,
        options.map,
    ).show()


def _clean_export(parser: ArgumentParser, options: Namespace) -> None:
    """Cut a raw trip export down to its pickup coordinates, without header lines."""
    cleaned = clean_export(_get_spark_session(), options.export)
    cleaned.points.write.csv(options.output, **CSV_DIALECT)
    print(
        f"{options.output}: {cleaned.rows} lines, without {cleaned.headers} header lines"
    )


def _list_analyses(parser: ArgumentParser, options: Namespace) -> None:
    """Show the ready-made analyses and what each gives."""
    for name, analysis in catalog.discover_analyses().items():
        print(f"{name}\n    {analysis.__doc__.splitlines()[0].replace('``', '')}")


def _run_analysis(parser: ArgumentParser, options: Namespace) -> None:
    """Run one ready-made analysis over a data folder."""
    analysis = catalog.discover_analyses().get(options.name)
    if analysis is None:
        parser.error(f"Unknown analysis {options.name!r}; see 'hailgrid list'")
    if options.output and "output" not in inspect.signature(analysis).parameters:
        parser.error(f"{options.name} stores nothing but its result; use --result")
    result_df = analysis(
        _get_spark_session(),
        options.data_dir,
        **({"output": options.output} if options.output else {}),
    )
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


def _run_stream_job(parser: ArgumentParser, options: Namespace) -> None:
    """Bring a streaming job up to date with its inbox, or keep it running."""
    job_class, read_stream, load_static = STREAM_JOBS[options.job]
    if load_static and not options.data_dir:
        parser.error(f"{options.job} needs --data-dir")
    spark = _get_spark_session()
    job = job_class(
        spark,
        options.folder,
        *([load_static(spark, options.data_dir)] if load_static else []),
    )
    job.start(read_stream(spark, options.inbox), options.every).awaitTermination()
    (job.close() if options.close else job.result()).show()
