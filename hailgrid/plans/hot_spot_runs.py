"""Hot-zone and hot-cell jobs that read trip and zone files and write CSV reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hailgrid import city
from hailgrid.operators.grid import Grid, count_by_cell, neighbor_sums
from hailgrid.operators.hotspots import hotspot_sort_order
from hailgrid.operators.ranking import get_top_k_rows
from hailgrid.operators.zones import count_by_zone
from hailgrid.sources import delimited, records
from hailgrid.sources.folders import Folder
from hailgrid.sources.records import OnInvalid
from hailgrid.workspace import scratch_scope


def run_hot_zones(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output: str,
    on_invalid: OnInvalid = "drop",
) -> DataFrame:
    """Write ``rectangle,count`` for each zone with a pickup, sorted by rectangle string, and return the report.

    If ``output`` already exists, skip the write and return the existing report.
    """
    if not Folder(spark, output).exists():
        pickups = records.parse_trip_locations(
            delimited.read_trips(spark, trips_path).select("pickup_point"), on_invalid
        )
        zones = records.parse_zone_boxes(
            delimited.read_zones(spark, zones_path), on_invalid
        )
        with scratch_scope():
            zone_counts = count_by_zone(pickups, zones)
            delimited.write_report(
                zone_counts, output, ["rectangle"], ["rectangle", "count"], "ignore"
            )
    return delimited.read_report(spark, output, "rectangle string, count bigint")


def run_hot_cells(
    spark: SparkSession,
    trips_path: str,
    output: str,
    on_invalid: OnInvalid = "drop",
    grid: Grid = city.MONTH_GRID,
    k: int = 50,
) -> DataFrame:
    """Write ``x,y,z`` for the top ``k`` cells in descending Gi* order, and return the report.

    Any existing report at ``output`` is overwritten. The report omits scores, and Gi* increases monotonically with
    a cell's neighborhood sum, so cells are ranked by that sum in a single pass.
    """
    trips = delimited.read_trips(spark, trips_path).select(
        "pickup_time", "pickup_point"
    )
    cube = count_by_cell(
        records.parse_trip_times_and_locations(trips, on_invalid), grid
    )
    top_cells = get_top_k_rows(neighbor_sums(cube, grid), hotspot_sort_order(grid), k)
    with scratch_scope():
        delimited.write_report(
            top_cells, output, ["place"], list(grid.axes), "overwrite"
        )
    return delimited.read_report(
        spark, output, ", ".join(f"{axis} int" for axis in grid.axes)
    )


class Analysis(NamedTuple):
    """A job selectable by name: its entry point and the names of its required input paths."""

    run: Callable[..., DataFrame]
    inputs: tuple[str, ...]


ANALYSES = {
    "hotzoneanalysis": Analysis(run_hot_zones, ("trips", "zones")),
    "hotcellanalysis": Analysis(run_hot_cells, ("trips",)),
}


def parse_requests(args: Sequence[str]) -> list[tuple[Analysis, list[str]]]:
    """Parse ``name path... name path...`` into analyses and their input paths. Names are case-insensitive."""
    requests: list[tuple[str, list[str]]] = []
    for arg in args:
        if arg.lower() in ANALYSES:
            requests.append((arg.lower(), []))
        elif requests:
            requests[-1][1].append(arg)
        else:
            raise ValueError(
                f"Unknown analysis {arg!r}; choose from {', '.join(ANALYSES)}"
            )
    for name, paths in requests:
        if len(paths) != len(ANALYSES[name].inputs):
            expected_inputs = " and ".join(ANALYSES[name].inputs)
            raise ValueError(
                f"{name} must be followed by the path of {expected_inputs} and no unknown name, not by {paths}"
            )
    return [(ANALYSES[name], paths) for name, paths in requests]


def run_analyses(
    spark: SparkSession,
    output_prefix: str,
    args: Sequence[str],
    on_invalid: OnInvalid = "drop",
) -> list[DataFrame]:
    """Run the analyses, writing each to ``output_prefix`` plus its zero-based index, and return their reports.

    All requests are validated before the first analysis starts.
    """
    return [
        analysis.run(spark, *paths, f"{output_prefix}{index}", on_invalid)
        for index, (analysis, paths) in enumerate(parse_requests(args))
    ]
