"""End-to-end co-location study: read point files and a shapefile folder, write a map image and a CSV report."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hailgrid.functions.earth import to_web_mercator
from hailgrid.functions.shapes import is_valid_shape
from hailgrid.operators.extents import (
    Extent,
    compute_point_extent,
    compute_shape_extent,
)
from hailgrid.operators.geometry import shape_centroids, projected_polygons
from hailgrid.operators.raster import Canvas, build_landmark_map
from hailgrid.operators.ripley import colocation
from hailgrid.plans.ingest import clean_export
from hailgrid.sources import delimited, images, records, shapefile
from hailgrid.sources.folders import Folder
from hailgrid.sources.records import OnInvalid
from hailgrid.workspace import materialize, scratch_scope, create_small_df

# Maps each report column to its CSV header name.
REPORT_HEADERS = {
    "distance_m": "distance(meter)",
    "observed_l": "observedL",
    "difference": "difference",
    "status": "coLocationStatus",
}

MAP_NAME = "colocation_map.png"
SVG_MAP_NAME = "colocation_map.svg"
REPORT_NAME = "colocation_report"
_IMAGE_WRITERS = {"png": images.write_png, "svg": images.write_svg}
_SUMMARY_SCHEMA = (
    "output_name string, landmarks bigint, points bigint, xmin double, ymin double, xmax double, ymax double, "
    "colocated_radii int"
)
_STAGES_SCHEMA = "stage string, rows_used bigint, rows_dropped bigint, landmarks bigint, pairs bigint, colocated_radii int"


class Study:
    """Pickups and landmarks, parsed and projected once for reuse across maps and reports."""

    def __init__(
        self,
        coordinates: DataFrame,
        shapefile_folder: str,
        on_invalid: OnInvalid = "drop",
    ):
        """``coordinates`` has the longitude in ``x`` and the latitude in ``y``, as strings or numbers.

        Unparseable points and invalid shapefile sets are dropped, or raise an error if ``on_invalid`` is "error".
        """
        shapefiles = shapefile.Shapefiles(
            shapefile.read_folder(coordinates.sparkSession, shapefile_folder)
        )
        shapefiles.check(on_invalid)
        self.landmarks = materialize(
            shapefiles.geometries()
            .filter(is_valid_shape())
            .select("geom_type", "pieces")
        )
        self.polygons = projected_polygons(self.landmarks)
        raw_coords = coordinates.selectExpr("string(x) AS x", "string(y) AS y")
        parsed_coords = records.parse_decimal_coordinates(
            raw_coords, "x", "y", on_invalid
        ).selectExpr("double(lon) AS lon", "double(lat) AS lat")
        self.points = parsed_coords.withColumns(to_web_mercator()).select("x", "y")
        if on_invalid == "error":
            self.store_points()

    @classmethod
    def of_point_files(
        cls,
        spark: SparkSession,
        points_path: str,
        shapefile_folder: str,
        on_invalid: OnInvalid = "drop",
    ) -> Study:
        """Create a study from headerless two-column point files."""
        return cls(
            delimited.read_points(spark, points_path), shapefile_folder, on_invalid
        )

    @classmethod
    def of_export(
        cls,
        spark: SparkSession,
        export_path: str,
        shapefile_folder: str,
        on_invalid: OnInvalid = "drop",
    ) -> Study:
        """Create a study from the pickups in the raw trip export."""
        return cls(
            delimited.read_export_points(spark, export_path),
            shapefile_folder,
            on_invalid,
        )

    def store_points(self) -> None:
        """Materialize the parsed points for reuse. Not needed for a map alone, which reads them only once."""
        self.points = materialize(self.points)

    def points_in_view(self) -> int:
        """Count the points inside the map viewport."""
        return (
            self.points.filter(self.viewport.box.holds()).count()
            if self.viewport.rows
            else 0
        )

    @cached_property
    def viewport(self) -> Extent:
        """The map viewport, defined by the extent of the landmark polygons."""
        return compute_shape_extent(self.polygons)

    def write_map(
        self, folder: str, filename: str = MAP_NAME, size: int = 1000
    ) -> DataFrame:
        """Render the heat map with green landmark outlines to a ``.png`` or ``.svg`` file and return its pixels."""
        image_format = filename.rpartition(".")[2].lower()
        if image_format not in _IMAGE_WRITERS:
            raise ValueError(
                f"The name of a map must end in .png or .svg, unlike {filename!r}"
            )
        pixels = materialize(
            build_landmark_map(
                self.points, self.polygons, Canvas(self.viewport.box, size, size)
            )
        )
        _IMAGE_WRITERS[image_format](pixels, size, size, folder, filename)
        return pixels

    def write_report(self, output: str) -> DataFrame:
        """Write Ripley's L around the landmark centroids at ten radii as CSV and return it with the pair counts."""
        self.store_points()
        statistics = colocation(
            self.points, materialize(shape_centroids(self.landmarks))
        )
        report = materialize(
            statistics.select(
                "step", "distance_m", "pairs", "observed_l", "difference", "status"
            )
        )
        write_colocation_csv(report, output)
        return report

    def write_all(self, folder: Folder, map_name: str) -> DataFrame:
        """Write the map, the report and then a ``_SUCCESS`` marker. Return the report."""
        self.store_points()
        self.write_map(folder.path, map_name)
        report = self.write_report(f"{folder.path}/{REPORT_NAME}")
        folder.publish_text("_SUCCESS")
        return report


def write_colocation_csv(statistics: DataFrame, output: str) -> DataFrame:
    """Write the result of ``ripley.colocation`` as a CSV report with a header, then read it back."""
    delimited.write_report(
        statistics,
        output,
        ["step"],
        list(REPORT_HEADERS),
        header=list(REPORT_HEADERS.values()),
    )
    schema = statistics.select(*REPORT_HEADERS).schema.toNullable().toDDL()
    return delimited.read_report(statistics.sparkSession, output, schema, header=True)


def run_colocation_study(
    spark: SparkSession,
    points_path: str,
    shapefile_folder: str,
    output: str,
    on_invalid: OnInvalid = "drop",
    map_name: str = MAP_NAME,
) -> DataFrame:
    """Write the map, the report and then a ``_SUCCESS`` marker to ``output``.

    Return one summary row each for the map and the report. The folder must not contain a previous study.
    """

    def get_bounds(extent: Extent) -> tuple:
        return extent.box if extent.rows else (None,) * 4

    folder = _require_unused_folder(spark, output)
    with scratch_scope():
        study = Study.of_point_files(spark, points_path, shapefile_folder, on_invalid)
        colocated_count = (
            study.write_all(folder, map_name).filter("status = 'Co-located'").count()
        )
        viewport = study.viewport
        point_extent = compute_point_extent(study.points)
        summary = [
            ("map", viewport.rows, study.points_in_view(), *get_bounds(viewport), None),
            (
                "report",
                study.landmarks.count(),
                point_extent.rows,
                *get_bounds(point_extent),
                colocated_count,
            ),
        ]
    return create_small_df(spark, summary, _SUMMARY_SCHEMA)


def run_export_study(
    spark: SparkSession,
    export_path: str,
    shapefile_folder: str,
    output: str,
    on_invalid: OnInvalid = "drop",
    map_name: str = SVG_MAP_NAME,
) -> DataFrame:
    """Clean a raw trip export, analyze it as in ``run_colocation_study``, and return metrics for each ``stage``.

    ``rows_dropped`` is relative to the export's line count, and ``pairs`` counts the pairs within the maximum radius.
    """
    folder = _require_unused_folder(spark, output)
    with scratch_scope():
        cleaned = clean_export(spark, export_path)
        study = Study(cleaned.points, shapefile_folder, on_invalid)
        metric_exprs = ["coalesce(max(pairs), 0)", "count_if(status = 'Co-located')"]
        report_metrics = (
            study.write_all(folder, map_name).selectExpr(*metric_exprs).first()
        )
        stages = [
            ("clean", cleaned.rows, None, None, None),
            ("map", study.points_in_view(), study.viewport.rows, None, None),
            ("report", study.points.count(), study.landmarks.count(), *report_metrics),
        ]
    rows = [
        (stage, rows_used, cleaned.rows + cleaned.headers - rows_used, *rest)
        for stage, rows_used, *rest in stages
    ]
    return create_small_df(spark, rows, _STAGES_SCHEMA)


def _require_unused_folder(spark: SparkSession, output: str) -> Folder:
    folder = Folder(spark, output)
    if folder.exists(REPORT_NAME) or folder.exists("_SUCCESS"):
        raise FileExistsError(f"{output} already holds a study")
    return folder
