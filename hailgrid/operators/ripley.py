"""Ripley's K and L functions (Ripley, 1977) for measuring the clustering of points around centres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.planar import Box
from hailgrid.functions.statistics import Number, colocation_status, ripley_k, ripley_l
from hailgrid.operators.distance import (
    join_within_distance,
    pairs_by_radius,
    ring_counts,
    ring_index,
)
from hailgrid.operators.extents import compute_point_extent


def generate_radii(
    box: Box, steps: int = 10, max_fraction: float = 0.01
) -> list[float]:
    """Return evenly spaced radii up to ``max_fraction`` of the box's longer side."""
    return [
        step * box.longer_side / (steps / max_fraction) for step in range(1, steps + 1)
    ]


def add_ripley_statistics(
    counts: DataFrame, area: Number, centres: Number, points: Number
) -> DataFrame:
    """Add ``observed_k``, ``observed_l``, ``difference`` (``observed_l - distance_m``) and ``status`` columns."""
    return (
        counts.withColumn("observed_k", ripley_k("pairs", area, centres, points))
        .withColumn("observed_l", ripley_l("observed_k"))
        .selectExpr("*", "observed_l - distance_m AS difference")
        .withColumn("status", colocation_status("observed_l", "distance_m"))
    )


def colocation(
    points: DataFrame,
    centres: DataFrame,
    radii: Sequence[float] | None = None,
    study_area: Box | None = None,
) -> DataFrame:
    """Compute cross-K and cross-L for ``x, y`` points around ``cx, cy`` centres.

    Returns one row per radius, or no rows if either input is empty. By default, the area and the ten radii are
    derived from the points' bounding box, so a single GPS outlier inflates both, and centres outside the box are
    still counted. Passing ``study_area`` overrides the bounding box and filters both inputs to it. No edge
    correction is applied. Both inputs are scanned multiple times.
    """
    if study_area is not None:
        points = points.filter(study_area.holds())
        centres = centres.filter(study_area.holds("cx", "cy"))
    extent = compute_point_extent(points)
    centre_count = centres.count()
    box = study_area or extent.box
    radii = sorted(radii) if radii else generate_radii(box)
    counts = pairs_by_radius(ring_counts(points, centres, radii), radii)
    return add_ripley_statistics(counts, box.area, centre_count, extent.rows).filter(
        lit(centre_count * extent.rows > 0)
    )


def compute_edge_corrected_l(
    points: DataFrame, centres: DataFrame, study_area: Box
) -> DataFrame:
    """Compute cross-L for points and centres in ``study_area``, with and without Ripley's isotropic edge correction.

    Each pair defines a circle around its centre through its point, and is weighted by the inverse of the fraction of
    that circumference inside the area. Only centres near the boundary have weights above 1, so only their excess
    weight is summed pair by pair. Returns no rows if either input is empty.
    """
    radii, (xmin, ymin, xmax, ymax) = generate_radii(study_area), map(
        sql_double, study_area
    )
    edge_distances = [f"cx - {xmin}", f"cy - {ymin}", f"{xmax} - cx", f"{ymax} - cy"]
    # Half-angle of the arc clipped by each edge. Adjacent edges' arcs overlap when the circle contains a corner.
    half_angles = [
        f"if({distance} < distance_m, acos(({distance}) / distance_m), 0)"
        for distance in edge_distances
    ]
    inside_angle = " + ".join(
        f"greatest(pi() / 2 - {half_angles[edge - 1]} - {angle}, 0)"
        for edge, angle in enumerate(half_angles)
    )
    boundary_centres = (
        centres.filter(f"least({', '.join(edge_distances)}) < {sql_double(radii[-1])}")
        .groupBy("cx", "cy")
        .count()
    )
    excess_weights = (
        join_within_distance(points, boundary_centres, radii[-1])
        .groupBy(ring_index(radii).alias("ring"))
        .agg(
            expr(f"sum(count * greatest(2 * pi() / ({inside_angle}) - 1, 0)) AS pairs")
        )
    )
    normalization_args = study_area.area, centres.count(), points.count()
    return (
        pairs_by_radius(ring_counts(points, centres, radii), radii)
        .join(
            pairs_by_radius(excess_weights, radii).selectExpr(
                "step", "pairs AS surplus"
            ),
            "step",
        )
        .selectExpr("* EXCEPT (surplus)", "pairs + surplus AS weighted_pairs")
        .withColumn("observed_l", ripley_l(ripley_k("pairs", *normalization_args)))
        .withColumn(
            "corrected_l", ripley_l(ripley_k("weighted_pairs", *normalization_args))
        )
        .withColumn("status", colocation_status("corrected_l", "distance_m"))
        .filter(lit(all(normalization_args)))
    )


def run_toroidal_shift_test(
    points: DataFrame, centres: DataFrame, num_patterns: int = 20, stride: int = 7
) -> DataFrame:
    """Compare observed pair counts with those for toroidally shifted copies of the centres.

    The points' bounding box is treated as a torus (Lotwick and Silverman, 1982). Copy ``j`` is shifted east by
    ``j / num_patterns`` of the width and north by ``stride`` times that fraction of the height. ``p_value`` is the
    fraction of all patterns, including the observed one, with at least the observed number of ``pairs``.
    Returns no rows if the bounding box has zero area.
    """
    box = compute_point_extent(points).box
    radii = generate_radii(box)

    def build_shift_sql(
        axis: str, start: float, length: float, shift_steps: str
    ) -> str:
        start = sql_double(start)
        length = sql_double(length or 1.0)
        wrapped = f"{start} + ({axis} - {start} + {length} * ({shift_steps}) / {num_patterns}) % {length}"
        return f"if(pattern = 0, {axis}, {wrapped}) AS {axis}"

    shifted_centres = (
        centres.filter(box.holds("cx", "cy"))
        .selectExpr(
            "cx", "cy", f"explode(sequence(0L, {num_patterns - 1}L)) AS pattern"
        )
        .selectExpr(
            "pattern",
            build_shift_sql("cx", box.xmin, box.width, "pattern"),
            build_shift_sql(
                "cy", box.ymin, box.height, f"{stride} * pattern % {num_patterns}"
            ),
        )
    )
    all_patterns = points.sparkSession.range(num_patterns).toDF("pattern")
    return (
        pairs_by_radius(
            ring_counts(points, shifted_centres, radii, by=["pattern"]),
            radii,
            all_patterns,
        )
        .groupBy("step", "distance_m")
        .agg(
            expr("max(pairs) FILTER (WHERE pattern = 0) AS observed"),
            expr("collect_list(pairs) FILTER (WHERE pattern > 0) AS shifted"),
        )
        .selectExpr(
            "step",
            "distance_m",
            "observed AS pairs",
            "array_min(shifted) AS shifted_min",
            "array_max(shifted) AS shifted_max",
            f"(1 + size(filter(shifted, count -> count >= observed))) / {num_patterns} AS p_value",
        )
        .filter(lit(box.area > 0))
    )
