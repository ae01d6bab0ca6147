"""Balanced spatial partitioning for stored tables: compact regions with similar point counts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.planar import BOX_COLUMNS, Box, point_bounds
from hailgrid.workspace import create_small_df

_REGION_FIELDS = "region_id int, xmin double, ymin double, xmax double, ymax double"


@dataclass(frozen=True)
class Layout:
    """Vertical strips bounded by ``x_edges``, each split into regions at its own ``y_edges``.

    Lower bounds are inclusive. Upper bounds are exclusive, except on the boundary of the overall envelope.
    """

    x_edges: Sequence[float]
    y_edges: Sequence[Sequence[float]]

    @property
    def boxes(self) -> list[Box]:
        """The bounding boxes of the regions, ordered by region id."""
        return [
            Box(west, south, east, north)
            for (west, east), edges in zip(pairwise(self.x_edges), self.y_edges)
            for south, north in pairwise(edges)
        ]

    def regions(self, spark: SparkSession) -> DataFrame:
        """Return the ``region_id`` and bounding box of every region."""
        return create_small_df(
            spark,
            [(region_id, *box) for region_id, box in enumerate(self.boxes)],
            _REGION_FIELDS,
        )

    def region_of(self, x: str = "x", y: str = "y") -> Column:
        """Return the id of the region containing a point."""
        branches, first_id = [], 0
        for strip, edges in enumerate(self.y_edges):
            branches.append(
                f"WHEN {strip} THEN {first_id} + {_bin_index_sql(y, edges)}"
            )
            first_id += len(edges) - 1
        return expr(
            f"CASE {_bin_index_sql(x, self.x_edges)} {' '.join(branches)} END"
            if branches
            else "0"
        )

    def distribute(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every region its box intersects, replacing the box with the region's id and box."""
        entries = ", ".join(
            f"({region_id}, {', '.join(map(sql_double, box))})"
            for region_id, box in enumerate(self.boxes)
        )
        regions = f"CAST(array({entries}) AS array<struct<{_REGION_FIELDS}>>)"
        intersects = (
            "r.xmin <= xmax AND xmin <= r.xmax AND r.ymin <= ymax AND ymin <= r.ymax"
        )
        return df.selectExpr(
            f"* EXCEPT ({', '.join(BOX_COLUMNS)})",
            f"inline(filter({regions}, r -> {intersects}))",
        )


def balanced_layout(
    points: DataFrame, x: str = "x", y: str = "y", num_bins: int = 8
) -> Layout:
    """Split the points' envelope into at most ``num_bins ** 2`` regions at approximate quantiles, in two passes.

    Equal coordinates fall in the same bin, so a region may exceed its target size by the number of rows that
    share a coordinate.
    """
    if num_bins < 2:
        raise ValueError("A layout needs at least two parts along each axis")
    probabilities = [i / num_bins for i in range(1, num_bins)]
    stats = points.agg(
        percentile_approx(x, probabilities).alias("cuts"), *point_bounds(x, y)
    ).first()
    if stats.cuts is None:
        return Layout([], [])
    x_edges = _bin_edges(stats.xmin, stats.cuts, stats.xmax)
    strips = points.groupBy(expr(f"{_bin_index_sql(x, x_edges)} AS strip"))
    y_quantiles = dict(strips.agg(percentile_approx(y, probabilities)).collect())
    y_edges = [
        _bin_edges(stats.ymin, y_quantiles.get(strip, []), stats.ymax)
        for strip in range(len(x_edges) - 1)
    ]
    return Layout(x_edges, y_edges)


def _bin_edges(low: float, splits: Iterable[float], high: float) -> list[float]:
    return [low, *sorted({split for split in splits if low < split < high}), high]


def _bin_index_sql(value: str, edges: Sequence[float]) -> str:
    """Build a SQL expression for the zero-based index of the bin containing ``value``."""
    return " + ".join(
        ["int(0)", *(f"int({value} >= {sql_double(edge)})" for edge in edges[1:-1])]
    )
