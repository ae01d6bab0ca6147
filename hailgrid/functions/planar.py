"""Planar geometry for points, bounding boxes and grid cells."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, signum, struct, when

from hailgrid.functions.expressions import ColumnOrName, column, sql_double

BOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")


class Box(NamedTuple):
    """A bounding box with inclusive bounds, such as a study area or the envelope of a layer."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    @property
    def width(self) -> float:
        return self.xmax - self.xmin

    @property
    def height(self) -> float:
        return self.ymax - self.ymin

    @property
    def longer_side(self) -> float:
        return max(self.width, self.height)

    @property
    def area(self) -> float:
        return self.width * self.height

    def holds(self, x: str = "x", y: str = "y") -> Column:
        """Check whether the box contains the point in the named columns, boundary included."""
        xmin, ymin, xmax, ymax = map(sql_double, self)
        return F.expr(
            f"{x} >= {xmin} AND {x} <= {xmax} AND {y} >= {ymin} AND {y} <= {ymax}"
        )


def make_point(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Build a ``struct<x, y>`` of doubles from two numeric columns; null if either is null."""
    x = column(x).cast("double")
    y = column(y).cast("double")
    return when(x.isNotNull() & y.isNotNull(), struct(x.alias("x"), y.alias("y")))


def rect_contains(
    corners: Sequence[ColumnOrName | float], x: ColumnOrName, y: ColumnOrName
) -> Column:
    """Check whether the rectangle ``x1, y1, x2, y2`` (corners in any order) contains a point, boundary included."""
    x1, y1, x2, y2, x, y = map(column, (*corners, x, y))
    x_sign_product = signum(x1 - x) * signum(x2 - x)
    y_sign_product = signum(y1 - y) * signum(y2 - y)
    return (x_sign_product <= 0) & (y_sign_product <= 0)


def cell_index(value: ColumnOrName, step: float) -> Column:
    """Return ``floor(value / step)`` in double precision. With a 0.01 step, rounding error puts 40.51 in cell 4050."""
    return floor(column(value) / float(step)).cast("int")


def cells_adjacent(
    cell_a: Sequence[ColumnOrName | int], cell_b: Sequence[ColumnOrName | int]
) -> Column:
    """Check whether two cells differ by at most 1 on every axis; null if any index is null."""
    out_of_range_flags = [
        (F.abs(column(a).cast("long") - column(b)) > 1).cast("int")
        for a, b in zip(cell_a, cell_b)
    ]
    return reduce(operator.add, out_of_range_flags) == 0


def distance(x1: str = "x", y1: str = "y", x2: str = "cx", y2: str = "cy") -> Column:
    """Compute the Euclidean distance between the points in the named columns."""
    return F.expr(
        f"sqrt(({x1} - {x2}) * ({x1} - {x2}) + ({y1} - {y2}) * ({y1} - {y2}))"
    )


def min_distance_to_box() -> Column:
    """Compute the distance from ``cx, cy`` to the closest point of the box ``xmin, ymin, xmax, ymax``."""
    return distance(
        "least(greatest(cx, xmin), xmax)", "least(greatest(cy, ymin), ymax)"
    )


def max_distance_to_box() -> Column:
    """Compute the distance from ``cx, cy`` to the farthest corner of the box ``xmin, ymin, xmax, ymax``."""
    return distance(
        "if(cx - xmin > xmax - cx, xmin, xmax)", "if(cy - ymin > ymax - cy, ymin, ymax)"
    )


def point_bounds(x: str = "x", y: str = "y") -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points."""
    agg_exprs = (f"min({x})", f"min({y})", f"max({x})", f"max({y})")
    return [F.expr(f"{expr} AS {name}") for expr, name in zip(agg_exprs, BOX_COLUMNS)]


def box_bounds() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of boxes."""
    agg_exprs = ("min(xmin)", "min(ymin)", "max(xmax)", "max(ymax)")
    return [F.expr(f"{expr} AS {name}") for expr, name in zip(agg_exprs, BOX_COLUMNS)]
