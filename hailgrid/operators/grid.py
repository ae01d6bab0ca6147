"""Sparse grids of counts over space and time.

A *cube* is a DataFrame with one row per non-empty cell: the indexes ``x, y`` (and ``z`` if the grid has a time
axis) and a value. Missing cells are treated as 0. The grouping columns in ``by`` allow one DataFrame to hold
multiple cubes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hailgrid.functions import clock
from hailgrid.functions.expressions import sql_double
from hailgrid.functions.planar import Box, cell_index
from hailgrid.operators.lookup import parallelism


@dataclass(frozen=True)
class Axis:
    """An inclusive range of cell indexes from ``first`` to ``last``."""

    first: int
    last: int

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(f"An axis can't run from {self.first} back to {self.last}")

    @property
    def size(self) -> int:
        return self.last - self.first + 1


@dataclass(frozen=True)
class TimeAxis(Axis):
    """An axis whose ``index`` is derived from a timestamp. If ``wraps`` is set, the axis is cyclic."""

    index: Callable[[str], Column]
    wraps: bool = False

    def __post_init__(self):
        super().__post_init__()
        if self.wraps and self.size < 3:
            raise ValueError("An axis that wraps needs at least three cells")


DAY_OF_MONTH = TimeAxis(1, 31, clock.day_of_month)
DAY_OF_YEAR = TimeAxis(1, 366, clock.day_of_year)
HOUR_OF_WEEK = TimeAxis(0, 167, clock.hour_of_week, wraps=True)


@dataclass(frozen=True)
class Grid:
    """A grid of square cells, each ``step`` degrees wide, with an optional time axis."""

    step: float
    x: Axis
    y: Axis
    z: TimeAxis | None = None

    def over(self, time_axis: TimeAxis) -> Grid:
        """Return a copy of this grid with the given time axis."""
        return replace(self, z=time_axis)

    @property
    def axes(self) -> dict[str, Axis]:
        return {"x": self.x, "y": self.y} | ({"z": self.z} if self.z else {})

    @property
    def cells(self) -> int:
        return math.prod(axis.size for axis in self.axes.values())

    @property
    def full_block(self) -> int:
        """The neighbourhood size of an interior cell, including the cell itself."""
        return 3 ** len(self.axes)

    def holds(self) -> Column:
        """Return a predicate that checks whether a row's cell is within the grid bounds."""
        conditions = (
            f"{name} >= {axis.first} AND {name} <= {axis.last}"
            for name, axis in self.axes.items()
        )
        return expr(" AND ".join(conditions))

    def block_size(self) -> Column:
        """Return the neighbourhood size of a row's cell, which is smaller at the grid boundary."""
        spans = [
            (
                "3"
                if axis is self.z and axis.wraps
                else f"(1 + int({name} > {axis.first}) + int({name} < {axis.last}))"
            )
            for name, axis in self.axes.items()
        ]
        return expr(" * ".join(spans))


def assign_cells(
    points: DataFrame, grid: Grid, time_col: str = "pickup_ts"
) -> DataFrame:
    """Add the cell indexes of each ``lon, lat`` point, including points outside the grid."""
    indexes = {"x": cell_index("lon", grid.step), "y": cell_index("lat", grid.step)}
    return points.withColumns(
        indexes | ({"z": grid.z.index(time_col)} if grid.z else {})
    )


def points_on_grid(points: DataFrame, grid: Grid) -> DataFrame:
    """Filter to the points within the grid and add their cell indexes."""
    # The cell index determines membership, but only a filter on the raw coordinates enables data skipping
    # when scanning a typed table.
    edges = (grid.x.first - 1, grid.y.first - 1, grid.x.last + 2, grid.y.last + 2)
    padded_box = Box(*(index * grid.step for index in edges))
    return assign_cells(points.filter(padded_box.holds("lon", "lat")), grid).filter(
        grid.holds()
    )


def count_by_cell(points: DataFrame, grid: Grid, by: Sequence[str] = ()) -> DataFrame:
    """Count ``pickups`` per cell. With partial aggregation, each task shuffles at most one row per cell."""
    return (
        points_on_grid(points, grid)
        .groupBy(*by, *grid.axes)
        .agg(expr("count(*) AS pickups"))
    )


def cross_join_cells(groups: DataFrame, grid: Grid) -> DataFrame:
    """Cross join ``groups`` with every cell of the grid."""
    cells = groups
    for name, axis in grid.axes.items():
        cells = cells.selectExpr(
            "*", f"explode(sequence({axis.first}, {axis.last})) AS {name}"
        )
        if name == "x":
            cells = cells.repartition(parallelism(groups.sparkSession), *cells.columns)
    return cells


def fill_empty_cells(
    cube: DataFrame, grid: Grid, by: Sequence[str] = (), value: str = "pickups"
) -> DataFrame:
    """Densify the cube by adding a zero-valued row for every missing grid cell."""
    groups = (
        cube.select(*by).distinct()
        if by
        else cube.sparkSession.range(1, numPartitions=1).select()
    )
    zeros = cross_join_cells(groups, grid).selectExpr("*", f"0L AS {value}")
    return (
        cube.unionByName(zeros).groupBy(*by, *grid.axes).agg(F.sum(value).alias(value))
    )


def grid_moments(
    cube: DataFrame, grid: Grid, by: Sequence[str] = (), value: str = "pickups"
) -> DataFrame:
    """Compute ``grid_mean`` and population standard deviation ``grid_sd`` over all cells, including empty ones."""
    mean = f"coalesce(sum({value}), 0) / {sql_double(grid.cells)}"
    mean_square = (
        f"coalesce(sum(double({value}) * {value}), 0) / {sql_double(grid.cells)}"
    )
    return cube.groupBy(*by).agg(
        expr(f"{mean} AS grid_mean"),
        expr(f"sqrt(greatest({mean_square} - pow({mean}, 2), 0)) AS grid_sd"),
    )


def with_moments(
    df: DataFrame, moments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the result of ``grid_moments`` to every row."""
    if by:
        return df.join(moments, list(by))
    moments_struct = moments.selectExpr("struct(grid_mean, grid_sd)").scalar()
    return df.withColumn("_moments", moments_struct).selectExpr(
        "* EXCEPT (_moments)", "_moments.*"
    )


def spread(cells: DataFrame, axes: Sequence[str], radius: int = 1) -> DataFrame:
    """Replicate each row to every cell within ``radius``, recording the offsets in ``d<axis>`` columns."""
    for axis in axes:
        cells = cells.selectExpr(
            "*", f"explode(sequence({-radius}, {radius})) AS d{axis}"
        )
    return cells.withColumns({axis: expr(f"{axis} + d{axis}") for axis in axes})


def smooth(cells: DataFrame, axes: Sequence[str], radius: int = 1) -> DataFrame:
    """Convolve ``pickups`` with a binomial kernel (1, 2, 1 per axis at radius 1) to get an integer ``weight``.

    Empty cells within ``radius`` of a non-empty cell are also returned, with 0 ``pickups``.
    """
    kernel = ", ".join(f"{math.comb(2 * radius, i)}L" for i in range(2 * radius + 1))
    kernel_weight = " * ".join(f"array({kernel})[d{axis} + {radius}]" for axis in axes)
    is_centre = " AND ".join(f"d{axis} = 0" for axis in axes)
    return (
        spread(cells.select(*axes, "pickups"), axes, radius)
        .groupBy(*axes)
        .agg(
            expr(f"sum(if({is_centre}, pickups, 0)) AS pickups"),
            expr(f"sum(pickups * {kernel_weight}) AS weight"),
        )
    )


def neighbor_sums(
    cube: DataFrame, grid: Grid, by: Sequence[str] = (), value: str = "pickups"
) -> DataFrame:
    """Add ``neighbor_sum``, the sum over each cell's neighbourhood, including the cell itself.

    To avoid a join, each value is replicated to its 3x3 spatial neighbourhood and summed along the time axis
    with a sliding window. This takes one shuffle of nine rows per cell, with one location per window partition.
    """
    keys = [*by, *grid.axes]
    replicated = spread(cube.select(*keys, value), ["x", "y"]).selectExpr(
        *keys, value, "dx = 0 AND dy = 0 AS _own"
    )
    if grid.z is None:
        centre_value = expr(f"max(if(_own, {value}, NULL)) AS {value}")
        return (
            replicated.groupBy(*keys)
            .agg(centre_value, F.sum(value).alias("neighbor_sum"))
            .dropna(subset=[value])
        )
    if grid.z.wraps:
        first, last = grid.z.first, grid.z.last
        wraparound_cases = f"CASE z WHEN {first} THEN array(z, {last + 1}) WHEN {last} THEN array(z, {first - 1})"
        replicated = replicated.withColumn(
            "z", expr(f"explode({wraparound_cases} ELSE array(z) END)")
        )
    time_window = Window.partitionBy(*by, "x", "y").orderBy("z").rangeBetween(-1, 1)
    return (
        replicated.withColumn("neighbor_sum", F.sum(value).over(time_window))
        .filter(col("_own") & grid.holds())
        .drop("_own")
    )


def neighbor_pairs(cube: DataFrame, grid: Grid, value: str = "pickups") -> DataFrame:
    """Pair each cell with every cube cell in its neighbourhood, given as ``nx, ny, nz`` and ``neighbor_<value>``."""
    axes = list(grid.axes)
    neighbors = cube.selectExpr(
        *axes, *(f"{axis} AS n{axis}" for axis in axes), f"{value} AS neighbor_{value}"
    )
    pairs = spread(neighbors, axes).select(*neighbors.columns)
    if grid.z and grid.z.wraps:
        pairs = pairs.withColumn(
            "z", expr(f"{grid.z.first} + pmod(z - {grid.z.first}, {grid.z.size})")
        )
    return pairs.join(cube, axes, "left_semi")
