"""Density-based spatial operators: clustering, peak basins, an adaptive grid and kernel density estimation.

Points are first aggregated by grid cell ``gx, gy``, so the cost of later steps scales with the area covered
rather than the number of points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.planar import Box, cell_index
from hailgrid.operators.components import connected_components
from hailgrid.operators.grid import smooth, spread
from hailgrid.operators.lookup import Lookup
from hailgrid.workspace import materialize, release

SQUARE_KEY = ["gx", "gy"]

# A Gaussian kernel underflows to zero this many bandwidths from its centre.
_KERNEL_CUTOFF = 39


def count_by_square(points: DataFrame, side: float, *extra_aggs: Column) -> DataFrame:
    """Count ``pickups`` and compute any extra aggregates for each non-empty grid cell of the ``x, y`` plane."""
    grouped = points.groupBy(
        cell_index("x", side).alias("gx"), cell_index("y", side).alias("gy")
    )
    return grouped.agg(expr("count(*) AS pickups"), *extra_aggs)


def label_cell_components(cells: DataFrame, axes: list[str], key: str) -> DataFrame:
    """Label each cell with its connected ``component``. Cells that share a side or corner are adjacent."""
    neighbours = spread(cells.selectExpr(*axes, f"{key} AS _visitor"), axes)
    edges = (
        cells.join(neighbours, axes).filter(f"{key} < _visitor").select(key, "_visitor")
    )
    return connected_components(cells, key, edges)


def density_clusters(
    points: DataFrame, key: str, side: float, least_points: int, one_in: int
) -> DataFrame:
    """Assign each non-empty cell a ``membership`` (core, border or noise) and ``cluster_id`` using grid DBSCAN.

    A cell is core if its 3x3 neighbourhood contains at least ``least_points`` points and at least ``1 / one_in``
    of all points. Adjacent core cells form a cluster, whose ID is the minimum point ``key`` in those cells.
    A border cell is assigned to the adjacent cluster with the lowest ID.
    """
    cells = materialize(count_by_square(points, side, F.min(key).alias("first_id")))
    threshold = cells.selectExpr(
        f"greatest({least_points}, sum(pickups) / {one_in})"
    ).scalar()
    core_cells = materialize(
        spread(cells, SQUARE_KEY)
        .groupBy(*SQUARE_KEY)
        .agg(
            expr("sum(pickups) AS block"),
            expr("min(first_id) FILTER (WHERE dgx = 0 AND dgy = 0) AS own_id"),
        )
        .filter(col("own_id").isNotNull() & (col("block") >= threshold))
    )
    assignments = (
        spread(label_cell_components(core_cells, SQUARE_KEY, "own_id"), SQUARE_KEY)
        .groupBy(*SQUARE_KEY)
        .agg(
            expr("if(any(dgx = 0 AND dgy = 0), 'core', 'border') AS membership"),
            expr("min(component) AS cluster_id"),
        )
    )
    return (
        cells.drop("first_id")
        .join(assignments, SQUARE_KEY, "left")
        .fillna("noise", ["membership"])
    )


def peak_basins(points: DataFrame, side: float) -> DataFrame:
    """Find each non-empty cell's peak by hill climbing, adding ``height``, ``peak_gx, peak_gy`` and ``moves``.

    Each move goes to the highest non-empty cell in the 3x3 neighbourhood, breaking ties by lowest ``gx``, then
    ``gy``. Pointer jumping keeps the number of iterations logarithmic in the path length.
    """
    heights = smooth(count_by_square(points, side), SQUARE_KEY).filter("pickups > 0")
    centre_filter = "FILTER (WHERE dgx = 0 AND dgy = 0)"
    cells = materialize(
        spread(heights, SQUARE_KEY)
        .groupBy(*SQUARE_KEY)
        .agg(
            expr(f"max(pickups) {centre_filter} AS pickups"),
            expr(f"max(weight) {centre_filter} AS height"),
            # Argmax by height: the last base-9 digit encodes the direction and breaks ties.
            expr("int(max(weight * 9 + (dgx + 1) * 3 + dgy + 1) % 9) AS way"),
        )
        .dropna(subset=["pickups"])
        .selectExpr(
            "* EXCEPT (way)",
            "int(gx + 1 - way div 3) AS peak_gx",
            "gy + 1 - way % 3 AS peak_gy",
            "int(way != 4) AS moves",
            "way = 4 AS arrived",
        )
    )
    while not cells.filter("NOT arrived").isEmpty():
        pointers = cells.selectExpr(
            "(peak_gx, peak_gy, moves, arrived) AS next", "gx", "gy"
        )
        updated = (
            Lookup(pointers.toDF("next", "peak_gx", "peak_gy"), ["peak_gx", "peak_gy"])
            .join(cells.filter("NOT arrived"))
            .withColumns(
                {
                    name: col(f"next.{name}")
                    for name in ("peak_gx", "peak_gy", "arrived")
                }
            )
            .withColumn("moves", expr("moves + next.moves"))
            .drop("next")
        )
        previous_cells = cells
        cells = materialize(cells.filter("arrived").unionByName(updated))
        release(previous_cells)
    return cells.drop("arrived")


def adaptive_grid(
    points: DataFrame, root: Box, least_points: int, one_in: int, max_depth: int
) -> DataFrame:
    """Count ``pickups`` per non-empty leaf ``depth, gx, gy`` of a quadtree over the half-open ``root`` box.

    A cell is split, up to ``max_depth``, while it contains more than ``least_points`` points and more than
    ``1 / one_in`` of the total. Counts never increase with depth, so a cell is a leaf if its parent exceeds the
    threshold and it does not. This allows all depths to be evaluated in a single pass.
    """
    cells_per_axis = 1 << max_depth
    normalized_x = f"(lon - {sql_double(root.xmin)}) / {sql_double(root.width)}"
    normalized_y = f"(lat - {sql_double(root.ymin)}) / {sql_double(root.height)}"
    counts = materialize(
        points.selectExpr(
            f"floor({normalized_x} * {cells_per_axis}) AS gx",
            f"floor({normalized_y} * {cells_per_axis}) AS gy",
        )
        .filter(f"least(gx, gy) >= 0 AND greatest(gx, gy) < {cells_per_axis}")
        .groupBy(*SQUARE_KEY)
        .count()
    )
    split_threshold = counts.selectExpr(
        f"greatest({least_points}, sum(count) / {one_in})"
    ).scalar()
    parent_window = Window.partitionBy(
        "depth", shiftright("gx", 1), shiftright("gy", 1)
    )
    return (
        counts.selectExpr("*", f"explode(sequence(0, {max_depth})) AS depth")
        .groupBy(
            "depth",
            *(
                expr(f"int(shiftright({axis}, {max_depth} - depth)) AS {axis}")
                for axis in SQUARE_KEY
            ),
        )
        .agg(expr("sum(count) AS pickups"))
        .withColumns(
            {
                "in_parent": F.sum("pickups").over(parent_window),
                "limit": split_threshold,
            }
        )
        .filter(
            f"(depth = 0 OR in_parent > limit) AND (depth = {max_depth} OR pickups <= limit)"
        )
        .select("depth", *SQUARE_KEY, "pickups")
    )


def kernel_density(
    points: DataFrame, box: Box, grid_size: int, bandwidth: float
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` per square kilometre at each cell centre of a grid over ``box``.

    The grid has ``grid_size`` cells per axis, and all points must lie in the box. Points are linearly binned onto
    a fine lattice, then convolved with the kernel one axis at a time. The lattice spacing keeps each value's error
    within 1%, and the kernel is truncated only where all points combined contribute under 0.001% of the maximum.
    """
    cell_size = {
        "x": (box.width or 1.0) / grid_size,
        "y": (box.height or 1.0) / grid_size,
    }
    # The densest cell contains at least 1 / grid_size**2 of the points, all within half a diagonal of its centre.
    radius = math.sqrt(
        math.hypot(*cell_size.values()) ** 2 / 4
        + 2 * bandwidth**2 * math.log(grid_size**2 / 1e-5)
    )
    radius = min(radius, _KERNEL_CUTOFF * bandwidth)
    bin_width = bandwidth**2 / (4 * radius)

    masses = _linear_binning(points, box, bin_width)
    for axis in "xy":
        masses = _convolve_axis(
            masses,
            axis,
            bin_width,
            cell_size[axis],
            grid_size,
            bandwidth,
            radius + bin_width,
        )

    cells = points.sparkSession.range(grid_size**2 if box.area > 0 else 0)
    per_km2 = sql_double(1e6 / (2 * math.pi * bandwidth**2))
    return (
        cells.selectExpr(f"id div {grid_size} AS gx", f"id % {grid_size} AS gy")
        .join(masses, SQUARE_KEY, "left")
        .selectExpr(
            "int(gx) AS gx",
            "int(gy) AS gy",
            f"coalesce(mass, 0) * {per_km2} AS density",
        )
    )


def _linear_binning(points: DataFrame, box: Box, bin_width: float) -> DataFrame:
    """Sum ``mass`` per lattice node ``gx, gy``, splitting each point bilinearly among its four surrounding nodes."""
    masses = points.selectExpr("1D AS mass", "x", "y")
    for axis, origin in (("x", box.xmin), ("y", box.ymin)):
        masses = (
            masses.withColumn(
                "exact",
                expr(f"({axis} - {sql_double(origin)}) / {sql_double(bin_width)}"),
            )
            .selectExpr(
                "*", f"explode(array(floor(exact), floor(exact) + 1)) AS g{axis}"
            )
            .withColumn("mass", expr(f"mass * (1 - abs(exact - g{axis}))"))
        )
    return masses.groupBy(*SQUARE_KEY).agg(expr("sum(mass) AS mass"))


def _convolve_axis(
    masses: DataFrame,
    axis: str,
    bin_width: float,
    cell_size: float,
    grid_size: int,
    bandwidth: float,
    radius: float,
) -> DataFrame:
    """Convolve lattice masses with the Gaussian kernel along one axis, at the cell centres within ``radius``."""
    step = sql_double(cell_size)
    cutoff = sql_double(radius)
    scaled_dist = f"((target + 0.5D) * {step} - at) / {sql_double(bandwidth)}"
    return (
        masses.selectExpr("*", f"g{axis} * {sql_double(bin_width)} AS at")
        .selectExpr(
            "*",
            f"greatest(ceil((at - {cutoff}) / {step} - 0.5D), 0) AS first",
            f"least(floor((at + {cutoff}) / {step} - 0.5D), {grid_size - 1}) AS last",
        )
        .filter("first <= last")
        .selectExpr("*", "explode(sequence(first, last)) AS target")
        .withColumns(
            {
                f"g{axis}": col("target"),
                "mass": expr(f"mass * exp(-{scaled_dist} * {scaled_dist} / 2)"),
            }
        )
        .groupBy(*SQUARE_KEY)
        .agg(expr("sum(mass) AS mass"))
    )
