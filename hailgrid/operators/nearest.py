"""Exact nearest-neighbour search from points (``x, y``) to sites (``cx, cy``), with no distance limit.

Implements the filtering algorithm of Kanungo et al. (2002). Points are recursively partitioned into bounding boxes.
The site nearest to a box's midpoint is the reference site, and any candidate that is farther than the reference
everywhere in the box is pruned. The difference of two squared distances is linear in the position, so its minimum
over the box can be derived from its value at the midpoint. Each point is then compared with the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.planar import Box, distance, point_bounds
from hailgrid.operators.extents import compute_point_extent
from hailgrid.operators.lookup import Lookup
from hailgrid.workspace import materialize

# Tolerances that prevent pruning a site because of floating-point error: padding added to the box, in metres,
# and a relative tolerance on the squared distance.
_BOX_SLACK = 1e-7
_ROUNDING_TOLERANCE = 1e-12

# Within a task, stop splitting a box once it has at most this many point-site pairs.
_LEAF_PAIRS = 16_384

# In the join-based search, a cell with more than _SHORTLIST_SIZE candidates is split into 2**_SPLIT_BITS parts
# along each axis. At _MAX_DEPTH, the cell size reaches the limit of double precision.
_SHORTLIST_SIZE = 16
_SPLIT_BITS = 4
_MAX_DEPTH = 13
_CELL_COLUMNS = ["level", "cell_x", "cell_y"]
_PARENT_CELL_COLUMNS = ["parent_x", "parent_y"]


def find_nearest_site(
    points: DataFrame, sites: DataFrame, key: str, max_sites_per_task: int = 50_000
) -> DataFrame:
    """Add the nearest site's ``key`` and ``distance_m`` to each point, breaking ties by lowest key.

    Up to ``max_sites_per_task`` distinct sites are broadcast, so the points are scanned once without a shuffle.
    Above that, candidate sites are joined to grid cells, which takes one pass over the points per grid level.
    """
    sites = materialize(sites.groupBy("cx", "cy").agg(F.min(key).alias(key)))
    site_count = sites.count()
    if site_count <= max_sites_per_task:
        return _find_nearest_by_broadcast(
            points.filter(lit(site_count > 0)), sites, key
        )
    return _find_nearest_by_join(materialize(points), sites, key)


def _find_nearest_by_broadcast(
    points: DataFrame, sites: DataFrame, key: str
) -> DataFrame:
    broadcast_sites = points.sparkSession.sparkContext.broadcast(
        sites.toArrow().sort_by(key)
    )

    def append_nearest_site(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = broadcast_sites.value[key].combine_chunks()
        centres = np.array([broadcast_sites.value["cx"], broadcast_sites.value["cy"]])
        for batch in batches:
            positions = np.array([batch["x"], batch["y"]])
            nearest_idx = _find_nearest_indices(positions, centres)
            distances = np.sqrt(
                ((positions - centres[:, nearest_idx]) ** 2).sum(axis=0)
            )
            yield batch.append_column(key, keys.take(nearest_idx)).append_column(
                "distance_m", pa.array(distances)
            )

    schema = StructType(
        [*points.schema, sites.schema[key], StructField("distance_m", DoubleType())]
    )
    return points.mapInArrow(append_nearest_site, schema)


def _find_nearest_indices(positions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest ``centres`` column for each ``positions`` column, using the lowest on ties."""
    nearest_idx = np.empty(positions.shape[1], int)
    stack = [(np.arange(positions.shape[1]), np.arange(centres.shape[1]))]
    while stack:
        point_idx, candidate_idx = stack.pop()
        points = positions[:, point_idx]
        sites = centres[:, candidate_idx]
        box_min = points.min(axis=1)
        box_max = points.max(axis=1)
        midpoint = (box_min + box_max) / 2
        size = box_max - box_min
        sq_dists = ((sites - midpoint[:, None]) ** 2).sum(axis=0)
        max_variation = (size + _BOX_SLACK) @ np.abs(
            sites - sites[:, [sq_dists.argmin()]]
        )
        candidate_idx = candidate_idx[
            sq_dists - sq_dists.min()
            <= max_variation + _ROUNDING_TOLERANCE * (sq_dists + size.sum() ** 2)
        ]
        in_lower_half = points[size.argmax()] <= midpoint[size.argmax()]
        if len(point_idx) * len(candidate_idx) > _LEAF_PAIRS and len(point_idx) > 1:
            # A midpoint split cannot separate coincident points, so split them arbitrarily.
            halves = (
                np.array_split(point_idx, 2)
                if in_lower_half.all()
                else (point_idx[in_lower_half], point_idx[~in_lower_half])
            )
            stack += [(half, candidate_idx) for half in halves]
        else:
            distances = np.sqrt(
                ((points[:, :, None] - centres[:, None, candidate_idx]) ** 2).sum(
                    axis=0
                )
            )
            nearest_idx[point_idx] = candidate_idx[distances.argmin(axis=1)]
    return nearest_idx


def _find_nearest_by_join(points: DataFrame, sites: DataFrame, key: str) -> DataFrame:
    box = compute_point_extent(points).box
    candidates = sites.selectExpr("*", "0L AS parent_x", "0L AS parent_y")
    shortlists = []
    for level in range(1, _MAX_DEPTH + 1):
        cell_candidates = materialize(
            _prune_candidate_sites(
                _compute_cell_bounds(points, candidates, box, level), candidates, key
            )
        )
        cells_to_split = (
            cell_candidates.groupBy(*_CELL_COLUMNS)
            .count()
            .filter(f"count > {_SHORTLIST_SIZE} AND level < {_MAX_DEPTH}")
        )
        if cells_to_split.isEmpty():
            shortlists.append(cell_candidates)
            break
        shortlists.append(
            cell_candidates.join(cells_to_split, _CELL_COLUMNS, "left_anti")
        )
        candidates = cell_candidates.join(
            cells_to_split, _CELL_COLUMNS, "left_semi"
        ).selectExpr("cx", "cy", key, "cell_x AS parent_x", "cell_y AS parent_y")

    by_cell = reduce(DataFrame.unionByName, shortlists).groupBy(*_CELL_COLUMNS)
    sites_per_cell = materialize(
        by_cell.agg(expr(f"collect_list((cx, cy, {key})) AS sites"))
    )
    point_cells_sql = ", ".join(
        _cell_index_sql(box, level) for level in range(1, len(shortlists) + 1)
    )
    distance_sql = "sqrt((x - s.cx) * (x - s.cx) + (y - s.cy) * (y - s.cy))"
    return (
        Lookup(sites_per_cell, _CELL_COLUMNS)
        .join(points.selectExpr("*", f"inline(array({point_cells_sql}))"))
        .selectExpr(
            *points.columns,
            f"array_min(transform(sites, s -> ({distance_sql} AS distance_m, s.{key}))) AS best",
        )
        .selectExpr(*points.columns, f"best.{key}", "best.distance_m")
    )


def _cell_index_sql(box: Box, level: int) -> str:
    """Return SQL for a point's cell index after ``level`` subdivisions of a square slightly larger than ``box``."""
    cell_size = sql_double(
        (1.001 * box.longer_side or 1.0) / 2 ** (_SPLIT_BITS * level)
    )
    column = f"floor((x - {sql_double(box.xmin)}) / {cell_size})"
    row = f"floor((y - {sql_double(box.ymin)}) / {cell_size})"
    return f"named_struct('level', {level}, 'cell_x', {column}, 'cell_y', {row})"


def _compute_cell_bounds(
    points: DataFrame, candidates: DataFrame, box: Box, level: int
) -> DataFrame:
    """Compute the bounding box of the points in each cell at ``level`` whose parent still needs splitting."""
    indexed_points = points.selectExpr(
        "x", "y", f"inline(array({_cell_index_sql(box, level)}))"
    ).selectExpr(
        "*",
        *(f"shiftright(cell_{axis}, {_SPLIT_BITS}) AS parent_{axis}" for axis in "xy"),
    )
    if level > 1:
        indexed_points = Lookup(
            candidates.select(*_PARENT_CELL_COLUMNS).distinct(), _PARENT_CELL_COLUMNS
        ).join(indexed_points, how="left_semi")
    return materialize(
        indexed_points.groupBy(*_CELL_COLUMNS, *_PARENT_CELL_COLUMNS).agg(
            *point_bounds()
        )
    )


def _prune_candidate_sites(
    cells: DataFrame, candidates: DataFrame, key: str
) -> DataFrame:
    """Join each cell to its parent's candidate sites, keeping those that could be nearest to a point in the cell."""
    pairs = Lookup(candidates, _PARENT_CELL_COLUMNS).join(cells)
    pairs = pairs.withColumn("gap", distance("(xmin + xmax) / 2", "(ymin + ymax) / 2"))
    reference_sites = materialize(
        pairs.groupBy(*_CELL_COLUMNS).agg(expr(f"min((gap, {key}, cx, cy)) AS best"))
    )
    max_variation = " + ".join(
        f"({axis}max - {axis}min + {sql_double(_BOX_SLACK)}) * abs(c{axis} - best.c{axis})"
        for axis in "xy"
    )
    tolerance = f"{sql_double(_ROUNDING_TOLERANCE)} * (gap * gap + pow(xmax - xmin + ymax - ymin, 2))"
    may_be_nearest = f"(xmin < xmax OR ymin < ymax) AND gap * gap - best.gap * best.gap <= {max_variation} + {tolerance}"
    candidate_pairs = Lookup(reference_sites, _CELL_COLUMNS).join(
        pairs, expr(f"{key} = best.{key} OR {may_be_nearest}"), "left_semi"
    )
    return candidate_pairs.select(*_CELL_COLUMNS, "cx", "cy", key)
