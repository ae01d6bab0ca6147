"""Approximate univariate Ripley's L for point sets too large to enumerate all pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr, posexplode

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.planar import Box, point_bounds
from hailgrid.operators.boxes import weighted_positions
from hailgrid.operators.extents import compute_point_extent
from hailgrid.operators.lookup import Lookup, parallelism
from hailgrid.operators.ripley import generate_radii, add_ripley_statistics
from hailgrid.workspace import materialize, release, scratch_scope, create_small_df

# Cells per block side and blocks per tile side. A task holds at most two tiles at a time.
_CELLS = 128
_BLOCKS = 8
# Up to this many cell pairs, computing distances directly is cheaper than FFT cross-correlation of two blocks.
_DIRECT_COUNT_THRESHOLD = _CELLS**2
# Safety factor that keeps the bounds valid under floating-point rounding.
_MARGIN = 1.001
# After this many subdivisions, the cell size reaches the limit of double precision.
_MAX_LEVELS = 48

_BLOCK_PAIR_COLUMNS = ["ai", "aj", "bi", "bj"]
_BOUND_COLUMNS = ["lower", "estimate", "upper"]


def compute_self_clustering(
    points: DataFrame,
    steps: int = 10,
    relative_error: float = 0.03,
    absolute_error: float = 20,
) -> DataFrame:
    """Compute univariate Ripley's L from the number of ordered ``pairs`` of points at distinct positions.

    The error in ``pairs`` is guaranteed to be at most ``relative_error`` times the true count plus ``absolute_error``.

    The number of pairs is quadratic in the input size, so they are never enumerated. The positions of two cells bound
    the distances between their points, giving lower and upper bounds on each count. These are aggregated per pair of
    blocks of cells, at a cost that is capped regardless of point density. Only block pairs with uncertain counts are
    subdivided, and only until the bounds for that radius are within tolerance (Gray and Moore, 2000).
    """
    box, n = compute_point_extent(points)
    radii = generate_radii(box, steps)
    pair_counts = np.zeros(steps)
    if radii[0] > 0:
        with scratch_scope():
            positions = materialize(weighted_positions(points, ["x", "y"]))
            pair_counts = _estimate_pair_counts(
                positions, box, radii, relative_error, absolute_error
            )
    rows = zip(range(1, steps + 1), radii, pair_counts) if n > 1 else []
    counts = create_small_df(
        points.sparkSession, rows, "step int, distance_m double, pairs double"
    )
    return add_ripley_statistics(counts, box.area, n, n - 1)


def _estimate_pair_counts(
    positions: DataFrame,
    box: Box,
    radii: Sequence[float],
    relative_error: float,
    absolute_error: float,
) -> np.ndarray:
    """Estimate the pair count for each radius from cell centres, clamped to satisfy the error tolerance."""
    radii, side = np.array(radii), radii[-1] * _MARGIN
    pair_counts = np.zeros(len(radii))
    active_idx = np.arange(len(radii))
    # Accumulated lower bounds, estimates and upper bounds from block pairs that need no further subdivision.
    finalized_totals = np.zeros((3, len(radii)))
    block_pairs = materialize(
        _find_adjacent_block_pairs(_assign_blocks(positions, box, side))
    )
    for _ in range(_MAX_LEVELS):
        pair_bounds = materialize(
            _count_pairs(
                block_pairs,
                _assign_blocks(positions, box, side),
                side,
                tuple(radii[active_idx]),
            )
        )
        totals, num_uncertain = _aggregate_bounds(pair_bounds, len(active_idx))
        lower, estimate, upper = finalized_totals + totals
        min_allowed = np.ceil(upper * (1 - relative_error) - absolute_error)
        max_allowed = np.floor(lower * (1 + relative_error) + absolute_error)
        pair_counts[active_idx], needs_refinement = (
            estimate.clip(min_allowed, max_allowed),
            min_allowed > max_allowed,
        )
        if not needs_refinement.any():
            # Radii converge at different levels. True counts are monotonic, so a running maximum stays within tolerance.
            return np.maximum.accumulate(pair_counts)
        # Block pairs finalized with some uncertainty consume at most an eighth of the remaining error budget.
        error_budget = 2 * (lower * relative_error + absolute_error - 1) - (
            finalized_totals[2] - finalized_totals[0]
        )
        split_thresholds = error_budget.clip(0) / (8 * num_uncertain.clip(1))
        split_conditions = (
            f"upper[{idx}] - lower[{idx}] > {sql_double(split_thresholds[idx])}"
            for idx in needs_refinement.nonzero()[0]
        )
        pairs_to_split = pair_bounds.filter(" OR ".join(split_conditions))
        finalized_totals = (
            finalized_totals
            + totals
            - _aggregate_bounds(pairs_to_split, len(active_idx))[0]
        )[:, needs_refinement]
        active_idx = active_idx[needs_refinement]
        side = side / 2
        previous_pairs = block_pairs
        block_pairs = materialize(
            _subdivide_block_pairs(pairs_to_split, radii[active_idx[-1]] / side)
        )
        release(pair_bounds, previous_pairs)
    raise ArithmeticError(
        "Too many pairs lie within rounding of a radius; allow a larger error"
    )


def _assign_blocks(positions: DataFrame, box: Box, side: float) -> DataFrame:
    """Assign each position a block ``i, j`` of width ``side`` and a ``cell`` index within that block."""
    column, row = (
        f"floor(({axis} - {sql_double(start)}) / {sql_double(side / _CELLS)})"
        for axis, start in (("x", box.xmin), ("y", box.ymin))
    )
    cell = f"int({column} % {_CELLS} * {_CELLS} + {row} % {_CELLS}) AS cell"
    return positions.selectExpr(
        "*", f"{column} div {_CELLS} AS i", f"{row} div {_CELLS} AS j", cell
    )


def _find_adjacent_block_pairs(indexed_positions: DataFrame) -> DataFrame:
    """Pair each non-empty block ``ai, aj`` with itself and the adjacent blocks ``bi, bj`` that sort after it."""
    block_columns = (
        indexed_positions.select("i", "j")
        .distinct()
        .selectExpr("i AS ai", "j AS aj", "explode(sequence(i, i + 1)) AS bi")
    )
    return block_columns.selectExpr(
        "*", "explode(sequence(if(bi = ai, aj, aj - 1), aj + 1)) AS bj"
    )


def _subdivide_block_pairs(block_pairs: DataFrame, max_distance: float) -> DataFrame:
    """Split block pairs into unique quadrant pairs that are at most ``max_distance`` quadrant widths apart."""
    pairs = block_pairs.selectExpr(
        *_BLOCK_PAIR_COLUMNS, "ai = bi AND aj = bj AS in_one_block"
    )
    for name in _BLOCK_PAIR_COLUMNS:
        pairs = pairs.withColumn(
            name, expr(f"explode(array(2 * {name}, 2 * {name} + 1))")
        )
    distance = expr(
        "hypot(greatest(abs(ai - bi) - 1, 0), greatest(abs(aj - bj) - 1, 0))"
    )
    return (
        pairs.filter("NOT in_one_block OR 2 * ai + aj <= 2 * bi + bj")
        .filter(distance <= max_distance * _MARGIN)
        .select(*_BLOCK_PAIR_COLUMNS)
    )


def _aggregate_bounds(
    pair_bounds: DataFrame, num_radii: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each radius, sum ``lower``, ``estimate`` and ``upper``, and count the block pairs with ``lower < upper``."""
    aggs = [
        *(F.sum(f"col.{name}") for name in _BOUND_COLUMNS),
        expr("count_if(col.lower < col.upper)"),
    ]
    totals = np.zeros((len(aggs), num_radii))
    for radius_idx, *values in (
        pair_bounds.select(posexplode(arrays_zip(*_BOUND_COLUMNS)))
        .groupBy("pos")
        .agg(*aggs)
        .collect()
    ):
        totals[:, radius_idx] = values
    return totals[:-1], totals[-1]


def _count_pairs(
    block_pairs: DataFrame,
    indexed_positions: DataFrame,
    side: float,
    radii: tuple[float, ...],
) -> DataFrame:
    """Compute ``lower``, ``estimate`` and ``upper`` point-pair counts per radius for each pair of non-empty blocks.

    Block pairs are grouped by tile pair to avoid replicating a block for every pair it belongs to.
    """

    def compute_group_bounds(pairs: pa.Table, cells: pa.Table) -> pa.Table:
        blocks = _group_cells_by_block(cells)
        pair_keys = [
            key
            for key in zip(*pairs.select(_BLOCK_PAIR_COLUMNS).to_pydict().values())
            if {key[:2], key[2:]} <= blocks.keys()
        ]
        bounds = [
            _compute_pair_count_bounds(
                blocks[ai, aj], blocks[bi, bj], (bi - ai, bj - aj), side, radii
            )
            for ai, aj, bi, bj in pair_keys
        ]
        bound_arrays = [
            pa.array(
                [pair_bounds[idx] for pair_bounds in bounds], pa.list_(pa.float64())
            )
            for idx in range(len(_BOUND_COLUMNS))
        ]
        return pa.table(
            [
                *np.array(pair_keys, np.int64).reshape(-1, len(_BLOCK_PAIR_COLUMNS)).T,
                *bound_arrays,
            ],
            _BLOCK_PAIR_COLUMNS + _BOUND_COLUMNS,
        )

    tile_pair_key = (
        "xxhash64("
        + ", ".join(f"{name} div {_BLOCKS}" for name in _BLOCK_PAIR_COLUMNS)
        + ") AS tiles"
    )
    pairs = block_pairs.selectExpr(tile_pair_key, *_BLOCK_PAIR_COLUMNS)
    required_blocks = block_pairs.selectExpr(
        tile_pair_key, "inline(array((ai AS i, aj AS j), (bi AS i, bj AS j)))"
    ).distinct()
    # Every point in a cell lies within `spread` of its centre `x, y`.
    cells = (
        Lookup(required_blocks, ["i", "j"])
        .join(indexed_positions)
        .groupBy("tiles", "i", "j", "cell")
        .agg(
            expr("double(sum(weight)) AS n"),
            expr("sum(pow(weight, 2)) AS coinciding"),
            *point_bounds(),
        )
        .selectExpr(
            "*",
            "(xmin + xmax) / 2 AS x",
            "(ymin + ymax) / 2 AS y",
            "n * n - coinciding AS own_pairs",
        )
        .selectExpr(
            "*",
            "hypot(greatest(x - xmin, xmax - x), greatest(y - ymin, ymax - y)) AS spread",
        )
        .select("tiles", "i", "j", *_Block.COLUMNS)
    )
    num_partitions = parallelism(indexed_positions.sparkSession)
    pairs, cells = (
        df.repartition(num_partitions, "tiles").groupBy("tiles")
        for df in (pairs, cells)
    )
    schema = ", ".join(
        [
            *(f"{name} long" for name in _BLOCK_PAIR_COLUMNS),
            *(f"{name} array<double>" for name in _BOUND_COLUMNS),
        ]
    )
    return pairs.cogroup(cells).applyInArrow(compute_group_bounds, schema)


class _Block:
    """Column arrays for the non-empty cells of one block."""

    COLUMNS = ("cell", "n", "own_pairs", "x", "y", "spread")

    def __init__(self, columns: Sequence[np.ndarray]):
        self.cell, self.n, self.own_pairs, self.x, self.y, self.spread = columns

    @cached_property
    def spectrum(self) -> np.ndarray:
        """The 2D FFT of the per-cell point counts, zero-padded to prevent wraparound in the cross-correlation."""
        grid = np.bincount(self.cell, self.n, _CELLS**2).reshape(_CELLS, _CELLS)
        return np.fft.rfft2(grid, (2 * _CELLS, 2 * _CELLS))


def _group_cells_by_block(cells: pa.Table) -> dict[tuple[int, int], _Block]:
    cells = cells.sort_by([("i", "ascending"), ("j", "ascending")])
    i, j, *columns = (cells[name].to_numpy() for name in ("i", "j", *_Block.COLUMNS))
    starts = np.flatnonzero(np.diff(i, prepend=-1) | np.diff(j, prepend=-1))
    blocks = map(_Block, zip(*(np.split(column, starts[1:]) for column in columns)))
    return dict(zip(zip(i[starts].tolist(), j[starts].tolist()), blocks))


def _compute_pair_count_bounds(
    a: _Block, b: _Block, shift: tuple[int, int], side: float, radii: tuple[float, ...]
) -> np.ndarray:
    """Return lower, estimated and upper ordered-pair counts per radius, with ``b`` offset ``shift`` blocks from ``a``."""
    if len(a.n) * len(b.n) <= _DIRECT_COUNT_THRESHOLD:
        pair_counts = np.outer(a.n, b.n)
        if a is b:
            np.fill_diagonal(pair_counts, a.own_pairs)
        centre_distances = np.sqrt(
            (a.x[:, None] - b.x) ** 2 + (a.y[:, None] - b.y) ** 2
        )
        uncertainty = (a.spread[:, None] + b.spread) * _MARGIN
        in_range = centre_distances - uncertainty <= radii[-1]
        pair_counts, centre_distances, uncertainty = (
            pair_counts[in_range],
            centre_distances[in_range],
            uncertainty[in_range],
        )
        distance_bins = np.searchsorted(
            radii,
            [
                centre_distances + uncertainty,
                centre_distances,
                centre_distances - uncertainty,
            ],
        )
    else:
        # Cross-correlating the two grids gives the number of point pairs at each cell offset.
        counts_by_offset = np.rint(np.fft.irfft2(a.spectrum.conj() * b.spectrum))
        if a is b:
            counts_by_offset[0, 0] = a.own_pairs.sum()
        distance_bins, offset_groups = _compute_distance_bins(shift, side, radii)
        pair_counts = np.bincount(offset_groups, counts_by_offset.ravel())
    cumulative_counts = np.cumsum(
        [np.bincount(bins, pair_counts, len(radii) + 1)[:-1] for bins in distance_bins],
        axis=1,
        dtype=float,
    )
    return cumulative_counts if a is b else 2 * cumulative_counts


@lru_cache(maxsize=32)
def _compute_distance_bins(
    shift: tuple[int, int], side: float, radii: tuple[float, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Group the cell offsets between two blocks by their maximum, estimated and minimum distance bins.

    Returns the three bin indices for each group and the group index of each offset.
    """
    dx, dy = (
        np.abs(np.fft.ifftshift(np.arange(-_CELLS, _CELLS)) + block_offset * _CELLS)
        for block_offset in shift
    )
    distances = [
        np.hypot((dx[:, None] + margin).clip(0), (dy + margin).clip(0))
        for margin in (_MARGIN, 0, -_MARGIN)
    ]
    distance_bins = np.searchsorted(
        radii, np.reshape(distances, (3, -1)) * (side / _CELLS)
    )
    group_keys = np.ravel_multi_index(distance_bins, [len(radii) + 1] * 3)
    _, first_idx, offset_groups = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    return distance_bins[:, first_idx], offset_groups
