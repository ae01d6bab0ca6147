"""Spatial clustering with k-means and Gaussian mixture models.

Both models are fitted in two stages. First, several random initialisations run in parallel on a summary: a
coarse, fixed-size grid of moments. The result with the lowest loss is then refined with full passes over the
points, in which each task returns a few partial sums. Spark MLlib's estimators are unsuitable: their
initialisation ignores weights, and their mixture model collapses onto point masses such as cab stands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, desc, expr

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.planar import distance
from hailgrid.operators.extents import compute_point_extent
from hailgrid.workspace import create_small_df

# Approximate number of summary cells per axis. Each initialisation runs up to _SUMMARY_STEPS iterations on them.
_SUMMARY_CELLS = 96
_STARTS = 8
_SUMMARY_STEPS = 60
_MAX_PASSES = 100

# Column indexes for the summary and mixture parameter arrays: weight, mean and covariance (xx, yy, xy).
_MASS = 0
_MEAN = slice(1, 3)
_COVARIANCE = slice(3, 6)


def k_means(points: DataFrame, k: int, tolerance: float = 0.002) -> DataFrame:
    """Fit ``k`` clusters and return each one's ``centre_id, x, y``, number of ``points`` and ``squared_error``.

    Iteration stops when updating the centres would give a relative error reduction below ``tolerance``. Fewer
    than ``k`` centres are returned only if there are fewer than ``k`` distinct positions. No cluster is empty.
    """
    centres = _best_initial_params(points, partial(_fit_centres, k=k)).reshape(-1, 2)
    rows = []
    while len(centres):
        sums = _sum_over(points, partial(_centre_sums, centres=centres)).reshape(-1, 4)
        non_empty = sums[:, 0] > 0
        sizes = sums[non_empty, 0]
        errors = sums[non_empty, 3]
        shifts = sums[non_empty, 1:3] / sizes[:, None]
        improvement = (sizes * (shifts**2).sum(axis=1)).sum()
        rows = zip(range(1, k + 1), *centres[non_empty].T, sizes.astype(int), errors)
        converged = improvement <= tolerance * errors.sum() or np.array_equal(
            centres[non_empty] + shifts, centres[non_empty]
        )
        if converged and (non_empty.sum() == k or errors.sum() == 0):
            break
        centres = _add_farthest_centres(points, centres[non_empty] + shifts, k)
    schema = "centre_id int, x double, y double, points bigint, squared_error double"
    return create_small_df(points.sparkSession, rows, schema)


def gaussian_mixture(
    points: DataFrame, k: int, least_sd: float, tolerance: float = 0.002
) -> DataFrame:
    """Fit ``k`` Gaussian components and return them in descending order of ``weight``.

    Each component has a standard deviation of at least ``least_sd`` in every direction. Expectation-maximisation
    stops when the mean log-likelihood improves by less than ``tolerance``. The result is empty if there are
    fewer than ``k`` distinct positions.
    """
    rows = []
    if points.select("x", "y").distinct().limit(k).count() == k:
        model = _best_initial_params(
            points, partial(_fit_mixture, k=k, least_sd=least_sd)
        ).reshape(k, 6)
        log_likelihood = -np.inf
        for _ in range(_MAX_PASSES):
            sums = _sum_over(points, partial(_expectation_step, model=model)).reshape(
                k, 7
            )
            model, prev_log_likelihood, log_likelihood = (
                _maximisation_step(model, sums, least_sd),
                log_likelihood,
                sums[:, 6].sum() / sums[:, 0].sum(),
            )
            if log_likelihood - prev_log_likelihood < tolerance:
                break
        else:
            raise ArithmeticError(
                f"The mixture did not converge in {_MAX_PASSES} passes; allow a larger tolerance"
            )
        rows = [
            (component_id, *row)
            for component_id, row in enumerate(
                sorted(model.tolist(), reverse=True), start=1
            )
        ]
    schema = "component int, weight double, x double, y double, var_x double, var_y double, cov_xy double"
    return create_small_df(points.sparkSession, rows, schema)


def _best_initial_params(
    points: DataFrame, fit: Callable[..., tuple[float, np.ndarray]]
) -> np.ndarray:
    """Run ``fit(summary, generator)`` with several seeds and return the flattened parameters with the lowest loss.

    Returns an empty array if there are no points.
    """
    cell_size = sql_double(
        compute_point_extent(points).box.longer_side / _SUMMARY_CELLS or 1.0
    )

    def fit_with_seed(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
        summary = np.array(sorted(cells["moments"].to_pylist()))
        loss, parameters = fit(summary, np.random.default_rng(key[0].as_py()))
        return pa.table({"loss": [loss], "parameters": [parameters.ravel()]})

    best_fit = (
        points.groupBy(expr(f"floor(x / {cell_size})"), expr(f"floor(y / {cell_size})"))
        .agg(
            expr(
                "array(count(*), avg(x), avg(y), var_pop(x), var_pop(y), covar_pop(x, y)) AS moments"
            )
        )
        .selectExpr("moments", f"explode(sequence(1, {_STARTS})) AS start")
        .repartition(2 * _STARTS, "start")
        .groupBy("start")
        .applyInArrow(fit_with_seed, "loss double, parameters array<double>")
        .orderBy("loss", "parameters")
        .first()
    )
    return np.array(best_fit.parameters if best_fit else [])


def _sum_over(
    points: DataFrame, compute_sums: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``compute_sums(cells)`` over all points, treating each as a cell with unit weight and zero covariance."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros((batch.num_rows, 6))
            cells[:, _MASS], cells[:, _MEAN] = 1, np.column_stack(
                [batch["x"].to_numpy(), batch["y"].to_numpy()]
            )
            sums = compute_sums(cells).ravel()
            yield pa.record_batch({"slot": np.arange(len(sums)), "value": sums})

    totals = (
        points.select("x", "y")
        .mapInArrow(compute_partial_sums, "slot long, value double")
        .groupBy("slot")
        .sum("value")
    )
    return np.array([value for _, value in sorted(totals.collect())])


def _offsets(cells: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the x and y offsets from each mean (rows) to each cell (columns)."""
    x, y = cells[:, _MEAN].T
    return x - means[:, :1], y - means[:, 1:]


def _seed_centres(
    cells: np.ndarray, generator: np.random.Generator, k: int
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each centre is the best of a few candidates sampled in proportion to weight times squared distance.
    """
    weights, centres = cells[:, _MASS], []
    sampling_weights = weights
    min_sq_dists = np.full(len(cells), np.inf)
    while len(centres) < k and sampling_weights.sum() > 0:
        candidates = cells[
            generator.choice(
                len(cells), 5, p=sampling_weights / sampling_weights.sum()
            ),
            _MEAN,
        ]
        dx, dy = _offsets(cells, candidates)
        candidate_sq_dists = np.minimum(min_sq_dists, dx * dx + dy * dy)
        best_index = (candidate_sq_dists * weights).sum(axis=1).argmin()
        centres.append(candidates[best_index])
        min_sq_dists = candidate_sq_dists[best_index]
        sampling_weights = weights * min_sq_dists
    return np.array(centres)


def _centre_sums(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Assign each cell to its nearest centre and return the weighted sums for each cluster.

    The columns are total weight, x offset, y offset and squared distance.
    """
    dx, dy = _offsets(cells, centres)
    labels = (dx * dx + dy * dy).argmin(axis=0)
    dx, dy = (cells[:, _MEAN] - centres[labels]).T
    terms = (1, dx, dy, dx * dx + dy * dy)
    return np.column_stack(
        [np.bincount(labels, cells[:, _MASS] * term, len(centres)) for term in terms]
    )


def _fit_centres(
    cells: np.ndarray, generator: np.random.Generator, k: int
) -> tuple[float, np.ndarray]:
    centres = _seed_centres(cells, generator, k)
    loss = np.inf
    for _ in range(_SUMMARY_STEPS):
        sums = _centre_sums(cells, centres)
        if sums[:, 3].sum() >= loss:
            break
        centres = centres + sums[:, 1:3] / np.maximum(sums[:, :1], 1)
        loss = sums[:, 3].sum()
    return loss, centres


def _add_farthest_centres(points: DataFrame, centres: np.ndarray, k: int) -> np.ndarray:
    """Extend ``centres`` to at most ``k`` entries with the positions farthest from their nearest centre."""
    if len(centres) == k:
        return centres
    min_distance = array_min(
        array(*(distance(x2=sql_double(x), y2=sql_double(y)) for x, y in centres))
    )
    candidates = (
        points.select("x", "y")
        .distinct()
        .withColumn("gap", min_distance)
        .filter("gap > 0")
    )
    farthest = candidates.orderBy(desc("gap"), "x", "y").take(k - len(centres))
    return np.array([*centres, *((row.x, row.y) for row in farthest)])


def _expectation_step(cells: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Run the E-step and return the responsibility-weighted sums for each component.

    The columns are total weight, first and second moments about the component's mean, and log density.
    """
    dx, dy = _offsets(cells, model[:, _MEAN])
    xx, yy, xy = (
        product + cell_cov
        for product, cell_cov in zip(
            (dx * dx, dy * dy, dx * dy), cells[:, _COVARIANCE].T
        )
    )
    var_x, var_y, cov_xy = model[:, _COVARIANCE].T[:, :, None]
    determinant = var_x * var_y - cov_xy**2
    log_probs = np.log(model[:, :1] / (2 * np.pi * np.sqrt(determinant)))
    log_probs = log_probs - (var_y * xx + var_x * yy - 2 * cov_xy * xy) / (
        2 * determinant
    )
    scaled_probs = np.exp(log_probs - log_probs.max(axis=0))
    log_density = log_probs.max(axis=0) + np.log(scaled_probs.sum(axis=0))
    responsibilities = scaled_probs * (cells[:, _MASS] / scaled_probs.sum(axis=0))
    return np.column_stack(
        [
            (responsibilities * term).sum(axis=1)
            for term in (1, dx, dy, xx, yy, xy, log_density)
        ]
    )


def _maximisation_step(
    model: np.ndarray, sums: np.ndarray, least_sd: float
) -> np.ndarray:
    """Run the M-step, clamping covariance eigenvalues to at least ``least_sd ** 2``."""
    weights = np.maximum(sums[:, 0], 1e-9)
    dx, dy, xx, yy, xy = sums[:, 1:6].T / weights
    covariances = np.array(
        [[xx - dx * dx, xy - dx * dy], [xy - dx * dy, yy - dy * dy]]
    ).transpose(2, 0, 1)
    eigvals, eigvecs = np.linalg.eigh(covariances)
    # Clamp slightly above the variance floor so that rounding error can't push an eigenvalue below it.
    clamped = (
        eigvecs * np.maximum(eigvals, least_sd**2 * (1 + 1e-6))[:, None, :]
    ) @ eigvecs.transpose(0, 2, 1)
    means = model[:, _MEAN] + np.column_stack([dx, dy])
    return np.column_stack(
        [
            weights / weights.sum(),
            means,
            clamped[:, 0, 0],
            clamped[:, 1, 1],
            clamped[:, 0, 1],
        ]
    )


def _fit_mixture(
    cells: np.ndarray, generator: np.random.Generator, k: int, least_sd: float
) -> tuple[float, np.ndarray]:
    """Fit a Gaussian mixture to the summary cells and return its loss and parameters.

    One narrow component is initialised on the densest cell, since broad components never converge to a sharp peak.
    """
    weights = cells[:, _MASS]
    variance = np.average(
        (cells[:, _MEAN] - np.average(cells[:, _MEAN], 0, weights)) ** 2, 0, weights
    ).mean()
    model = np.zeros((k, 6))
    model[:, _MASS] = 1 / k
    model[:, _MEAN] = cells[
        [
            weights.argmax(),
            *generator.choice(len(cells), k - 1, p=weights / weights.sum()),
        ],
        _MEAN,
    ]
    model[:, 3:5] = (
        least_sd**2
        + variance * np.array([0, *4.0 ** -generator.integers(4, size=k - 1)])[:, None]
    )
    for _ in range(_SUMMARY_STEPS):
        sums = _expectation_step(cells, model)
        model = _maximisation_step(model, sums, least_sd)
    return -sums[:, 6].sum(), model
