"""Check that approximations meet their error bounds and that models outperform baselines on held-out days."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from hailgrid.functions.planar import Box
from hailgrid.operators import demand, density, mixtures
from hailgrid.operators.boxes import weighted_positions
from hailgrid.operators.medians import geometric_medians
from hailgrid.plans import areas, ingest, models, zones
from hailgrid.sources import delimited
from hailgrid.sources.tables_sql import (
    EXPORT_CTE,
    IN_BOX,
    IN_STUDY_AREA,
    LOCATION,
    ON_GRID,
    POINTS_CTE,
    TRIPS_CTE,
    boxes,
    shapes,
)
from tests.support.compare import (
    query_to_numpy,
    run_duckdb_query,
    pairwise_distances,
    load_study_points,
)
from tests.support.session import frame, collect_sorted_tuples

XY_SCHEMA = "x double, y double"


def exact_density(points: np.ndarray, grid_size: int, bandwidth: float) -> np.ndarray:
    centres = (
        points.min(axis=0)
        + np.ptp(points, axis=0) * (np.arange(grid_size)[:, None] + 0.5) / grid_size
    )
    kernel_x, kernel_y = (
        np.exp(-(((centres[:, [axis]] - points[:, axis]) / bandwidth) ** 2) / 2)
        for axis in (0, 1)
    )
    return (kernel_x @ kernel_y.T).ravel() * 1e6 / (2 * math.pi * bandwidth**2)


def assert_close_surface(surface_df, expected):
    estimates = [value for _, _, value in collect_sorted_tuples(surface_df)]
    np.testing.assert_allclose(
        estimates, expected, rtol=0.01, atol=1e-5 * expected.max()
    )


def test_kernel_density_is_within_tolerance_on_sample_data(spark, sample_dir):
    expected = exact_density(load_study_points(sample_dir), 250, 400)
    assert_close_surface(areas.kernel_density_surface(spark, sample_dir), expected)


@pytest.mark.parametrize("size", [30.0, 200_000.0])
def test_kernel_density_with_cells_much_smaller_or_larger_than_bandwidth(spark, size):
    points = np.array([(0, 0), (1, 1), (0.31, 0.52), (0.31, 0.52)]) * size
    surface_df = density.kernel_density(
        frame(spark, XY_SCHEMA, points), Box(0, 0, size, size), 10, 400
    )
    assert_close_surface(surface_df, exact_density(points, 10, 400))


def test_peak_basins_follow_long_density_gradient(spark):
    points = [(x + 0.5, 0.5) for x in range(40) for _ in range(x + 1)]
    basins_df = density.peak_basins(frame(spark, XY_SCHEMA, points), side=1)
    assert collect_sorted_tuples(basins_df, "gx", "peak_gx", "moves") == [
        (x, 38, abs(38 - x)) for x in range(40)
    ]


def min_total_distance(points: np.ndarray) -> float:
    """Estimate the minimum total distance to the points with a coarse-to-fine grid search."""
    offsets = np.mgrid[-4:5, -4:5].reshape(2, -1).T / 4
    best_point = points.mean(axis=0)
    radius = np.ptp(points, axis=0).max()
    for _ in range(25):
        totals = pairwise_distances(best_point + radius * offsets, points).sum(axis=1)
        best_point = best_point + radius * offsets[totals.argmin()]
        radius = radius / 2
    return totals.min()


def assert_medians(actual, groups):
    assert [row[0] for row in actual] == sorted(groups)
    for name, count, x, y, total_distance in actual:
        points = np.array(groups[name], float)
        assert (count, total_distance) == (
            len(points),
            pytest.approx(pairwise_distances(np.array([(x, y)]), points).sum()),
        )
        assert total_distance <= 1.001 * min_total_distance(points)


def test_geometric_medians_handle_edge_cases(spark):
    groups = {
        "one spot": [(-8234567.1, 4976543.3)] * 7,
        "two spots": [(0, 0), (10, 0)],
        "on a line": [(x * x, 3 * x * x) for x in range(30)],
        "at the stand": [(0, 0)] * 51 + [(1000 + i, i % 3) for i in range(50)],
        "just off the stand": [(0, 0)] * 70 + [(100, 100)] * 50 + [(100, -100)] * 50,
        "with a stray": [(i % 10, i // 10) for i in range(100)] + [(1e7, 1e7)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    positions_df = weighted_positions(
        frame(spark, f"name string, {XY_SCHEMA}", rows), ["name", "x", "y"]
    )
    actual = collect_sorted_tuples(geometric_medians(positions_df, "name"))
    assert_medians(actual, groups)
    assert ("one spot", 7, -8234567.1, 4976543.3, 0.0) in actual


def test_zone_medians_are_within_tolerance_on_sample_data(spark, sample_dir):
    zone_points_sql = f"""WITH {POINTS_CTE}, {boxes("zones")} SELECT rectangle, list([x, y]) AS points
        FROM (SELECT DISTINCT * EXCLUDE (zone_id) FROM boxes) JOIN points ON {IN_BOX} GROUP BY rectangle"""
    groups = dict(
        zip(*run_duckdb_query(sample_dir, zone_points_sql).to_pydict().values())
    )
    assert_medians(
        collect_sorted_tuples(zones.zone_median_points(spark, sample_dir)), groups
    )


def test_distinct_position_counts_are_within_five_percent(spark, sample_dir):
    reference_sql = f"""WITH {TRIPS_CTE}, {boxes("zones")}
        SELECT rectangle, coalesce(month, 'all'), count(*), count(DISTINCT (lon, lat))
        FROM (SELECT DISTINCT * EXCLUDE (zone_id) FROM boxes)
        JOIN (SELECT *, strftime(pickup_ts, '%Y-%m') AS month FROM timed) ON {IN_BOX}
        GROUP BY rectangle, ROLLUP (month)"""
    expected = sorted(
        zip(*run_duckdb_query(sample_dir, reference_sql).to_pydict().values())
    )
    actual = collect_sorted_tuples(zones.zone_distinct_positions(spark, sample_dir))
    assert actual == [(*row[:3], pytest.approx(row[3], rel=0.05)) for row in expected]


def test_stratified_sample_represents_every_location(spark, sample_dir, tmp_path):
    source_rows = list(
        zip(
            *run_duckdb_query(
                sample_dir, f"WITH {EXPORT_CTE} SELECT *, {LOCATION} FROM exported"
            )
            .to_pydict()
            .values()
        )
    )
    stratum_sizes = Counter(row[3:] for row in source_rows)
    subset = collect_sorted_tuples(
        ingest.stratified_pickup_subset(spark, sample_dir, f"{tmp_path}/subset")
    )
    assert {row[:5] for row in subset} <= set(source_rows)
    assert Counter(row[3:] for row in set(subset)) == {
        (*location, size / math.ceil(size / 100)): math.ceil(size / 100)
        for location, size in stratum_sizes.items()
    }
    written_df = delimited.read_points(spark, f"{tmp_path}/subset").selectExpr(
        "double(x)", "double(y)"
    )
    assert collect_sorted_tuples(written_df) == sorted(row[1:3] for row in subset)


def test_k_means_converges_and_assigns_points_to_nearest_centre(spark, sample_dir):
    points = load_study_points(sample_dir, where=IN_STUDY_AREA)
    model = np.array(
        collect_sorted_tuples(models.pickup_cluster_centres(spark, sample_dir))
    )
    labels = pairwise_distances(points, model[:, 1:3]).argmin(axis=1)
    clusters = [points[labels == label] for label in range(20)]
    assert model[:, [0, 3]].tolist() == [
        [centre_id, len(cluster)] for centre_id, cluster in enumerate(clusters, start=1)
    ]
    np.testing.assert_allclose(
        model[:, 4],
        [((c - centre) ** 2).sum() for c, centre in zip(clusters, model[:, 1:3])],
    )
    assert model[:, 4].sum() <= 0.1 * points.var(axis=0).sum() * len(points)
    assert (
        sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)
        >= 0.99 * model[:, 4].sum()
    )


def test_fewer_than_k_positions_yield_one_centre_each_and_empty_mixture(spark):
    coords = [(-8234567.1, 4976543.3), (-8234567.2, 4976543.3), (-8200000.7, 4900000.9)]
    points_df = frame(spark, XY_SCHEMA, coords * 7)
    assert collect_sorted_tuples(mixtures.k_means(points_df, 5).drop("centre_id")) == [
        (*coord, 7, 0) for coord in sorted(coords)
    ]
    assert mixtures.gaussian_mixture(points_df, 4, least_sd=100).isEmpty()


def test_density_model_outperforms_single_gaussian_without_covariance_collapse(
    spark, sample_dir
):
    points = load_study_points(sample_dir, where=IN_STUDY_AREA)

    def gaussian_pdf(mean, covariance):
        mahalanobis_sq = (
            (points - mean) @ np.linalg.inv(covariance) * (points - mean)
        ).sum(axis=1)
        return np.exp(-mahalanobis_sq / 2) / (
            2 * math.pi * math.sqrt(np.linalg.det(covariance))
        )

    model = np.array(
        collect_sorted_tuples(models.pickup_density_model(spark, sample_dir))
    )
    weights = model[:, 1]
    means = model[:, 2:4]
    covariances = model[:, [[4, 6], [6, 5]]]
    assert model[:, 0].tolist() == list(range(1, 9))
    assert (
        weights.sum() == pytest.approx(1)
        and weights.min() > 0
        and (np.diff(weights) <= 0).all()
    )
    assert np.linalg.eigvalsh(covariances).min() >= 100**2
    mixture_density = sum(
        weight * gaussian_pdf(*params)
        for weight, *params in zip(weights, means, covariances)
    )
    assert (
        np.log(
            mixture_density
            / gaussian_pdf(points.mean(axis=0), np.cov(points.T, bias=True))
        ).mean()
        >= 0.8
    )


@pytest.fixture(scope="module")
def daily_counts(sample_dir) -> np.ndarray:
    """Return pickup counts indexed by x, y and day of the study period."""
    cells_sql = f"""WITH {TRIPS_CTE} SELECT x + 7450, y - 4050, pickup_ts::DATE - DATE '2012-01-01' AS day
        FROM timed WHERE {ON_GRID} AND day BETWEEN 0 AND 90"""
    counts = np.zeros((81, 41, 91))
    np.add.at(counts, tuple(query_to_numpy(sample_dir, cells_sql).T), 1)
    return counts


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir, daily_counts):
    series = daily_counts[daily_counts[:, :, :77].any(axis=2)]
    forecast_rows = collect_sorted_tuples(
        models.cell_demand_forecast(spark, sample_dir)
    )
    actual, predicted = np.array([row[3:] for row in forecast_rows]).T.reshape(
        2, -1, 14
    )
    assert (actual == series[:, 77:]).all() and predicted.min() >= 0
    model_error, baseline_error = (
        ((np.log1p(p) - np.log1p(actual)) ** 2).sum()
        for p in (predicted, np.tile(series[:, 70:77], 2))
    )
    assert model_error <= 0.9 * baseline_error


def test_forecast_captures_trend_and_seasonality_without_leakage(spark):
    series = [round(1000 * 1.05 ** (day // 7) * (1 + day % 7)) for day in range(49)]
    locations_df = frame(
        spark,
        "x int, y int, series array<long>",
        [(0, 0, series), (1, 0, series[:42] + [0] * 7)],
    )
    predicted = [
        row[-1]
        for row in collect_sorted_tuples(
            demand.forecast(locations_df, training_weeks=6)
        )
    ]
    assert predicted[:7] == predicted[7:] == pytest.approx(series[42:], rel=0.01)


def test_hot_spot_probabilities_outperform_persistence_and_base_rate(
    spark, sample_dir, daily_counts
):
    padded = np.pad(daily_counts, ((1, 1), (1, 1), (0, 0)))
    neighbourhood_sums = sum(
        padded[i : i + 81, j : j + 41] for i in range(3) for j in range(3)
    )
    std_error = daily_counts.std(axis=(0, 1)) * math.sqrt((9 * 3321 - 81) / 3320)
    expected_labels = (
        (neighbourhood_sums - 9 * daily_counts.mean(axis=(0, 1))) / std_error >= 1.96
    ).reshape(-1, 91)
    prediction_rows = collect_sorted_tuples(
        models.next_day_hot_spot_model(spark, sample_dir)
    )
    is_hot, probabilities = np.array([row[3:] for row in prediction_rows]).T.reshape(
        2, -1, 14
    )
    assert (
        is_hot == expected_labels[:, 77:]
    ).all() and 0 <= probabilities.min() <= probabilities.max() <= 1
    brier_score, *baseline_scores = (
        ((p - is_hot) ** 2).mean()
        for p in (
            probabilities,
            expected_labels[:, 76:90],
            expected_labels[:, :77].mean(),
        )
    )
    assert brier_score < min(baseline_scores)


def test_rate_ratios_maximise_penalised_likelihood(spark, sample_dir):
    def count_by_cell(ctes: str, from_clause: str) -> np.ndarray:
        locations_sql = f"(SELECT {LOCATION} FROM {from_clause}) WHERE {ON_GRID}"
        cells_sql = (
            f"WITH {ctes} SELECT (x + 7450) * 41 + y - 4050 FROM {locations_sql}"
        )
        return np.bincount(
            query_to_numpy(sample_dir, cells_sql).ravel(), minlength=3321
        )

    format_kind_clause = (
        "centres JOIN usable USING (id) WHERE lower(trim(kind)) = '{}'".format
    )
    indicators = [
        count_by_cell(shapes("landmarks"), format_kind_clause(kind)) > 0
        for kind in models.MODELLED_KINDS
    ]
    design_matrix = np.column_stack([np.ones(3321), *indicators])
    terms = {
        term: values
        for term, *values in models.landmark_demand_model(spark, sample_dir).collect()
    }
    location_counts, rate_ratios = np.array(
        [terms[term] for term in ("intercept", *models.MODELLED_KINDS)]
    ).T
    coefficients = np.log(rate_ratios)
    assert (location_counts == design_matrix.sum(axis=0)).all()
    gradient = design_matrix.T @ (
        count_by_cell(POINTS_CTE, "points") - np.exp(design_matrix @ coefficients)
    ) - coefficients * [0, 1, 1, 1, 1]
    np.testing.assert_allclose(gradient, 0, atol=1e-7)


def test_hot_spot_probabilities_use_all_training_days_without_leakage(spark):
    def predict_probabilities(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
        rows = [
            (x, 0, day, scores[x, day], labels[x, day])
            for x, day in np.ndindex(scores.shape)
        ]
        result_df = demand.hot_spot_probabilities(
            frame(spark, "x int, y int, day int, score double, is_hot boolean", rows),
            14,
        )
        return np.array(collect_sorted_tuples(result_df, "x", "day", "probability"))[
            :, 2
        ].reshape(len(scores), -1)

    scores = np.random.default_rng(3).normal(
        np.linspace(0, 4, 40)[:, None], size=(40, 20)
    )
    baseline_probs = predict_probabilities(scores, scores > 1.96)

    perturbed_scores = np.where(np.arange(20) >= 17, 4 - scores, scores)
    perturbed_probs = predict_probabilities(perturbed_scores, perturbed_scores > 1.96)
    np.testing.assert_allclose(perturbed_probs[:, :4], baseline_probs[:, :4], atol=1e-9)
    assert np.abs(perturbed_probs[:, 4:] - baseline_probs[:, 4:]).max() > 1e-3

    # Location 0's features do not use these labels, so they can only affect its predictions through the fitted model.
    perturbed_labels = scores > 1.96
    perturbed_labels[1:, :7] = True
    assert (
        np.abs(
            predict_probabilities(scores, perturbed_labels)[0] - baseline_probs[0]
        ).max()
        > 1e-3
    )


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(mixtures, "_MAX_PASSES", 1)
    monkeypatch.setattr(demand, "_MOST_STEPS", 1)
    with pytest.raises(ArithmeticError, match="mixture"):
        mixtures.gaussian_mixture(
            frame(spark, XY_SCHEMA, [(0, 0), (5, 1), (9, 9)]), k=2, least_sd=1
        )
    with pytest.raises(ArithmeticError, match="Poisson"):
        demand.fit_poisson_rates(
            frame(spark, "near int, pickups long", [(0, 1), (1, 500)]), ["near"]
        )
