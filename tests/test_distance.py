"""Test distance joins, nearest neighbours and Ripley's statistics against brute-force distance matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hailgrid import workspace
from hailgrid.functions.planar import Box
from hailgrid.operators import distance, ripley, sharing
from hailgrid.operators.coverage import choose_sites
from hailgrid.operators.nearest import find_nearest_site
from hailgrid.operators.nearest_points import find_nearest_points
from hailgrid.operators.self_clustering import compute_self_clustering
from hailgrid.operators.sharing import find_rideshare_partners
from hailgrid.plans.colocation import pickup_self_clustering
from hailgrid.plans.proximity import landmark_distance_quantiles
from hailgrid.sources.tables_sql import IN_STUDY_AREA, TRIPS_CTE, easting, northing
from tests.support.compare import (
    query_to_numpy,
    pairwise_distances,
    load_landmark_centroids,
    load_study_points,
)
from tests.support.session import frame, collect_sorted_tuples


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    """Record the row count of each intermediate table written during the test."""
    row_counts, save_table = [], workspace.save_table

    def save_and_count(*args):
        table = save_table(*args)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(workspace, "save_table", save_and_count)
    return row_counts


def make_point_and_site_dfs(spark, points, sites):
    return (
        frame(
            spark,
            "point long, x double, y double",
            [(i, *row) for i, row in enumerate(points)],
        ),
        frame(
            spark,
            "site long, cx double, cy double",
            [(i, *row) for i, row in enumerate(sites)],
        ),
    )


def make_skewed_points(count: int, seed: int) -> np.ndarray:
    """Generate integer-valued points with many ties: a third at the origin, tight and wide clusters, and outliers."""
    rng = np.random.default_rng(seed)
    scales = rng.choice([0, 0, 0, 20, 20, 20, 3000, 3000, 5e6], (count, 1))
    return np.round(rng.normal(size=(count, 2)) * scales)


def test_distance_join_includes_boundary_points(spark, either_join):
    points = np.vstack([make_skewed_points(200, 1), [(3, 4)]])
    sites = make_skewed_points(40, 2)
    pairs_df = distance.join_within_distance(
        *make_point_and_site_dfs(spark, points, sites), 5.0
    )
    assert collect_sorted_tuples(pairs_df, "point", "site") == list(
        map(tuple, np.argwhere(pairwise_distances(points, sites) <= 5))
    )


@pytest.mark.parametrize(
    "radii", [[0.0, 0.0], [5.0, 10.0, 13.0], [500.0 * step for step in range(1, 11)]]
)
def test_pair_counts_are_exact_for_small_and_large_radii(spark, either_join, radii):
    points = make_skewed_points(600, 3)
    sites = make_skewed_points(150, 4)
    points_df, sites_df = make_point_and_site_dfs(spark, points, sites)
    rings_df = distance.ring_counts(points_df, sites_df, radii, by=["site"])
    counts_df = distance.pairs_by_radius(rings_df, radii, sites_df.select("site"))
    expected = (
        pairwise_distances(sites, points)[:, None, :] <= np.array(radii)[:, None]
    ).sum(axis=2)
    assert collect_sorted_tuples(counts_df, "site", "step", "pairs") == [
        (site, k + 1, n) for (site, k), n in np.ndenumerate(expected)
    ]


def test_ground_distance_join_crosses_antimeridian_and_pole(spark):
    coords = [(-179.999, 0), (179.98, 0), (180, 89.999), (10.017, 60), (10.019, 60)]
    points_df = frame(spark, "lon double, lat double", coords)
    centres_df = frame(
        spark,
        "centre_lon double, centre_lat double",
        [(179.999, 0), (0, 89.999), (10, 60)],
    )
    pairs_df = distance.join_within_ground_distance(points_df, centres_df, 1000)
    assert collect_sorted_tuples(pairs_df, "lon", "centre_lon") == [
        (-179.999, 179.999),
        (10.017, 10),
        (180, 0),
    ]


@pytest.mark.parametrize("max_sites_per_task", [1000, 10], ids=["in tasks", "by joins"])
def test_nearest_site_matches_brute_force(spark, max_sites_per_task):
    points = make_skewed_points(20_000, 5)
    sites = make_skewed_points(400, 6)
    distances = pairwise_distances(points, sites)
    result_df = find_nearest_site(
        *make_point_and_site_dfs(spark, points, sites), "site", max_sites_per_task
    )
    assert collect_sorted_tuples(result_df, "point", "site", "distance_m") == list(
        zip(range(20_000), distances.argmin(1), distances.min(1))
    )


@pytest.mark.parametrize("count", [3, 400])
def test_nearest_points_match_brute_force(spark, either_join, count):
    points = make_skewed_points(count, 7)
    sites = make_skewed_points(60, 8)
    nearest_ids = pairwise_distances(sites, points).argsort(axis=1, kind="stable")[
        :, :5
    ]
    result_df = find_nearest_points(
        *make_point_and_site_dfs(spark, points, sites), "point", "site", k=5
    )
    expected = [
        (site, i + 1, point) for (site, i), point in np.ndenumerate(nearest_ids)
    ]
    assert collect_sorted_tuples(result_df, "site", "place", "point") == expected


def test_sites_are_selected_by_marginal_coverage(spark):
    points = [(0, 0)] * 4 + [(10, 0)] * 3 + [(20, 0)] + [(100, 0)] * 2
    selected_df = choose_sites(
        *make_point_and_site_dfs(
            spark, points, [(15, 0), (5, 0), (5, 0), (100, 0), (0, 0)]
        ),
        "site",
        5.0,
        count=10,
    )
    assert collect_sorted_tuples(selected_df) == [
        (1, 1, 7, 0.7),
        (2, 3, 2, 0.9),
        (3, 0, 1, 1.0),
    ]


def test_colocation_labels_zero_pairs_dispersed_and_filters_to_study_area(spark):
    points_df, sites_df = make_point_and_site_dfs(
        spark, [(3, 4), (90, 90), (1e6, 1e6)], [(0, 0), (-50, 0)]
    )
    result_df = ripley.colocation(
        points_df, sites_df, radii=[5, 1], study_area=Box(0, 0, 100, 100)
    )
    assert collect_sorted_tuples(
        result_df, "distance_m", "pairs", "observed_l", "status"
    ) == [
        (1, 0, 0, "Dispersed"),
        (5, 1, pytest.approx(math.sqrt(10_000 / 2 / math.pi)), "Co-located"),
    ]
    assert ripley.colocation(points_df, sites_df.limit(0)).isEmpty()


def test_edge_correction_weights_at_corner_on_edge_and_near_edge(spark):
    centres_df = frame(
        spark, "cx double, cy double", [(0, 0), (500, 0), (997, 500), (500, 500)]
    )
    points_df = frame(
        spark,
        "x double, y double",
        [(0, 0), (1.5, 0), (500, 2.5), (997, 506), (500, 509.5)],
    )
    corrected_df = ripley.compute_edge_corrected_l(
        points_df, centres_df, Box(0, 0, 1000, 1000)
    )
    _, pair_counts, weighted_counts = zip(
        *collect_sorted_tuples(corrected_df, "step", "pairs", "weighted_pairs")
    )
    assert pair_counts == (1, 2, 3, 3, 3, 4, 4, 4, 4, 5)
    assert np.diff(weighted_counts, prepend=0) == pytest.approx(
        [1, 4, 2, 0, 0, 1.5, 0, 0, 0, 1]
    )


def count_exact_self_pairs(points: np.ndarray, radii) -> np.ndarray:
    blocks = (pairwise_distances(block, points) for block in np.array_split(points, 20))
    distances_in_range = np.concatenate(
        [block[(block > 0) & (block <= radii[-1])] for block in blocks]
    )
    return np.searchsorted(np.sort(distances_in_range), radii, "right")


def test_self_clustering_is_within_tolerance_on_sample_data(spark, sample_dir):
    points = load_study_points(sample_dir)
    _, radii, pair_counts, observed_l = np.array(
        collect_sorted_tuples(pickup_self_clustering(spark, sample_dir))
    ).T
    np.testing.assert_allclose(
        pair_counts, count_exact_self_pairs(points, radii), rtol=0.01
    )
    n = len(points)
    area = np.ptp(points, axis=0).prod()
    np.testing.assert_allclose(
        observed_l, np.sqrt(pair_counts * area / (n * (n - 1)) / math.pi)
    )


def test_self_clustering_is_within_tolerance_with_many_distances_near_radius(spark):
    sites = np.random.default_rng(4).uniform(0, 49_900, (400, 2))
    shifted_sites = [sites + (dx, 0) for dx in (0, 8, 51, 59) for _ in range(3)]
    points = np.vstack([*shifted_sites, [(0, 0), (50_000, 50_000)]])
    estimates_df = compute_self_clustering(frame(spark, "x double, y double", points))
    _, radii, pair_counts = np.array(
        collect_sorted_tuples(estimates_df, "step", "distance_m", "pairs")
    ).T
    np.testing.assert_allclose(
        pair_counts, count_exact_self_pairs(points, radii), rtol=0.05, atol=20
    )


def test_self_clustering_is_exact_with_zero_tolerance(spark):
    points = np.vstack(
        [np.random.default_rng(5).integers(0, 12, (300, 2)), [(0, 0), (1000, 1000)]]
    ).astype(float)
    counts_df = compute_self_clustering(
        frame(spark, "x double, y double", points), relative_error=0, absolute_error=0
    )
    _, radii, pair_counts = np.array(
        collect_sorted_tuples(counts_df, "step", "distance_m", "pairs")
    ).T
    assert pair_counts.tolist() == count_exact_self_pairs(points, radii).tolist()


def test_self_clustering_is_within_tolerance_for_dense_cells(spark):
    points = np.vstack(
        [
            np.random.default_rng(9).normal(0, 150, (5000, 2)),
            [(0, 0)] * 300,
            [(1e5, 1e5)],
        ]
    )
    estimates_df = compute_self_clustering(frame(spark, "x double, y double", points))
    _, radii, pair_counts = np.array(
        collect_sorted_tuples(estimates_df, "step", "distance_m", "pairs")
    ).T
    np.testing.assert_allclose(
        pair_counts, count_exact_self_pairs(points, radii), rtol=0.01
    )


def test_self_clustering_limits_materialized_rows(spark, stored_rows):
    points = np.vstack(
        [np.random.default_rng(3).normal(0, 400, (4000, 2)), [(1e5, 1e5)]]
    )
    estimates_df = compute_self_clustering(frame(spark, "x double, y double", points))
    _, radii, pair_counts = np.array(
        collect_sorted_tuples(estimates_df, "step", "distance_m", "pairs")
    ).T
    np.testing.assert_allclose(
        pair_counts, count_exact_self_pairs(points, radii), rtol=0.01
    )
    assert sum(stored_rows) < 2 * len(points)


def test_self_clustering_is_exact_for_dense_blocks_with_zero_tolerance(spark):
    dense_points = np.random.default_rng(6).integers(0, 90, (1500, 2)) / 4
    points = np.vstack(
        [dense_points, dense_points[:200] + 1e-3, [(0, 0), (1000, 1000)]]
    )
    counts_df = compute_self_clustering(
        frame(spark, "x double, y double", points), relative_error=0, absolute_error=0
    )
    _, radii, pair_counts = np.array(
        collect_sorted_tuples(counts_df, "step", "distance_m", "pairs")
    ).T
    assert pair_counts.tolist() == count_exact_self_pairs(points, radii).tolist()


def test_distance_quantiles_are_within_rank_error(spark, sample_dir):
    columns = f"hour(pickup_ts), {easting('lon')}, {northing('lat')}"
    trips = query_to_numpy(
        sample_dir,
        f"WITH {TRIPS_CTE} SELECT {columns} FROM timed WHERE {IN_STUDY_AREA}",
    )
    nearest_distances = pairwise_distances(
        trips[:, 1:], load_landmark_centroids(sample_dir)[:, 1:]
    ).min(axis=1)
    summary = collect_sorted_tuples(landmark_distance_quantiles(spark, sample_dir))
    assert [row[0] for row in summary] == np.unique(trips[:, 0]).tolist()
    for hour, pickups, *estimates in summary:
        exact_distances = nearest_distances[trips[:, 0] == hour]
        assert pickups == len(exact_distances)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (exact_distances < estimate - 1e-4).mean() <= quantile + 0.001
            assert (exact_distances <= estimate + 1e-4).mean() >= quantile - 0.001


def test_rideshare_matching_handles_identical_rides_and_inclusive_thresholds(
    spark, either_join
):
    rides = np.random.default_rng(7).integers(-1, 2, (200, 5)) * (10, 3, 4, 5, 0)
    rides = np.vstack([rides, [(500, 0, 0, 0, 0)]])
    time_gaps = np.abs(rides[:, :1] - rides[:, 0])
    is_match = (
        (time_gaps <= 10)
        & (pairwise_distances(rides[:, 1:3], rides[:, 1:3]) <= 5)
        & (pairwise_distances(rides[:, 3:], rides[:, 3:]) <= 5)
    )
    np.fill_diagonal(is_match, False)
    best_matches = [
        min(zip(gaps[mask], mask.nonzero()[0]), default=(None, None))
        for gaps, mask in zip(time_gaps, is_match)
    ]
    schema = "trip_id long, second long, x double, y double, to_x double, to_y double"
    result_df = find_rideshare_partners(
        frame(
            spark,
            schema,
            [(trip_id, *ride) for trip_id, ride in enumerate(rides.tolist())],
        ),
        10,
        5,
    )
    assert collect_sorted_tuples(result_df) == [
        (trip_id, is_match[trip_id].sum(), partner_id, gap)
        for trip_id, (gap, partner_id) in enumerate(best_matches)
    ]


def assert_exact_ride_matches(
    spark, rides: np.ndarray, max_gap_s: int, max_distance_m: float
) -> None:
    time_gaps = np.abs(rides[:, :1] - rides[:, 0])
    distances = np.maximum(
        pairwise_distances(rides[:, 1:3], rides[:, 1:3]),
        pairwise_distances(rides[:, 3:], rides[:, 3:]),
    )
    is_match = (
        (time_gaps <= max_gap_s)
        & (distances <= max_distance_m)
        & ~np.eye(len(rides), dtype=bool)
    )
    best_matches = [
        min(zip(gaps[mask], mask.nonzero()[0]), default=(None, None))
        for gaps, mask in zip(time_gaps, is_match)
    ]
    schema = "trip_id long, second long, x double, y double, to_x double, to_y double"
    trips_df = frame(
        spark, schema, [(trip_id, *ride) for trip_id, ride in enumerate(rides.tolist())]
    )
    actual = collect_sorted_tuples(
        find_rideshare_partners(trips_df, max_gap_s, max_distance_m)
    )
    assert is_match.any() and actual == [
        (trip_id, is_match[trip_id].sum(), partner_id, gap)
        for trip_id, (gap, partner_id) in enumerate(best_matches)
    ]


def test_rideshare_matching_limits_materialized_rows(spark, either_join, stored_rows):
    rides = np.random.default_rng(11).integers(
        (-300, -15, -15, -15, -15), (300, 15, 15, 15, 15), (2000, 5)
    )
    assert_exact_ride_matches(spark, rides, 10, 5)
    assert sum(stored_rows) < 2 * len(rides)


def test_rideshare_matching_handles_skew_and_split_time_partitions(
    spark, either_join, monkeypatch
):
    rng = np.random.default_rng(12)
    scattered = rng.integers((-150, -9, -9, -9, -9), (150, 9, 9, 9, 9), (900, 5))
    near_duplicates = rng.integers(0, 5, (400, 5))
    duplicates = np.tile((119, 1, 1, 1, 1), (200, 1))
    wrapped = near_duplicates[:50] + (0, 12 * 512, 0, 0, 0)
    monkeypatch.setattr(sharing, "_RIDES_PER_PART", 200)
    assert_exact_ride_matches(
        spark,
        rng.permutation(np.vstack([scattered, near_duplicates, duplicates, wrapped])),
        10,
        5,
    )
