"""Find trips that could have shared a cab."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, xxhash64

from hailgrid.functions.expressions import sql_double
from hailgrid.operators.lookup import (
    DEFAULT_MIN_PAIRS_PER_TASK,
    MIN_PAIRS_PER_TASK_CONF,
    Lookup,
    parallelism,
)
from hailgrid.workspace import materialize

_PLACES = ["x", "y", "to_x", "to_y"]
_RIDE = ["second", *_PLACES]
# A bucket over the five ride columns is considered dense if it has more trips than this.
_CROWD = 64
# Period length as a multiple of the time tolerance. At this value, one ride in six is replicated to a second period.
_PERIOD_LENGTH = 12
_RIDES_PER_PART = 400_000
_PAIRS_PER_BATCH = 1 << 18
# Cell indices wrap around so that all four fit in one key. Collisions only add candidate pairs.
_CELLS_PER_AXIS = 512


def find_rideshare_partners(trips: DataFrame, seconds: int, metres: float) -> DataFrame:
    """Return each ``trip_id`` with its ``partners`` count, ``best_partner`` and ``gap_seconds``.

    A trip starts at time ``second`` at ``x, y`` and ends at ``to_x, to_y``. Partners start within ``seconds`` of each
    other and are within ``metres`` at both pickup and dropoff. The best partner has the closest start time, with ties
    broken by lowest id. ``trips`` is scanned several times.

    In dense buckets, trips that match on all five columns are deduplicated into one ride; every other trip is its own
    ride. Rides are shuffled by time period only. Each task matches rides with similar endpoints and aggregates the
    pairs locally, so neither the pairs nor replicas for neighbouring cells are materialized.
    """
    # Pad by one unit so that rounding cannot drop a partner exactly at the threshold.
    tolerances = [seconds + 1, *[metres + 1] * len(_PLACES)]
    bucket = xxhash64(
        *(
            floor(col(name) / (2 * tolerance))
            for name, tolerance in zip(_RIDE, tolerances)
        )
    )
    trips = trips.dropna(subset=_RIDE).select("trip_id", *_RIDE, bucket.alias("bucket"))
    dense_buckets = Lookup(
        materialize(
            trips.groupBy("bucket").count().filter(f"count > {_CROWD}").drop("count")
        ),
        ["bucket"],
    )
    dense_trips = materialize(dense_buckets.join(trips, how="left_semi"))
    dense_rides = materialize(
        dense_trips.groupBy("bucket", *_RIDE).agg(
            expr("count(*) AS trips"), expr("min(trip_id) AS first_id")
        )
    )
    trips_with_ride_id = Lookup(dense_rides, ["bucket", *_RIDE]).join(dense_trips)
    duplicates = materialize(
        trips_with_ride_id.filter("trip_id > first_id").select("trip_id", "first_id")
    )
    sparse_rides = dense_buckets.join(trips, how="left_anti").selectExpr(
        *_RIDE, "1L AS trips", "trip_id AS first_id"
    )
    rides = sparse_rides.unionByName(dense_rides, allowMissingColumns=True)
    matches = materialize(
        _match_rides(_replicate_to_buckets(rides, tolerances[0]), seconds, metres)
    )

    min_duplicate_ids = Lookup(
        duplicates.groupBy("first_id").agg(expr("min(trip_id) AS twin")), ["first_id"]
    )
    canonical_matches = min_duplicate_ids.join(matches, how="left").selectExpr(
        "*", "first_id AS trip_id"
    )
    duplicate_matches = (
        Lookup(matches.filter("trips > 1"), ["first_id"])
        .join(duplicates)
        .selectExpr("*", "first_id AS twin")
    )
    return (
        canonical_matches.unionByName(duplicate_matches)
        .selectExpr(
            "*",
            "least(nearest, if(twin IS NULL, NULL, (0L AS gap, twin AS id))) AS best",
        )
        .selectExpr(
            "trip_id",
            "partners",
            "best.id AS best_partner",
            "int(best.gap) AS gap_seconds",
        )
    )


def _replicate_to_buckets(rides: DataFrame, tolerance: int) -> DataFrame:
    """Replicate each ride to every ``period`` within ``tolerance`` seconds, flagging its own with ``is_home``.

    To limit skew, a period with too many rides or a large share of the dense-bucket pairs is split into parts. Each
    ride is hashed to one ``part`` and replicated for every ``other_part`` it must be compared with. ``bucket`` is
    null for rides outside dense buckets.
    """
    spark = rides.sparkSession
    period_length = sql_double(_PERIOD_LENGTH * tolerance)
    periods_expr = f"explode(sequence(floor((second - {tolerance}) / {period_length}), floor((second + {tolerance}) / {period_length}))) AS period"
    replicated_rides = rides.selectExpr("*", periods_expr).selectExpr(
        "*", f"period = floor(second / {period_length}) AS is_home"
    )
    agg_exprs = [
        "sum(count) AS rides",
        "sum(if(bucket IS NULL, 0, pow(count, 2))) AS pairs",
    ]
    period_stats = materialize(
        replicated_rides.groupBy("period", "bucket")
        .count()
        .groupBy("period")
        .agg(*map(expr, agg_exprs))
    )
    min_pairs_per_task = int(
        spark.conf.get(MIN_PAIRS_PER_TASK_CONF, str(DEFAULT_MIN_PAIRS_PER_TASK))
    )
    pairs_per_task = period_stats.selectExpr(
        f"greatest(sum(pairs) / {4 * parallelism(spark)}, {min_pairs_per_task}, 1)"
    ).first()[0]
    num_parts_expr = f"ceil(greatest(rides / {_RIDES_PER_PART}, sqrt(pairs / {sql_double(pairs_per_task)}))) AS parts"
    return (
        Lookup(
            period_stats.selectExpr("period", num_parts_expr).filter("parts > 1"),
            ["period"],
        )
        .join(replicated_rides, how="left")
        .withColumn("part", expr("pmod(xxhash64(first_id), coalesce(parts, 1))"))
        .withColumn("other_part", expr("explode(sequence(0, coalesce(parts, 1) - 1))"))
    )


def _match_rides(replicated_rides: DataFrame, seconds: int, metres: float) -> DataFrame:
    """Return each ride's ``first_id``, ``trips`` count, ``partners`` per trip and ``nearest`` other ride in time."""

    def aggregate_matches(rides: pa.Table) -> pa.Table:
        rides = rides.sort_by("first_id")
        num_rides = len(rides)
        no_match = np.iinfo(np.int64).max
        start_times = rides["second"].to_numpy().astype(np.int64)
        trip_counts = rides["trips"].to_numpy()
        match_counts = np.zeros(num_rides, np.int64)
        best_keys = np.full(num_rides, no_match)
        for left, right in _iter_matching_pairs(rides, seconds, metres):
            np.add.at(match_counts, left, trip_counts[right])
            np.minimum.at(
                best_keys,
                left,
                np.where(
                    left == right,
                    no_match,
                    np.abs(start_times[left] - start_times[right]) * num_rides + right,
                ),
            )
        gap, nearest_idx = (
            pa.array(values, mask=best_keys == no_match)
            for values in np.divmod(best_keys, num_rides)
        )
        ids = rides["first_id"]
        result = pa.table(
            {
                "first_id": ids,
                "trips": trip_counts,
                "met": match_counts,
                "gap": gap,
                "id": ids.take(nearest_idx),
            }
        )
        return result.filter(rides["is_home"])

    id_type = dict(replicated_rides.dtypes)["first_id"]
    part_pair_expr = (
        "shiftleft(least(part, other_part), 32) + greatest(part, other_part) AS parts"
    )
    side_expr = "tinyint(sign(part - other_part)) AS side"
    # Every ride matches itself, so none is dropped. Subtract the self-match from the partner count.
    agg_exprs = [
        "sum(met) - 1 AS partners",
        "min((gap, id)) FILTER (WHERE gap IS NOT NULL) AS nearest",
    ]
    return (
        replicated_rides.selectExpr(
            "period", part_pair_expr, side_expr, "is_home", "first_id", "trips", *_RIDE
        )
        .repartition(parallelism(replicated_rides.sparkSession), "period", "parts")
        .groupBy("period", "parts")
        .applyInArrow(
            aggregate_matches,
            f"first_id {id_type}, trips long, met long, gap long, id {id_type}",
        )
        .groupBy("first_id", "trips")
        .agg(*map(expr, agg_exprs))
    )


def _iter_matching_pairs(
    rides: pa.Table, seconds: int, metres: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices pairing each ``is_home`` ride with its matches on the opposite ``side``.

    Side 0 is matched against itself. Cells are twice as wide as the distance tolerance, so matches lie in two cells
    per axis. With rides sorted by cell and time, those in the time window form a contiguous range in each of these
    16 cells.
    """
    start_times, side, is_home = (
        rides[name].to_numpy().astype(np.int64)
        for name in ("second", "side", "is_home")
    )
    coords = np.array([rides[name].to_numpy() for name in _PLACES], float)
    sorted_times = np.sort(start_times)
    scaled_coords = coords / (2 * (metres + 1))
    *strides, side_stride = (len(rides) + 1) * _CELLS_PER_AXIS ** np.arange(
        len(_PLACES) + 1
    )

    def compute_key_terms(cells: np.ndarray) -> np.ndarray:
        return (
            np.floor(cells).astype(np.int64)
            % _CELLS_PER_AXIS
            * np.array(strides)[:, None]
        )

    keys = (
        side * side_stride
        + compute_key_terms(scaled_coords).sum(axis=0)
        + sorted_times.searchsorted(start_times)
    )
    order = keys.argsort()
    keys = keys[order]
    probe_rows = order[is_home[order] > 0]
    window_start = (
        sorted_times.searchsorted(start_times[probe_rows] - seconds)
        - side[probe_rows] * side_stride
    )
    window_end = (
        sorted_times.searchsorted(start_times[probe_rows] + seconds, "right")
        - side[probe_rows] * side_stride
    )
    min_cells = np.floor(scaled_coords[:, probe_rows] - 0.5)
    for cell_key in map(
        sum,
        product(*zip(compute_key_terms(min_cells), compute_key_terms(min_cells + 1))),
    ):
        for probe_idx, sorted_idx in _iter_range_batches(
            keys.searchsorted(cell_key + window_start),
            keys.searchsorted(cell_key + window_end),
        ):
            left = probe_rows[probe_idx]
            right = order[sorted_idx]
            for x, y in (coords[2:], coords[:2]):
                is_close = (
                    np.sqrt((x[left] - x[right]) ** 2 + (y[left] - y[right]) ** 2)
                    <= metres
                )
                left, right = left[is_close], right[is_close]
            yield left, right


def _iter_range_batches(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand each ``[start, end)`` range into (range index, position) pairs, yielded in batches of bounded size."""
    range_ids = np.flatnonzero(ends > starts)
    lengths = ends[range_ids] - starts[range_ids]
    prefix_sums = lengths.cumsum() - lengths
    for batch_start, batch_end in pairwise(
        [
            *np.flatnonzero(np.diff(prefix_sums // _PAIRS_PER_BATCH, prepend=-1)),
            len(range_ids),
        ]
    ):
        batch_range_ids = range_ids[batch_start:batch_end]
        repeats = lengths[batch_start:batch_end]
        offsets = np.repeat(
            starts[batch_range_ids]
            - (prefix_sums[batch_start:batch_end] - prefix_sums[batch_start]),
            repeats,
        )
        yield np.repeat(batch_range_ids, repeats), offsets + np.arange(len(offsets))
