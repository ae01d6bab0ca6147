"""Greedy maximum coverage: select the sites that cover the most points."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from hailgrid.operators.boxes import weighted_positions
from hailgrid.operators.distance import join_within_distance
from hailgrid.workspace import materialize, create_small_df


def choose_sites(
    points: DataFrame, sites: DataFrame, key: str, radius: float, count: int
) -> DataFrame:
    """Greedily select up to ``count`` sites, each covering the most points not yet covered.

    Returns ``place``, ``key``, the number of ``new_points`` and the cumulative ``covered_share``. Ties are broken
    by the lowest key.

    Points covered by the same set of sites are interchangeable, so they are grouped first. The points are joined
    once, and the greedy loop then runs on a table whose size depends only on how the circles overlap.
    """
    sites = materialize(sites.groupBy("cx", "cy").agg(F.min(key).alias(key)))
    # Group by a 128-bit fingerprint of the covering sites to avoid collecting them into a list.
    fingerprint = [
        expr(f"bit_xor(xxhash64({key}, {salt})) AS half_{salt}") for salt in (0, 1)
    ]
    point_groups = (
        join_within_distance(weighted_positions(points, ["x", "y"]), sites, radius)
        .groupBy("x", "y", "weight")
        .agg(*fingerprint)
        .groupBy("half_0", "half_1")
        .agg(expr("sum(weight) AS points"), expr("min((x, y)) AS member"))
        .select("member.x", "member.y", "points")
    )
    coverage = materialize(
        join_within_distance(point_groups, sites, radius).select(
            key, "x", "y", "points"
        )
    )
    selected = {}
    while len(selected) < count:
        covered = coverage.filter(col(key).isin(list(selected))).select("x", "y")
        gains = (
            coverage.join(covered, ["x", "y"], "left_anti")
            .groupBy(key)
            .agg(expr("sum(points) AS gain"))
        )
        best_site = gains.orderBy(desc("gain"), key).first()
        if best_site is None:
            break
        selected[best_site[key]] = best_site.gain
    point_count = points.count()
    covered_shares = (
        covered_count / point_count for covered_count in accumulate(selected.values())
    )
    rows = zip(range(1, count + 1), selected, selected.values(), covered_shares)
    key_type = sites.schema[key].dataType.simpleString()
    schema = f"place int, {key} {key_type}, new_points bigint, covered_share double"
    return create_small_df(points.sparkSession, rows, schema)
