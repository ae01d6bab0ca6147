"""Tests for the skew-resistant join, distributed ranking, sampling and connected components."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from hailgrid.operators.components import connected_components
from hailgrid.operators.lookup import (
    BROADCAST_BYTES_CONF,
    MIN_PAIRS_PER_TASK_CONF,
    Lookup,
)
from hailgrid.operators.ranking import get_latest_versions, add_global_row_number
from hailgrid.operators.sampling import stratified_sample
from tests.support.plans import get_physical_plan
from tests.support.session import frame, collect_sorted_tuples, using_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, either_join, how):
    probe_df = frame(
        spark,
        "key int, a int",
        [(1, i % 7) for i in range(60)] + [(2, 0), (3, 0), (None, 0)],
    )
    lookup_df = frame(
        spark,
        "key int, b int",
        [(1, i % 5) for i in range(20)] + [(2, 1), (4, 1), (None, 1)],
    )
    expected = probe_df.join(
        lookup_df.toDF("other", "b"), expr("key = other AND a < b"), how
    ).drop("other")
    assert collect_sorted_tuples(
        Lookup(lookup_df, ["key"]).join(probe_df, expr("a < b"), how)
    ) == collect_sorted_tuples(expected)


def test_lookup_broadcasts_only_when_measured_size_is_below_threshold(spark):
    probe_df = spark.range(10).toDF("key")
    narrow_df, wide_df = (
        probe_df.selectExpr("key", f"array(repeat('x', {size})) AS texts")
        for size in (1, 5000)
    )
    with using_settings(spark, {BROADCAST_BYTES_CONF: "10000"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            Lookup(narrow_df, ["key"]).join(probe_df)
        )
        assert "SortMergeJoin" in get_physical_plan(
            Lookup(wide_df, ["key"]).join(probe_df)
        )


def test_hot_key_with_identical_rows_is_spread_across_tasks(spark):
    probe_df = spark.range(6000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(300).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    with using_settings(
        spark, {BROADCAST_BYTES_CONF: "0", MIN_PAIRS_PER_TASK_CONF: "10"}
    ):
        joined = Lookup(lookup_df, ["key"]).join(probe_df)
        partition_sizes = [
            count for _, count in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 2000 * 100 + 200
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1000).selectExpr("id * 7 % 1000 AS value")
    with using_settings(spark, NO_COALESCE_CONF):
        assert collect_sorted_tuples(add_global_row_number(df, [desc("value")])) == [
            (value, 1000 - value) for value in range(1000)
        ]
    assert add_global_row_number(df.limit(0), ["value"]).isEmpty()


def test_deduplication_keeps_latest_version_even_with_nulls(spark):
    versions = [(1, 1, 5), (1, 2, None), (1, 2, None), (2, 1, 3)]
    df = frame(spark, "trip_id long, received_at int, fare double", versions)
    assert collect_sorted_tuples(get_latest_versions(df)) == [(1, 2, None), (2, 1, 3)]


def test_stratified_sample_has_exact_sizes_and_is_deterministic(spark, either_join):
    df = spark.range(3000).selectExpr(
        "id", "int(id >= 1) + int(id >= 11) + int(id >= 22) AS s"
    )
    sample = collect_sorted_tuples(
        stratified_sample(df, ["s"], "id", one_in=10, rows_per_lot=40)
    )
    assert Counter((s, weight) for _, s, weight in sample) == {
        (0, 1): 1,
        (1, 10): 1,
        (2, 5.5): 2,
        (3, 2978 / 298): 298,
    }
    assert sample == collect_sorted_tuples(
        stratified_sample(df.repartition(3), ["s"], "id", one_in=10, rows_per_lot=40)
    )
    bucket_counts = Counter(row_id // 1000 for row_id, _, _ in set(sample))
    assert all(70 < bucket_counts[bucket] < 130 for bucket in range(3))


@pytest.mark.parametrize("links_per_task", [100_000, 300])
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, links_per_task
):
    ids = random.Random(3).sample(range(-(10**12), 10**12), 2600)
    chain = ids[:2000]
    star = ids[2000:2500]
    isolated = ids[2500:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        (isolated[0], isolated[0]),
        (chain[1], chain[0]),
    ]
    nodes = frame(spark, "id long", zip(ids))
    components = connected_components(
        nodes, "id", frame(spark, "a long, b long", edges), links_per_task
    )
    expected = (
        dict.fromkeys(chain, min(chain))
        | dict.fromkeys(star, min(star))
        | dict(zip(isolated, isolated))
    )
    assert collect_sorted_tuples(components) == sorted(expected.items())
