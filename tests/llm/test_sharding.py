"""Tests for balancing shards by byte size."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, expr

from hailgrid.llm import queries
from hailgrid.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.corpora import BLANK_TEXTS, assert_columns_preserved, corpus, random_text
from tests.support.session import collect_sorted_tuples


def compute_shard_loads(sizes, initial_loads) -> list[int]:
    assignments = largest_differencing(sizes, initial_loads)
    return [
        load
        + sum(size for size, assigned in zip(sizes, assignments) if assigned == shard)
        for shard, load in enumerate(initial_loads)
    ]


def validate_and_get_shard_loads(rows) -> list[int]:
    """Validate ``text, size, shard, slot`` rows and return the sorted shard sizes in bytes."""
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for text, size, shard, slot in rows:
        assert size == len((text or "").encode()) + 1
        shards_by_text[text].add(shard)
        slots_by_shard[shard].append(slot)
        loads[shard] += size
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads.values())


def test_largest_differencing_on_known_examples():
    # Greedy assignment to the least-loaded shard would give 13 and 17 here.
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0, 0])) == [8, 11, 11]
    assert compute_shard_loads([5, 3, 2], [0, 10, 10]) == [10, 10, 10]
    assert compute_shard_loads([], [1, 2]) == [1, 2] and compute_shard_loads(
        [4, 4], [0]
    ) == [8]


def test_sample_shards_are_balanced_within_tolerance(spark, sample_dir, sample_docs):
    actual = collect_sorted_tuples(queries.balanced_shards(spark, sample_dir))
    assert [(row[0], *row[2:4], row[6]) for row in actual] == [
        (doc_id, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sample_docs
    ]
    loads = validate_and_get_shard_loads(
        (text, row[1], *row[4:6]) for (_, text), row in zip(sample_docs, actual)
    )
    assert len(loads) == 16 and loads[-1] - loads[0] < 50


def test_balances_skewed_groups_across_batches_regardless_of_input_order(spark):
    rng = random.Random(1)
    texts = (
        [random_text(seed, rng.randint(1, 40)) for seed in range(2000)]
        + [random_text(-0.5, 30)] * 1000
        + ["x" * 30_000]
    )
    docs = list(enumerate(texts))
    actual, actual_reversed = (
        collect_sorted_tuples(
            assign_shards(corpus(spark, rows), 8, groups_per_task=200),
            "doc_id",
            "text",
            "size",
            "shard",
            "slot",
        )
        for rows in (docs, docs[::-1])
    )
    *other_loads, max_load = validate_and_get_shard_loads(row[1:] for row in actual)
    assert (
        max_load == 1000 * (len(texts[2000].encode()) + 1)
        and len(other_loads) == 7
        and other_loads[-1] - other_loads[0] < 10
    )
    assert actual == actual_reversed


def test_handles_edge_case_rows(spark):
    docs = [
        *enumerate(BLANK_TEXTS),
        *[(None, "é")] * 2,
        *[(5, "same")] * 3,
        (5, "y" * 2_000_000),
    ]
    result = assign_shards(corpus(spark, docs))
    assert validate_and_get_shard_loads(
        collect_sorted_tuples(result, "text", "size", "shard", "slot")
    ) == [2, 4, 6, 15, 2_000_001]
    assert_columns_preserved(result, "size", "shard", "slot")


def test_writes_shards_grouped_by_custom_key(spark, tmp_path):
    docs = corpus(spark, enumerate(["text"] * 12)).select(
        "doc_id", "text", expr("nullif(doc_id % 3, 0) AS host")
    )
    write_shards(assign_shards(docs, shards=3, group=col("host")), f"{tmp_path}/shards")
    for shard in range(3):
        rows = spark.read.parquet(f"{tmp_path}/shards/shard={shard}").collect()
        assert (
            sorted(row.slot for row in rows) == [0, 1, 2, 3]
            and len({row.host for row in rows}) == 1
        )
