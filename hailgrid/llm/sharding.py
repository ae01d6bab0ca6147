"""Byte-balanced sharding using the largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    length,
    lit,
    pmod,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from hailgrid.llm.documents import (
    salted_join,
    with_doc_key,
    text_bytes,
    restore_input_columns,
)
from hailgrid.operators.lookup import parallelism
from hailgrid.workspace import materialize, scratch_scope

_ROWS_PER_SECTION = 100_000
_MIN_SECTIONS = 64


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    group: Column | None = None,
    groups_per_task: int = 10_000,
) -> DataFrame:
    """Add each row's ``size`` (text bytes plus 1), ``shard``, and ``slot`` (a contiguous, 0-based index in the shard).

    Rows with the same ``group`` value, including null, go to the same shard. By default rows are grouped by text, with
    null treated as empty. Duplicate rows get distinct slots. Some shards stay empty if there are too few groups. If a
    group exceeds the average shard size, the remaining rows are balanced across the other shards.

    The assignment depends only on the rows, not on their order or partitioning.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    group_key = text_bytes() if group is None else to_json(struct(group.alias("group")))
    digest = unhex(substring(sha2(group_key, 256), 1, 32))
    keyed_docs = with_doc_key(
        docs, group=digest, size=length(text_bytes()).cast("long") + 1
    )
    # Number the slots in sections of a shard so that no task has to sort a whole shard.
    n_sections = max(_MIN_SECTIONS, math.ceil(docs.count() / _ROWS_PER_SECTION))
    keyed_docs = keyed_docs.withColumn(
        "section", pmod(xxhash64("_id", "_variant"), n_sections)
    )
    with scratch_scope() as persist:
        aggregates = [F.sum("size").alias("bytes"), count("*").alias("count")]
        group_sections = materialize(
            keyed_docs.groupBy("group", "section").agg(*aggregates)
        )
        groups = group_sections.groupBy("group").agg(
            F.sum("bytes").alias("bytes"), F.sum("count").alias("count")
        )
        assignments = persist(
            _assign_group_shards(materialize(groups), shards, groups_per_task).drop(
                "bytes"
            )
        )
        slot_offsets = persist(_first_slots(group_sections, assignments, n_sections))

    sharded = salted_join(keyed_docs, assignments, "group", spread=["section"]).drop(
        "count"
    )
    with_offsets = sharded.withColumn("section", _shard_section_id(n_sections)).join(
        slot_offsets, "section"
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("section").orderBy("_id", "_variant"))
        - 1
    )
    return restore_input_columns(
        docs, with_offsets, size=col("size"), shard=col("shard"), slot=slot
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new Parquet table, partitioned by shard and sorted by slot."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def largest_differencing(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return the shard assigned to each item, given the shards' existing ``loads``.

    Each item starts as its own partial partition, and the loads form one more. The two partitions with the largest
    spread are merged, pairing the largest subset of one with the smallest of the other, until only one remains.
    """
    shards = len(loads)
    # Subsets are (bytes, label), largest first. Labels from 0 to `shards` - 1 are shards, then items; -1 means empty.
    parents = list(range(shards + len(sizes)))
    partitions = [sorted(zip(loads, range(shards)), reverse=True)]
    partitions += (
        [(size, label)] + [(0, -1)] * (shards - 1)
        for label, size in enumerate(sizes, shards)
    )
    heap = [
        (subsets[-1][0] - subsets[0][0], tiebreaker, subsets)
        for tiebreaker, subsets in enumerate(partitions)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        subsets = []
        for (load, label), (other_load, other_label) in zip(first, reversed(second)):
            low, high = sorted((label, other_label))
            if low >= 0:
                parents[high] = low
            subsets.append((load + other_load, low if low >= 0 else high))
        subsets.sort(reverse=True)
        heapq.heappush(heap, (subsets[-1][0] - subsets[0][0], tiebreaker, subsets))
    for label, parent in enumerate(parents):
        parents[label] = parents[parent]
    return parents[shards:]


def _assign_group_shards(
    groups: DataFrame, shards: int, groups_per_task: int
) -> DataFrame:
    """Assign a ``shard`` to each group in three passes, each starting from the loads left by the previous passes.

    A single task assigns the largest groups first. The rest are hashed into buckets, except that the smallest all go
    to bucket 0. The other buckets are assigned in parallel, each correcting its share of the imbalance, and bucket 0
    is assigned last to correct what remains.
    """
    large_cutoff, small_cutoff = (
        lit(
            groups.orderBy(sort_fn("bytes"))
            .limit(groups_per_task)
            .agg(agg_fn("bytes"))
            .first()[0]
        )
        for sort_fn, agg_fn in ((desc, F.min), (asc, F.max))
    )
    n_groups, unassigned_bytes = groups.agg(count("*"), F.sum("bytes")).first()
    n_buckets = max(1, math.ceil(n_groups / groups_per_task))
    size = col("bytes")
    bucket = (
        when(size > large_cutoff, -1)
        .when(size < small_cutoff, 0)
        .otherwise(pmod(xxhash64("group"), n_buckets))
    )
    groups = groups.withColumn("lot", bucket)
    loads, assignments = [0] * shards, []
    for pass_filter in ("lot < 0", "lot > 0", "lot = 0"):
        assignments.append(
            materialize(
                _assign_shards_by_bucket(
                    groups.filter(pass_filter),
                    n_buckets,
                    tuple(loads),
                    unassigned_bytes,
                )
            )
        )
        for shard, size in assignments[-1].groupBy("shard").sum("bytes").collect():
            loads[shard] += size
            unassigned_bytes -= size
    return assignments[0].union(assignments[1]).union(assignments[2])


def _assign_shards_by_bucket(
    groups: DataFrame, n_buckets: int, loads: Sequence[int], unassigned_bytes: int
) -> DataFrame:
    def balance_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.drop_columns("lot").sort_by("group")
        sizes = bucket["bytes"].to_pylist()
        bucket_bytes = sum(sizes)
        scaled_loads = [load * bucket_bytes // unassigned_bytes for load in loads]
        return bucket.append_column(
            "shard", pa.array(largest_differencing(sizes, scaled_loads), pa.int32())
        )

    by_bucket = groups.repartition(
        min(n_buckets, parallelism(groups.sparkSession)), "lot"
    ).groupBy("lot")
    return by_bucket.applyInArrow(
        balance_bucket, "group binary, bytes long, count long, shard int"
    )


def _shard_section_id(n_sections: int) -> Column:
    return col("shard").cast("long") * n_sections + col("section")


def _first_slots(
    group_sections: DataFrame, assignments: DataFrame, n_sections: int
) -> DataFrame:
    """Compute the ``first_slot`` offset of each section of each shard."""
    row_counts = group_sections.select("group", "section", col("count").alias("rows"))
    section_counts = (
        salted_join(row_counts, assignments, "group", ["section"])
        .groupBy("shard", "section")
        .agg(F.sum("rows").alias("n"))
    )
    offset = F.sum("n").over(Window.partitionBy("shard").orderBy("section")) - col("n")
    return section_counts.withColumn("first_slot", offset).select(
        _shard_section_id(n_sections).alias("section"), "first_slot"
    )
