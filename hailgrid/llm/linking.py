"""Find edges that connect similar members within each group, without enumerating or comparing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hailgrid.llm.batches import key_changes, run_lengths, rebatch_by_group
from hailgrid.llm.shingles import Test
from hailgrid.operators.components import connected_components
from hailgrid.operators.lookup import Lookup, parallelism
from hailgrid.workspace import materialize

_BLOCK_KEY = ["group", "block"]


def find_spanning_edges(
    members: DataFrame,
    make_similarity_test: Callable[[pa.RecordBatch], Test],
    block_weight: int,
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as the graph of all similar pairs within each group.

    ``members`` is a materialized table of ``group``, ``node``, ``weight`` and the columns that ``make_similarity_test``
    reads. A task searches one block at a time. Each group is one block unless its total weight exceeds ``block_weight``.

    Oversized groups are hash-partitioned into blocks twice, so the blocks overlap and a large cluster of similar
    members is connected across all of them in linear time. Only members outside a group's largest component can then
    be missing an edge, so those are compared against every block of the group.
    """
    block_counts = members.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    oversized_groups = Lookup(materialize(block_counts.filter("blocks > 1")), ["group"])
    overlapping_block_ids = array(
        _hash_partition_id("blocks", 0), col("blocks") + _hash_partition_id("blocks", 1)
    )
    block_ids = when(col("blocks").isNull(), array(lit(0))).otherwise(
        overlapping_block_ids
    )
    block_members = oversized_groups.join(members, how="left").withColumn(
        "block", explode(block_ids)
    )
    edges = materialize(_search_blocks(block_members, make_similarity_test))
    if oversized_groups.rows.isEmpty():
        return edges

    oversized_group_members = oversized_groups.join(members)
    remaining_members = materialize(
        _exclude_largest_component(
            oversized_group_members.select("group", "node", "weight"), edges
        )
    )
    if remaining_members.isEmpty():
        return edges
    grid_row_counts = remaining_members.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("rows")
    )
    grid = Lookup(materialize(grid_row_counts), ["group"]).join(oversized_group_members)
    row_members = grid.join(
        remaining_members, ["group", "node"], "left_semi"
    ).withColumn("row", _hash_partition_id("rows", 2))
    column_members = grid.withColumn("column", _hash_partition_id("blocks", 0))
    tiles = row_members.withColumn(
        "column", _explode_partition_ids("blocks")
    ).unionByName(column_members.withColumn("row", _explode_partition_ids("rows")))
    return edges.union(
        _search_blocks(
            tiles.withColumn("block", expr("`row` * blocks + `column`")),
            make_similarity_test,
        )
    )


def _hash_partition_id(num_partitions_col: str, seed: int) -> Column:
    return pmod(xxhash64("node", lit(seed)), num_partitions_col)


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return explode(sequence(lit(0), col(num_partitions_col) - 1))


def _exclude_largest_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    components = materialize(connected_components(members, "node", edges))
    component_weights = components.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("largest")
    )
    return (
        Lookup(materialize(largest_components), ["group"])
        .join(components)
        .filter("component != largest")
        .select(members.columns)
    )


def _search_blocks(
    members: DataFrame, make_similarity_test: Callable[[pa.RecordBatch], Test]
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block_starts in rebatch_by_group(
            batches, partial(key_changes, keys=_BLOCK_KEY)
        ):
            nodes = batch["node"].to_numpy()
            roots = np.arange(len(batch))
            for start, size in zip(
                block_starts.tolist(), run_lengths(block_starts, len(batch)).tolist()
            ):
                if size > 1:
                    roots[start : start + size] = start + _component_roots(
                        size, make_similarity_test(batch.slice(start, size))
                    )
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"a": nodes[roots][is_non_root], "b": nodes[is_non_root]}
            )

    blocks = members.repartition(
        parallelism(members.sparkSession), *_BLOCK_KEY
    ).sortWithinPartitions(*_BLOCK_KEY, "node")
    return blocks.mapInArrow(find_edges, "a long, b long")


def _component_roots(num_nodes: int, similarity_test: Test) -> np.ndarray:
    """Return the lowest index in each node's connected component. Visited nodes are never retested as candidates."""
    roots = np.arange(num_nodes)
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_similar = similarity_test(frontier.pop(), unvisited)
            neighbors = unvisited[is_similar]
            unvisited = unvisited[~is_similar]
            roots[neighbors] = root
            frontier += neighbors.tolist()
    return roots
