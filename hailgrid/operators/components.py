"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from hailgrid.operators.lookup import Lookup
from hailgrid.workspace import materialize, release, scratch_scope


def connected_components(
    nodes: DataFrame, key: str, edges: DataFrame, edges_per_partition: int = 500_000
) -> DataFrame:
    """Label each node with its ``component``: the lowest ``key`` reachable through the two-column ``edges``.

    Each iteration splits the edges into partitions of bounded size, merges the nodes connected within each
    partition, and rebuilds the graph on the merged nodes. Leaders are picked in a new pseudo-random order
    each time, so the number of iterations is logarithmic in the graph size, even for one long chain.
    """
    with scratch_scope() as keep:
        node_leaders = _contract_edges(edges.toDF("a", "b"), edges_per_partition)
        component_ids = node_leaders.groupBy("leader").agg(
            expr("min(node) AS component")
        )
        labels = keep(
            Lookup(component_ids, ["leader"])
            .join(node_leaders)
            .selectExpr(f"node AS {key}", "component")
        )
    return nodes.join(labels, key, "left").withColumn(
        "component", coalesce("component", key)
    )


def _contract_edges(edges: DataFrame, edges_per_partition: int) -> DataFrame:
    """Return ``node, leader`` for every non-isolated node, where connected nodes share the same leader."""
    leader_mappings, superseded = [], []
    for seed in itertools.count():
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        release(*superseded)
        num_partitions = math.ceil(edges.count() / edges_per_partition)
        partitioned = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        leaders = materialize(
            partitioned.mapInArrow(
                partial(_merge_slice, seed=seed),
                "node long, leader long, priority long",
            )
            .groupBy("node")
            .agg(expr("min_by(leader, priority) AS leader"))
        )
        leader_mappings.append(leaders)
        if num_partitions <= 1:
            break
        leader_lookup = Lookup(leaders, ["node"])
        superseded = [edges]
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", leader_lookup), "b", leader_lookup
        )

    node_leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        composed = _relabel_nodes(
            mapping.toDF("member", "head"), "head", Lookup(node_leaders, ["node"])
        )
        node_leaders = materialize(composed.toDF("node", "leader"))
    return node_leaders


def _relabel_nodes(df: DataFrame, column: str, leaders: Lookup) -> DataFrame:
    """Replace each node ID in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined = leaders.join(df.selectExpr("*", f"{column} AS node"), how="left")
    return joined.withColumn(column, coalesce("leader", column)).select(*df.columns)


def _merge_slice(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in one edge partition to the lowest-priority node it is connected to within that partition."""
    edge_arrays = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    node_ids = np.concatenate(edge_arrays).astype(np.int64).ravel()
    priorities, indices, inverse = np.unique(
        _permute_node_ids(node_ids, seed), return_index=True, return_inverse=True
    )
    src, dst = inverse[0::2], inverse[1::2]
    root = np.arange(len(priorities))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    nodes = node_ids[indices]
    yield pa.record_batch(
        {"node": nodes, "leader": nodes[root], "priority": priorities[root]}
    )


def _permute_node_ids(node_ids: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded pseudo-random permutation to the node IDs, deterministic across tasks."""
    bits = node_ids.view(np.uint64)
    for factor in np.random.default_rng(seed).integers(
        1 << 63, size=3, dtype=np.uint64
    ):
        bits = (bits ^ (bits >> np.uint64(32)) ^ factor) * (factor | np.uint64(1))
    return bits.view(np.int64)
