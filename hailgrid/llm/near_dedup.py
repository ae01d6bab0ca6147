"""Near-duplicate document clustering using bottom-k MinHash sketches (Cohen and Kaplan, 2007).

1. Sketch every text with a single hash function, and collapse texts with identical shingle sets into one node.
2. Build an inverted index on the rarest values of each sketch, enough for similar texts to share a posting list.
3. Within each posting list, link nodes into candidate clusters using the similarity estimated from the union's sketch.
4. Within each candidate cluster, link nodes into final clusters using the exact Jaccard similarity of the full sets.

Only texts in candidate clusters are read a second time, and no step enumerates all pairs in a group.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    least,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from hailgrid.llm.documents import (
    DOC_KEY,
    salted_join,
    join_sparse,
    with_doc_key,
    text_bytes,
    restore_input_columns,
)
from hailgrid.llm.linking import find_spanning_edges
from hailgrid.llm.shingles import Similarity
from hailgrid.operators.components import connected_components
from hailgrid.workspace import materialize, scratch_scope

# A text's weight toward the block size limit is its length in pages, rounded up.
_PAGE_BYTES = 4096


def find_near_duplicate_clusters(
    docs: DataFrame, similarity: Similarity = Similarity(), block_members: int = 1000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Words are split on ASCII whitespace, and A to Z are lowercased. ``component_id`` is the lowest id in the connected
    component of similar texts, and a row is kept if that is its own id. It is null only when the cluster has no
    non-null id. A text that is null or has no words never matches another text.

    Each task compares at most about twice ``block_members`` texts at a time, and fewer if they are long.
    """
    with scratch_scope() as persist:
        clustered = _assign_clusters(docs, similarity, block_members)
        component_id = col("first.doc_id")
        is_kept = component_id.eqNullSafe(col("doc_id"))
        return persist(
            clustered.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_members: int = 1000
) -> DataFrame:
    """Deduplicate documents, keeping exactly one copy of the earliest row in each cluster.

    Rows whose text is null or has no words are always retained.
    """
    with scratch_scope() as persist:
        is_first = (col("_id") == col("first._id")) & (
            col("_variant") == col("first._variant")
        )
        non_empty = _assign_clusters(docs, similarity, block_members).filter(
            "n_shingles > 0"
        )
        key_counts = non_empty.groupBy(*DOC_KEY, is_first.alias("is_first")).count()
        duplicate_keys = persist(
            key_counts.filter("count > 1 OR NOT is_first").drop("count")
        )
    keyed_docs = with_doc_key(docs)
    repeated_first_keys = duplicate_keys.filter("is_first")
    deduped = join_sparse(keyed_docs, duplicate_keys, "left_anti")
    if not repeated_first_keys.isEmpty():
        deduped = deduped.unionByName(
            join_sparse(keyed_docs, repeated_first_keys, "left_semi").dropDuplicates(
                DOC_KEY
            )
        )
    return restore_input_columns(docs, deduped)


def _assign_clusters(
    docs: DataFrame, similarity: Similarity, block_members: int
) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``n_shingles``, with the key and id of its cluster's ``first`` document."""
    texts = with_doc_key(docs.select("doc_id", "text"))
    sketched = materialize(
        texts.withColumn("set", _sketch(similarity)).select("doc_id", *DOC_KEY, "set.*")
    )
    doc_ref = struct(*DOC_KEY, "doc_id")
    nodes = materialize(
        sketched.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(doc_ref).alias("first"),
            count("*").alias("count"),
            first("sketch").alias("sketch"),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    postings = materialize(
        _build_inverted_index(nodes, similarity).join(
            nodes.select("node", "n_shingles", "sketch"), "node"
        )
    )
    # Near-duplicates share many posting lists, each of which produces the same edge.
    candidate_edges = find_spanning_edges(
        postings.withColumn("weight", lit(1)), similarity.sketch_test, block_members
    )
    candidate_edges = materialize(candidate_edges.distinct())
    verified_edges = find_spanning_edges(
        materialize(_candidate_cluster_texts(texts, nodes, candidate_edges)),
        similarity.exact_test,
        block_members,
    )

    components = materialize(
        connected_components(
            nodes.select("node", "digest", "count", "first"), "node", verified_edges
        )
    )
    first_docs = materialize(
        components.groupBy("component").agg(
            F.min("first").alias("first"), count("*").alias("count")
        )
    )
    digests = components.select("component", "digest", col("count").alias("copies"))
    first_by_digest = salted_join(
        digests, first_docs, "component", ["digest"]
    ).selectExpr("digest", "first", "copies AS count")
    rows = sketched.drop("sketch")
    non_empty = salted_join(
        rows.filter("n_shingles > 0"), materialize(first_by_digest), "digest", DOC_KEY
    ).drop("count")
    return non_empty.unionByName(
        rows.filter("n_shingles = 0").withColumn("first", doc_ref)
    )


def _sketch(similarity: Similarity) -> Column:
    @arrow_udf("n_shingles long, digest binary, sketch array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = (similarity.shingles(text.as_py()) for text in texts)
        rows = [
            (
                len(hashes),
                xxh3_128_digest(hashes.tobytes()),
                hashes[: similarity.sketch_size].copy(),
            )
            for hashes in shingle_sets
        ]
        result_type = pa.struct(
            {
                "n_shingles": pa.int64(),
                "digest": pa.binary(),
                "sketch": pa.list_(pa.int64()),
            }
        )
        return pa.array(rows, result_type)

    return compute_sketches(text_bytes())


def _build_inverted_index(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``group, node`` postings such that every pair of similar nodes shares at least one posting list.

    Uses prefix filtering: if a similar node's sketch can miss at most ``m`` of a node's values, their rarest shared
    value is among the ``m + 1`` rarest of each. Common phrases are thus only indexed for texts containing little else.
    """
    max_differences = floor(
        col("n_shingles") * (100 - similarity.percent) / similarity.percent
    )
    max_missing = least(
        max_differences, lit(similarity.sketch_size - similarity.least_shared)
    )
    first_indexed = (size("sketch") - max_missing).cast("int").alias("first_indexed")
    entries = nodes.select("node", first_indexed, explode("sketch").alias("group"))
    shared_hashes = materialize(entries.groupBy("group").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), desc("group"))
    postings = materialize(
        salted_join(entries, shared_hashes, "group", ["node"])
        .withColumn("place", row_number().over(frequency_window))
        .filter("place >= first_indexed")
        .select("group", "node")
    )
    # Near-duplicates share most values, so many posting lists have identical members. Deduplicate those lists.
    fingerprints = [
        bit_xor(xxhash64("node", lit(seed))).alias(f"members_{seed}")
        for seed in range(2)
    ]
    posting_lists = (
        postings.groupBy("group")
        .agg(count("*").alias("count"), *fingerprints)
        .filter("count > 1")
    )
    distinct_lists = materialize(
        posting_lists.groupBy("count", "members_0", "members_1").agg(
            F.min("group").alias("group")
        )
    )
    return salted_join(postings, distinct_lists, "group", ["node"]).select(
        "group", "node"
    )


def _candidate_cluster_texts(
    texts: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return one text for each node that has an edge, with its candidate cluster as the ``group``."""
    linked_nodes = nodes.join(
        edges.select(explode(array("a", "b")).alias("node")).distinct(),
        "node",
        "left_semi",
    )
    candidate_clusters = connected_components(
        linked_nodes.select("node", "first._id", "first._variant"), "node", edges
    )
    candidate_texts = join_sparse(texts, materialize(candidate_clusters), "inner")
    members = candidate_texts.select(
        col("component").alias("group"), "node", text_bytes().alias("text")
    ).distinct()
    return members.withColumn("weight", ceil(length("text") / _PAGE_BYTES))
