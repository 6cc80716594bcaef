"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import mix64
from cartcast.llm.rows import with_lookup_value
from cartcast.runtime import materialise

EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_at_once: int = EDGES_PER_BATCH, depth: int = 0
) -> DataFrame:
    """Return each `node` of the edge list (`a`, `b`) with its component's representative node as `label`.

    Tasks contract chunks of about `edges_at_once` neighbouring edges to their local roots. A node with
    different roots in different chunks links those roots, and the resulting smaller graph is solved
    recursively. The hash that selects roots is reseeded at each level, so even a long chain halves each
    time. High-degree nodes are split across chunks and emit only one root per chunk.
    """
    symmetric_df = materialise(
        edges_df.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        ).distinct()
    )
    # Use as few partitions as possible, since smaller ones only add recursion levels.
    n_partitions = symmetric_df.count() // edges_at_once + 1
    partitioned_df = (
        symmetric_df.repartitionByRange(n_partitions, "a", "b")
        if n_partitions > 1
        else symmetric_df.repartition(1)
    )
    sorted_df = partitioned_df.sortWithinPartitions("a", "b")
    local_roots_df = sorted_df.mapInArrow(
        partial(_contract_edges, edges_at_once, depth), "node long, root long"
    )
    roots_df = materialise(
        local_roots_df.groupBy("node").agg(F.collect_set("root").alias("roots"))
    )

    labels_df = roots_df.selectExpr("node", "array_min(roots) AS label")
    multi_root_df = roots_df.filter("size(roots) > 1")
    if multi_root_df.isEmpty():
        return labels_df
    root_edges_df = multi_root_df.selectExpr(
        "array_min(roots) AS a", "explode(roots) AS b"
    ).filter("a != b")
    merged_df = connected_components(root_edges_df, edges_at_once, depth + 1)
    return with_lookup_value(labels_df, F.col("label"), merged_df, "merged").selectExpr(
        "node", "coalesce(merged, label) AS label"
    )


def _contract_edges(
    edges_at_once: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += len(batch)
        if n_edges >= edges_at_once:
            yield _local_roots(pa.Table.from_batches(chunk), seed)
            chunk, n_edges = [], 0
    if n_edges:
        yield _local_roots(pa.Table.from_batches(chunk), seed)


def _local_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Find each node's root within a chunk of edges using vectorized union-find.

    Attach each edge's higher-hash root to its lower-hash root and compress paths, repeating until no
    edge connects two trees.
    """
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    _, first_indices, ranks = np.unique(
        mix64(endpoints.view(np.uint64) + seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    a, b = np.split(ranks, 2)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
