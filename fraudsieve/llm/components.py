"""Distributed connected components using recursive graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.llm.documents import build_lookup
from fraudsieve.operators.joins import Lookup, join_lookups
from fraudsieve.storage.scratch import materialize

EDGES_PER_TASK = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (left, right) pair in place. ``roots`` maps each item to its set's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node id reachable from it, as ``component``.

    ``edges`` has the integer columns ``a`` and ``b``. Each pass contracts every node into a random neighbour,
    which shrinks both chains and hubs by a constant factor, until the remaining graph fits in one task.
    """
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = materialize(canonical_edges.filter("a != b").distinct())
    edge_count = edges.count()
    if edge_count <= links_per_task:
        return edges.coalesce(1).mapInArrow(
            _compute_local_components, "node long, component long"
        )
    clusters = build_lookup(_cluster_nodes(edges, seed=edge_count), "node")
    for endpoint in ("a", "b"):
        endpoint_lookup = Lookup(
            clusters.table.toDF(endpoint, f"{endpoint}_cluster"),
            (endpoint,),
            clusters.size_bytes,
        )
        edges = join_lookups(edges, endpoint_lookup, row_id=("a", "b"))
    components = connected_components(
        edges.selectExpr("a_cluster AS a", "b_cluster AS b"), links_per_task
    )
    labelled = join_lookups(
        clusters.table,
        build_lookup(components.toDF("cluster", "component"), "cluster"),
        row_id=("node",),
    )
    return labelled.select(
        "node", F.coalesce("component", "cluster").alias("component")
    )


def _cluster_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Cluster nodes by their lowest-hash neighbour, including themselves. The cluster id is its smallest node id."""
    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    leaders = materialize(
        adjacency.groupBy("node").agg(
            F.expr(f"min_by(neighbour, xxhash64({seed}L, neighbour)) AS leader")
        )
    )
    cluster_ids = build_lookup(
        leaders.groupBy("leader").agg(F.min("node").alias("cluster")), "leader"
    )
    return join_lookups(leaders, cluster_ids, row_id=("node",)).select(
        "node", "cluster"
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_arrays:
        nodes, endpoint_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *endpoint_indices.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
