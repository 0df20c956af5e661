"""K-nearest-neighbour search by Euclidean distance, without comparing all pairs.

A k-d tree partitions the feature space into cells of bounded size. Each point first searches its own cell,
which gives an upper bound on the distance to its true neighbours. It then probes only the other cells
within that radius. The partitioning affects the cost of an exact search, never its result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.columns import ROW_KEY
from fraudsieve.functions.vectors import to_matrix, vector
from fraudsieve.operators.cells import KDTree
from fraudsieve.operators.joins import HotKeys
from fraudsieve.storage.scratch import checkpointed

NEIGHBOURS = 3
CELL_ROWS = 1024
VISITORS_PER_GROUP = 50_000
DISTANCES_PER_BLOCK = 2**18


def to_points(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Checkpoint feature rows as points: the row key as ``id``, the features as ``vector``."""
    return checkpointed(
        rows.select(F.struct(*ROW_KEY).alias("id"), vector(features).alias("vector"))
    )


def pair_keys() -> list[str]:
    """Return SQL expressions that flatten a pair's ``id`` and ``neighbour`` structs into row key columns."""
    return [
        "id.*",
        *(f"neighbour.{column} AS neighbour_{column}" for column in ROW_KEY),
    ]


def find_nearest_neighbours(
    points: DataFrame,
    count: int = NEIGHBOURS,
    probes: int | None = None,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each point's ``count`` nearest other points as ``id``, ``neighbour``, ``distance`` and ``neighbour_rank``.

    Ties go to the lower id. Without ``probes`` the result is exact. With it, each point searches only about
    that many of the nearest other cells, so the cost per point doesn't grow with the dataset.
    """
    count_with_self = count + 1
    # Cap duplicate vectors: only those with the lowest ids can be selected as neighbours.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = points.withColumn("copy_no", duplicate_rank).filter(
        f"copy_no <= {count_with_self}"
    )
    candidates = checkpointed(candidates.drop("copy_no"))
    tree = KDTree.fit(candidates, cell_rows)
    indexed_candidates = tree.locate(candidates)
    queries = checkpointed(tree.locate(points))

    pairs = _search(
        queries.withColumn("radius", F.lit(math.inf)),
        indexed_candidates,
        count_with_self,
    )
    if tree.depth:
        pairs = checkpointed(pairs)
        radius = F.expr(
            f"if(count(*) < {count_with_self}, double('inf'), max(distance)) AS radius"
        )
        cross_cell_queries = tree.others_in_reach(
            queries.join(pairs.groupBy("id").agg(radius), "id", "left").fillna(
                {"radius": math.inf}
            ),
            probes,
        )
        pairs = pairs.union(
            _search(cross_cell_queries, indexed_candidates, count_with_self)
        )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour")
    )
    ranked = pairs.filter("id != neighbour").withColumn("neighbour_rank", rank)
    return ranked.filter(f"neighbour_rank <= {count}")


def _search(queries: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Pair each query point with up to ``count`` nearest candidates in its cell and within its radius."""
    # Salt and replicate cells with many queries, so each group fits in a task. The salt table has at most one row per cell.
    salt_counts = queries.groupBy(F.struct("cell").alias("_key")).agg(
        F.ceil(F.count("*") / VISITORS_PER_GROUP).alias("_salts")
    )
    hot_cells = HotKeys(checkpointed(salt_counts.filter("_salts > 1")), ("cell",))
    queries = hot_cells.spread(queries, ["id"], "salt")
    replicated_candidates = hot_cells.copy(candidates, "host_salt").selectExpr(
        "cell AS host_cell", "host_salt", "id AS neighbour", "vector AS place"
    )

    def search_cell(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        cell_candidates = cell_candidates.sort_by(
            "neighbour", null_placement="at_start"
        )
        results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        if len(cell_queries) and len(cell_candidates):
            query_vectors = to_matrix(cell_queries["vector"])
            candidate_vectors = to_matrix(cell_candidates["place"])
            radii = cell_queries["radius"].to_numpy()
            batch_size = max(DISTANCES_PER_BLOCK // len(cell_candidates), 16)
            for start in range(0, len(cell_queries), batch_size):
                query_idx, *rest = _find_local_neighbours(
                    query_vectors[start : start + batch_size],
                    radii[start : start + batch_size],
                    candidate_vectors,
                    count,
                )
                results.append((start + query_idx, *rest))
        query_idx, candidate_idx, distances = (
            np.concatenate(arrays) for arrays in zip(*results)
        )
        columns = [
            cell_queries["id"].take(query_idx),
            cell_candidates["neighbour"].take(candidate_idx),
            distances,
        ]
        return pa.table(columns, ["id", "neighbour", "distance"])

    id_type = queries.schema["id"].dataType.simpleString()
    cogrouped = queries.groupBy("cell", "salt").cogroup(
        replicated_candidates.groupBy("host_cell", "host_salt")
    )
    return cogrouped.applyInArrow(
        search_cell, f"id {id_type}, neighbour {id_type}, distance double"
    )


def _find_local_neighbours(
    queries: np.ndarray, radii: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, nearest candidate indices and distances. Ties go to the lower candidate index.

    A matrix product prefilters the pairs, allowing for its rounding error; their distances are then computed directly.
    """
    centre = candidates.mean(axis=0)
    centred_queries = queries - centre
    centred_candidates = candidates - centre
    squared_norms = (centred_queries**2).sum(axis=1)[:, None] + (
        centred_candidates**2
    ).sum(axis=1)
    squared_distances = squared_norms - 2 * centred_queries @ centred_candidates.T
    error_bound = squared_norms * (8 * candidates.shape[1] * np.finfo(float).eps)
    kth = min(count, len(candidates)) - 1
    threshold = np.minimum(
        np.partition(squared_distances + error_bound, kth, axis=1)[:, kth],
        radii**2 * (1 + 1e-9),
    )
    query_idx, candidate_idx = np.nonzero(
        squared_distances - error_bound <= threshold[:, None]
    )
    distances = np.linalg.norm(queries[query_idx] - candidates[candidate_idx], axis=1)
    order = np.lexsort((candidate_idx, distances, query_idx))
    top_k = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < count
    ]
    return query_idx[top_k], candidate_idx[top_k], distances[top_k]
