"""Boosted models stored as a table of symmetric (oblivious) trees.

All nodes at the same depth share one split condition, so a tree's output for a row depends
only on the row's leaf index. Scores and attributions are both sums of per-leaf lookups.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.columns import BLEND_MEMBERS
from fraudsieve.functions.scores import (
    BLEND_TOLERANCE,
    DEFAULT_THRESHOLD,
    DEFAULT_WEIGHTS,
    EnsembleWeights,
    apply_threshold,
    ensemble_probability,
    mean_member_score,
    sigmoid,
)
from fraudsieve.functions.vectors import to_list_array, group_batches, to_matrix, vector
from fraudsieve.session import collect_at_most, log
from fraudsieve.sources.tables import require_columns

TREE_MODELS = ("main", *BLEND_MEMBERS)

# Models are serialized and sent to every task. A depth-6 tree takes about 1 KB, so this allows roughly 50 MB.
MAX_TREES = 50_000

# Leaf tables are computed once per block of rows. A block holds this many input and output values (128 MB).
VALUES_PER_BLOCK = 2**24
TABLES_PER_BATCH = 64


class Tree(NamedTuple):
    """A symmetric tree. Bit ``i`` of a row's leaf index is set when ``features[i] > borders[i]``."""

    features: tuple[str, ...]
    borders: tuple[float, ...]
    leaf_values: np.ndarray
    leaf_weights: np.ndarray
    round_no: int = 0


class LeafTable(NamedTuple):
    """A tree's per-leaf lookup table. ``values[i, leaf]`` is added to output position ``slots[i]``."""

    features: tuple[str, ...]
    borders: tuple[float, ...]
    slots: Sequence[int]
    values: np.ndarray


def sum_leaf_tables(
    df: DataFrame,
    get_tables: Callable[[], Iterable[LeafTable]],
    split_features: Iterable[str],
    output_size: int,
    output_col: str,
    cumulative: bool = False,
) -> DataFrame:
    """Add ``output_col``, an array of ``output_size`` sums of each row's leaf values.

    ``get_tables`` is only called on the executors, so the tables needn't all be in memory at once. They must
    only split on ``split_features``. With ``cumulative``, each slot holds the running total up to that slot.

    This runs on Arrow batches: as a single generated expression, a few hundred trees already exceed
    the JVM's compilation limits, and real models have thousands.
    """
    features = sorted(split_features)
    require_columns(df, features, "the feature table, for these models,")
    num_input_cols = len(df.columns)

    @F.arrow_udf("array<double>")
    def leaf_sums_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in group_batches(
            batches, VALUES_PER_BLOCK // (num_input_cols + output_size)
        ):
            inputs = [
                dict(zip(features, np.ascontiguousarray(to_matrix(vectors).T)))
                for vectors in block
            ]
            results = [np.zeros((output_size, len(vectors))) for vectors in block]
            block.clear()
            for table_batch in itertools.batched(get_tables(), TABLES_PER_BATCH):
                for columns, totals in zip(inputs, results):
                    _accumulate_leaf_values(table_batch, columns, totals)
            for totals in results:
                yield to_list_array((totals.cumsum(axis=0) if cumulative else totals).T)

    # The UDF is marked nondeterministic only to stop the optimizer from re-evaluating it for a downstream filter.
    return df.withColumn(
        output_col, leaf_sums_udf.asNondeterministic()(vector(features or ["0"]))
    )


def _accumulate_leaf_values(
    tables: Iterable[LeafTable], columns: Mapping[str, np.ndarray], totals: np.ndarray
) -> None:
    """Look up each row's leaf values in ``tables`` and add them to ``totals[slot, row]`` in place."""
    split_cache = {}
    for table in tables:
        leaf_indices = np.zeros(totals.shape[1], np.uint16)
        for feature, border in zip(table.features[::-1], table.borders[::-1]):
            if (feature, border) not in split_cache:
                split_cache[feature, border] = (columns[feature] > border).astype(
                    np.uint16
                )
            leaf_indices += leaf_indices
            leaf_indices += split_cache[feature, border]
        leaf_indices = leaf_indices.astype(np.intp)
        for slot, values in zip(table.slots, table.values):
            totals[slot] += values.take(leaf_indices, mode="wrap")


def add_margins(
    df: DataFrame,
    forests: Sequence[Iterable[Tree]],
    output_col: str,
    cumulative: bool = False,
) -> DataFrame:
    """Add ``output_col``, an array of the margins (log-odds) predicted by each of ``forests``."""
    tables = [
        LeafTable(tree.features, tree.borders, [slot], tree.leaf_values[None, :])
        for slot, trees in enumerate(forests)
        for tree in trees
    ]
    split_features = {feature for table in tables for feature in table.features}
    return sum_leaf_tables(
        df, lambda: tables, split_features, len(forests), output_col, cumulative
    )


def load_trees(
    trees_df: DataFrame, models: Sequence[str] = TREE_MODELS
) -> dict[str, list[Tree]]:
    """Load the trees for each of ``models`` in boosting order. Missing models map to an empty list."""
    rows = collect_at_most(
        trees_df.filter(F.col("model").isin(*models)), MAX_TREES, "saved trees"
    )
    forests = {model: [] for model in models}
    for row in sorted(rows, key=lambda row: (row.round_no, row.tree_id)):
        if not len(row.leaf_values) == len(row.leaf_weights) == 2 ** len(row.splits):
            raise ValueError(
                f"tree {row.tree_id} lacks a value and a weight for each of its leaves"
            )
        features = tuple(split.feature for split in row.splits)
        borders = tuple(split.border for split in row.splits)
        leaf_arrays = np.array(row.leaf_values), np.array(row.leaf_weights)
        forests[row.model].append(Tree(features, borders, *leaf_arrays, row.round_no))
    return forests


class SavedEnsemble(NamedTuple):
    """A weighted ensemble of the main model and the three tree blend members."""

    forests: Mapping[str, list[Tree]]
    weights: EnsembleWeights

    @classmethod
    def load(
        cls, trees_df: DataFrame, weights: EnsembleWeights = DEFAULT_WEIGHTS
    ) -> SavedEnsemble:
        """Load from a table of trees. It has no neural network, so that weight is reassigned to the main model."""
        if weights.net:
            log.warning(
                "no neural net is saved; its weight of %s moves to the main model",
                weights.net,
            )
        return cls(load_trees(trees_df), weights.without_net())

    def score(
        self, features_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add each model's probability, ``p_blend``, ``fraud_probability`` and ``prediction``."""
        margins_df = add_margins(
            features_df, [self.forests[model] for model in TREE_MODELS], "margins"
        )
        probability_cols = {
            f"p_{m}": sigmoid(F.col("margins")[i]) for i, m in enumerate(TREE_MODELS)
        }
        return (
            margins_df.withColumns(probability_cols)
            .withColumn("p_blend", mean_member_score())
            .withColumn("fraud_probability", ensemble_probability(self.weights))
            .withColumn(
                "prediction",
                apply_threshold("fraud_probability", threshold, BLEND_TOLERANCE),
            )
            .drop("margins")
        )

    def weighted_trees(self) -> list[Tree]:
        """Return all trees, scaled so that their total margin is the weighted mean of the models' margins."""
        member_weights = dict.fromkeys(
            BLEND_MEMBERS, self.weights.blend / len(BLEND_MEMBERS)
        )
        return [
            tree._replace(leaf_values=tree.leaf_values * weight)
            for model, weight in ({"main": self.weights.main} | member_weights).items()
            for tree in self.forests[model]
        ]
