"""Boosted decision tree model: scoring, feature importance and persistence."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.functions.scores import sigmoid
from fraudsieve.functions.vectors import to_list_array, group_batches, to_matrix, vector
from fraudsieve.models.trees import Tree
from fraudsieve.session import create_small_dataframe
from fraudsieve.sources.tables import require_columns
from fraudsieve.storage.folder import Folder

TOP_FEATURES = 20

# Models are serialized to every task. For scale, 2,000 trees of depth 8 take 20 MB.
MAX_MODEL_BYTES = 2**29

# Maximum number of distinct split conditions whose results are held in memory at once (1 KB per row).
MAX_TESTS = 8192


class DecisionTree(NamedTuple):
    """Array-backed binary decision tree, rooted at node 1.

    At node ``i``, a row goes to ``2i + 1`` if its feature exceeds the border (split threshold), else to ``2i``.
    Nodes without a split have an infinite border. ``gains`` is also indexed by node; ``values`` and
    training ``weights`` are indexed by leaf, from left to right.
    """

    features: np.ndarray
    borders: np.ndarray
    gains: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    @classmethod
    def unsplit(cls, depth: int) -> DecisionTree:
        """Allocate a tree with ``depth`` levels and no splits."""
        return cls(
            np.zeros(2**depth, np.int64),
            np.full(2**depth, np.inf),
            *np.zeros((3, 2**depth)),
        )

    @classmethod
    def from_symmetric(cls, tree: Tree, features: Sequence[str]) -> DecisionTree:
        """Convert a symmetric tree to an equivalent tree whose inputs are ordered as in ``features``."""
        depth = len(tree.features)
        converted = cls.unsplit(depth)
        for level, (name, border) in enumerate(zip(tree.features, tree.borders)):
            nodes = slice(2**level, 2 ** (level + 1))
            converted.features[nodes], converted.borders[nodes] = (
                features.index(name),
                border,
            )
        values, weights = (
            leaves.reshape([2] * depth).T.ravel()
            for leaves in (tree.leaf_values, tree.leaf_weights)
        )
        return converted._replace(values=values, weights=weights)

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``x``."""
        flat_x = x.ravel()
        row_offsets = np.arange(len(x)) * x.shape[1]
        nodes = np.ones(len(x), np.int64)
        # Indices are always in range; "wrap" is just NumPy's cheapest out-of-bounds mode.
        for _ in range(len(self.values).bit_length() - 1):
            indices = self.features.take(nodes, mode="wrap")
            indices += row_offsets
            goes_right = flat_x.take(indices, mode="wrap") > self.borders.take(
                nodes, mode="wrap"
            )
            nodes += nodes
            nodes += goes_right
        return nodes - len(self.values)

    def paths(self, feature_names: Sequence[str], scale: float) -> Iterator[Tree]:
        """Decompose this tree, multiplied by ``scale``, into a sum of symmetric trees with the same Shapley values.

        Each node with leaf children produces one tree, which applies the splits from the root to that node
        and evaluates to 0 off that path.
        """
        num_leaves = len(self.values)

        def has_split(node: int) -> bool:
            return node < num_leaves and self.borders[node] < np.inf

        def get_leaf_slice(node: int) -> slice:
            span = num_leaves >> (node.bit_length() - 1)
            return slice(node * span - num_leaves, (node + 1) * span - num_leaves)

        if not has_split(1):
            yield Tree((), (), scale * self.values[:1], np.ones(1))
            return
        stack = [(1, (), (), 0, np.ones(1))]
        while stack:
            node, features, borders, path, path_probs = stack.pop()
            features = (*features, feature_names[self.features[node]])
            borders = (*borders, self.borders[node])
            children = (2 * node, 2 * node + 1)
            left, right = (
                self.weights[get_leaf_slice(child)].sum() for child in children
            )
            weights = np.concatenate([path_probs * left, path_probs * right]) / (
                left + right
            )
            values = np.zeros(2 * len(path_probs))
            for leaf, child in zip((path, path + len(path_probs)), children):
                if has_split(child):
                    stack.append((child, features, borders, leaf, weights))
                else:
                    values[leaf] = scale * self.values[get_leaf_slice(child).start]
            if values.any():
                yield Tree(features, borders, values, weights)


def compute_leaf_indices(
    trees: Sequence[DecisionTree], x: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's leaf indices for the rows of ``x``.

    Trees share most of their split conditions, so each condition is evaluated once and stored as one bit
    per row. Trees are then traversed with bitsets, processing 64 rows per operation.
    """
    if not trees:
        return
    borders, border_ids = np.unique(
        np.concatenate([tree.borders for tree in trees]), return_inverse=True
    )
    features = np.concatenate([tree.features for tree in trees])
    splits, split_ids = np.unique(
        features * len(borders) + border_ids, return_inverse=True
    )
    if len(splits) > MAX_TESTS and len(trees) > 1:
        yield from compute_leaf_indices(trees[: len(trees) // 2], x)
        yield from compute_leaf_indices(trees[len(trees) // 2 :], x)
        return
    split_bitsets = _outcomes(x, splits // len(borders), borders[splits % len(borders)])
    for tree, node_split_ids in zip(
        trees,
        np.split(split_ids, np.cumsum([len(tree.borders) for tree in trees])[:-1]),
    ):
        branches = _compute_branch_bitsets(
            node_split_ids.tolist(),
            (tree.borders < np.inf).nonzero()[0].tolist(),
            split_bitsets,
        )
        leaves = np.zeros(len(x), np.min_scalar_type(len(node_split_ids) - 1))
        for goes_right in np.unpackbits(branches.view(np.uint8), axis=1, count=len(x)):
            leaves += leaves
            leaves += goes_right
        yield leaves


def _outcomes(x: np.ndarray, features: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Return one bitset per split condition, marking the rows whose feature exceeds the border."""
    columns = np.ascontiguousarray(x.T)
    bitsets = np.zeros((len(borders), -(-len(x) // 64)), np.uint64)
    byte_view = bitsets.view(np.uint8)[:, : -(-len(x) // 8)]
    for split_id in np.flatnonzero(borders < np.inf):
        byte_view[split_id] = np.packbits(
            columns[features[split_id]] > borders[split_id]
        )
    return bitsets


def _compute_branch_bitsets(
    node_split_ids: Sequence[int], split_nodes: Sequence[int], split_bitsets: np.ndarray
) -> np.ndarray:
    """Return one bitset per tree level, marking the rows that branch right. Only ``split_nodes`` are visited."""
    branches = np.zeros(
        (len(node_split_ids).bit_length() - 1, split_bitsets.shape[1]), np.uint64
    )
    levels = list(branches)
    rows_by_node = {1: ~np.zeros(split_bitsets.shape[1], np.uint64)}
    for node in split_nodes:
        source = node
        # A node without a split routes all its rows to its left child.
        while source and source % 2 == 0 and source not in rows_by_node:
            source //= 2
        if source in rows_by_node:
            rows = rows_by_node.pop(source)
            right_rows = rows & split_bitsets[node_split_ids[node]]
            rows ^= right_rows
            levels[node.bit_length() - 1] |= right_rows
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = rows, right_rows
    return branches


def running_margins(
    trees: Sequence[DecisionTree],
    skip: int,
    x: np.ndarray,
    start: np.ndarray | float = 0.0,
) -> Iterator[np.ndarray]:
    """Yield cumulative margins for ``x`` after each tree except the first ``skip``, from base margin ``start``."""
    margins = np.full(len(x), start)
    for i, (tree, leaves) in enumerate(zip(trees, compute_leaf_indices(trees, x))):
        margins = margins + tree.values.take(leaves, mode="wrap")
        if i >= skip:
            yield margins


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble and its input feature order. Leaf values sum to the log-odds of fraud."""

    trees: list[DecisionTree]
    features: list[str]

    @classmethod
    def from_symmetric(cls, trees: Sequence[Tree]) -> BoostedModel:
        """Build a model from symmetric trees."""
        features = sorted({name for tree in trees for name in tree.features})
        return cls(
            [DecisionTree.from_symmetric(tree, features) for tree in trees], features
        )

    def save(self, folder: Folder) -> None:
        """Save the trees, one row per tree, and the feature order."""
        schema = "round_no int, features array<bigint>, " + ", ".join(
            f"{name} array<double>" for name in DecisionTree._fields[1:]
        )
        rows = [(round_no, *tree) for round_no, tree in enumerate(self.trees, start=1)]
        folder.write_table(
            "trees", create_small_dataframe(folder.spark, rows, schema).coalesce(1)
        )
        size_bytes = sum(array.nbytes for tree in self.trees for array in tree)
        folder.write_json(
            "model.json", {"features": self.features, "size_bytes": size_bytes}
        )

    @classmethod
    def load(cls, folder: Folder) -> BoostedModel:
        """Load a model written by ``save``."""
        metadata = folder.read_json("model.json")
        if metadata["size_bytes"] > MAX_MODEL_BYTES:
            raise ValueError(
                f"the model at {folder.path} is larger than {MAX_MODEL_BYTES} bytes"
            )
        rows = zip(
            *folder.read_table("trees")
            .toArrow()
            .sort_by("round_no")
            .select(DecisionTree._fields)
            .columns
        )
        return cls(
            [DecisionTree(*(field.values.to_numpy() for field in row)) for row in rows],
            metadata["features"],
        )

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the log-odds of fraud for each row of ``x``."""
        return next(
            running_margins(self.trees, len(self.trees) - 1, x), np.zeros(len(x))
        )

    def score(
        self, rows: DataFrame, output_col: str = "fraud_probability"
    ) -> DataFrame:
        """Add the fraud probability as the column ``output_col``."""
        return score_models(rows, {output_col: self})

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ranked feature importances as percentages of the model's total split gain."""
        gains = np.zeros(len(self.features))
        for tree in self.trees:
            np.add.at(gains, tree.features, tree.gains)
        gain_pct = dict(zip(self.features, (100 * gains / (gains.sum() or 1)).tolist()))
        ranked = sorted(gain_pct, key=lambda name: (-gain_pct[name], name))
        return create_small_dataframe(
            spark,
            [
                (
                    name,
                    self.features.index(name) + 1,
                    gain_pct[name],
                    rank,
                    rank <= TOP_FEATURES,
                )
                for rank, name in enumerate(ranked, start=1)
            ],
            "feature string, feature_no int, importance double, importance_rank int, is_top boolean",
        )


def score_models(rows: DataFrame, models: Mapping[str, BoostedModel]) -> DataFrame:
    """Add a fraud probability column named after each model, transferring the features to Python only once."""
    features = list(
        dict.fromkeys(name for model in models.values() for name in model.features)
    )
    require_columns(rows, features, "the feature table, for these models,")
    inputs = [
        (model, [features.index(name) for name in model.features])
        for model in models.values()
    ]

    @F.arrow_udf("array<double>")
    def predict_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_group in group_batches(batches):
            x = to_matrix(pa.chunked_array(batch_group))
            yield to_list_array(
                np.column_stack(
                    [
                        model.margins(x.take(columns, axis=1))
                        for model, columns in inputs
                    ]
                )
            )

    # The UDF is marked nondeterministic only to stop the optimizer from re-evaluating it for a downstream filter.
    scored_df = rows.withColumn(
        "margins", predict_margins.asNondeterministic()(vector(features or ["0"]))
    )
    scores = {name: sigmoid(F.col("margins")[i]) for i, name in enumerate(models)}
    return scored_df.withColumns(scores).drop("margins")


@dataclass(frozen=True)
class SymmetricTrees:
    """A weighted sum of models as symmetric trees, generated lazily because they use far more memory."""

    weighted_models: Sequence[tuple[BoostedModel, float]]

    def __iter__(self) -> Iterator[Tree]:
        for model, weight in self.weighted_models:
            for tree in model.trees if weight else ():
                yield from tree.paths(model.features, weight)
