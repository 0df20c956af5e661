"""Gradient-boosted trees with early stopping on validation ROC AUC.

Spark ML's built-in booster can't warm-start from a fitted model, and stops at the first round that
doesn't reduce the loss. Instead, Spark ML's tree learner finds splits on the log loss gradients,
and each round then sets its tree's leaf values with a Newton step.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from fraudsieve.functions.scores import SEED
from fraudsieve.functions.vectors import to_list_array, to_matrix, vector
from fraudsieve.models.binning import Binning
from fraudsieve.models.boosted_model import BoostedModel, DecisionTree, running_margins
from fraudsieve.models.fitting import train_with_early_stopping, sample_training_rows
from fraudsieve.models.replay import HISTORY_SCHEMA
from fraudsieve.session import run_concurrently, in_background, create_small_dataframe
from fraudsieve.storage.folder import Folder

MAX_DEPTH = 12

# Cap on each row's target margin update (Newton step) during split search.
LARGEST_STEP = 4

# Gradients change quickly early in training, so the search lookahead grows by one only every this many passes.
PASSES_PER_LEAD = 3


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. The same settings and data give the same model on any number of cores.

    ``balanced`` gives both classes the same total weight. One fraud row then outweighs dozens of legitimate
    rows, so ``l2``, in units of mean row weight, regularizes leaves that depend on only a few fraud rows.

    Trees are fitted on a sample of at most about ``max_rows`` training rows; the history and early stopping
    metrics use all rows. Each pass finds splits for ``trees_per_pass`` trees at once, in ``shards`` tasks, on
    up to ``search_rows`` of the sampled rows, resampled each pass to favor rows that are still poorly predicted.
    Leaf values are then fitted sequentially on the whole sample. Gradients change more slowly over time, so
    the pass size grows to ``pass_growth`` times the number of preceding rounds, capped at ``patience``.
    With one tree per pass and no growth, every split search uses up-to-date gradients.

    ``passes_ahead`` lets the split searches of up to that many later passes run concurrently. This is faster
    when cores are idle, but changes the model, since those searches use gradients that are as many passes stale.
    """

    depth: int
    learning_rate: float
    max_rounds: int
    patience: int = 50
    balanced: bool = True
    l2: float = 100.0
    min_gain: float = 0.01
    row_share: float = 1.0
    feature_share: float = 0.5
    min_leaf_rows: int = 20
    bins: int = 32
    trees_per_pass: int = 10
    pass_growth: float = 0.1
    passes_ahead: int = 0
    max_rows: int = 100_000
    search_rows: int = 20_000
    shards: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.depth <= MAX_DEPTH:
            raise ValueError(f"the depth must lie between 1 and {MAX_DEPTH}")
        if (
            min(
                self.learning_rate,
                self.max_rounds,
                self.patience,
                self.l2,
                self.trees_per_pass,
                self.shards,
            )
            <= 0
        ):
            raise ValueError(
                "rate, rounds, patience, l2, trees per pass and shards must be positive"
            )
        if min(self.pass_growth, self.passes_ahead) < 0:
            raise ValueError("pass_growth and passes_ahead must not be negative")

    def pass_sizes(self) -> list[int]:
        """Return the number of trees in each pass, with enough passes to cover ``max_rounds``."""
        sizes = []
        while (num_trees := sum(sizes)) < self.max_rounds:
            sizes.append(
                max(
                    self.trees_per_pass,
                    min(int(num_trees * self.pass_growth), self.patience),
                )
            )
        return sizes


def fit_boosted(
    rows: DataFrame, features: Sequence[str], settings: BoostingConfig, folder: Folder
) -> BoostedModel:
    """Train on the stored rows whose ``split`` is 'train', and truncate the model to the best round on 'val'.

    Saves the model, its settings and the ``history`` of every trained round.
    """
    booster = _Booster(rows.filter("split = 'train'"), features, settings)
    with closing(booster.passes()) as passes:
        best_trees, train_metrics, val_metrics = train_with_early_stopping(
            rows,
            vector(features),
            partial(next, passes),
            running_margins,
            settings.patience,
            settings.max_rounds,
            binning=Binning(booster.borders),
        )
    history = [
        (
            round_no,
            train.balanced_loss,
            val.loss,
            val.auc,
            round_no == len(best_trees),
            round_no <= len(best_trees),
        )
        for round_no, (train, val) in enumerate(
            zip(train_metrics, val_metrics), start=1
        )
    ]
    model = BoostedModel(best_trees, list(features))
    run_concurrently(
        folder.spark,
        lambda: model.save(folder),
        lambda: folder.write_table(
            "history",
            create_small_dataframe(folder.spark, history, HISTORY_SCHEMA).coalesce(1),
        ),
    )
    folder.write_json("settings.json", asdict(settings))
    folder.report(
        "best_round",
        {
            "round_no": len(best_trees),
            "val_auc": val_metrics[len(best_trees) - 1].auc,
            "rounds_trained": len(val_metrics),
        },
    )
    return model


class _Booster:
    """Boosting state: the training sample and its margins under the trees fitted so far."""

    def __init__(
        self, train_df: DataFrame, features: Sequence[str], settings: BoostingConfig
    ) -> None:
        self.spark = train_df.sparkSession
        self.settings = settings
        self.random = np.random.default_rng(SEED)
        sample = sample_training_rows(
            train_df, vector(features), settings.max_rows, settings.balanced
        ).toArrow()
        sample = sample.sort_by("order")
        self.x = to_matrix(sample["x"])
        self.target = sample["target"].to_numpy()
        self.cost = sample["cost"].to_numpy()
        self.margins = np.zeros(len(sample))

        # Cost-weighted quantiles give finer bins where fraud occurs. Binning once avoids recomputing them per pass.
        quantiles = np.arange(1, settings.bins) / settings.bins
        self.borders = [
            np.unique(
                np.quantile(x, quantiles, weights=self.cost, method="inverted_cdf")
            )
            for x in self.x.T
        ]
        self.bins = np.column_stack(
            list(map(np.searchsorted, self.borders, self.x.T))
        ).astype(np.int16)

    def passes(self) -> Iterator[list[DecisionTree]]:
        """Yield the trees of each pass. A split search's input depends on its pass number, never on timing."""
        settings = self.settings
        sizes = deque(self.settings.pass_sizes())
        num_passes = len(sizes)
        with in_background(self.spark, settings.passes_ahead + 1) as submit:
            searches = deque([submit(self._next_search(sizes.popleft()))])
            for pass_no in range(1, num_passes + 1):
                trees = [
                    self._fit_leaves(tree, leaves)
                    for tree, leaves in searches.popleft().result()
                ]
                # Submit the next searches before yielding, so they run while these trees are evaluated.
                while sizes and len(searches) <= min(
                    settings.passes_ahead, pass_no // PASSES_PER_LEAD
                ):
                    searches.append(submit(self._next_search(sizes.popleft())))
                yield trees

    def _next_search(
        self, size: int
    ) -> Callable[[], list[tuple[DecisionTree, np.ndarray]]]:
        """Return a deferred split search on the current gradients, with all random draws made up front."""
        seed = int(self.random.integers(2**31))
        return partial(self._search, self._search_rows(), size, seed)

    def _search(
        self, rows: pa.Table, size: int, seed: int
    ) -> list[tuple[DecisionTree, np.ndarray]]:
        """Find splits for ``size`` trees. Return each tree, without leaf values, and the sample's leaf indices."""
        settings = self.settings
        learner = RandomForestRegressor(
            weightCol="weight",
            numTrees=size,
            maxDepth=settings.depth,
            maxBins=settings.bins,
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(float(settings.feature_share)),
            minInstancesPerNode=settings.min_leaf_rows,
            minInfoGain=settings.min_gain,
            seed=seed,
        )
        # The learner resamples by row position, so reproducibility requires fixed partitioning and sort order.
        search_df = (
            self.spark.createDataFrame(rows)
            .repartition(settings.shards, "row")
            .sortWithinPartitions("row")
        )
        forest = learner.fit(search_df.withColumn("features", array_to_vector("bins")))
        with ThreadPoolExecutor() as pool:
            trees = extract_trees(forest, settings.depth, self.borders)
            return list(pool.map(lambda tree: (tree, tree.leaves(self.x)), trees))

    def _search_rows(self) -> pa.Table:
        """Sample rows for a weighted least squares approximation of the log loss at the current margins."""
        neg_gradients, hessians = self._derivatives()
        weights = np.maximum(hessians, np.abs(neg_gradients) / LARGEST_STEP)
        sampling_rates = weights * self.settings.search_rows / weights.sum()
        rows = np.flatnonzero(self.random.random(len(sampling_rates)) < sampling_rates)
        # Round to multiples of 1/64 so sums are exact and task completion order can't affect split selection.
        label, weight = (
            np.round(64 * values[rows]) / 64
            for values in (neg_gradients / weights, np.maximum(sampling_rates, 1))
        )
        return pa.table(
            {
                "row": rows,
                "bins": to_list_array(self.bins[rows]),
                "label": label,
                "weight": weight,
            }
        )

    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative gradient and Hessian of each row's weighted log loss with respect to its margin."""
        probability = (1 + np.tanh(self.margins / 2)) / 2
        return self.cost * (self.target - probability), self.cost * np.maximum(
            probability * (1 - probability), 1e-16
        )

    def _fit_leaves(self, tree: DecisionTree, leaves: np.ndarray) -> DecisionTree:
        num_leaves = len(tree.borders)
        l2 = self.settings.l2
        neg_gradients, hessians, weights = (
            np.bincount(leaves, stat, num_leaves)
            for stat in (*self._derivatives(), self.cost)
        )
        values = self.settings.learning_rate * neg_gradients / (hessians + l2)
        self.margins += values[leaves]
        scores = _compute_node_sums(neg_gradients) ** 2 / (
            _compute_node_sums(hessians) + l2
        )
        gains = np.maximum(
            scores[::2] + scores[1::2] - scores[:num_leaves], 0
        ) * np.isfinite(tree.borders)
        return tree._replace(gains=gains, values=values, weights=weights)


def extract_trees(
    forest: RandomForestRegressionModel, depth: int, borders: Sequence[np.ndarray]
) -> Iterator[DecisionTree]:
    """Yield the trees of a forest fitted on bin indices, with splits mapped to ``borders`` and empty leaves."""
    # The debug string lists each tree's nodes in preorder.
    nodes = iter(
        re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict:", forest.toDebugString)
    )
    for _ in range(forest.getNumTrees):
        tree, stack = DecisionTree.unsplit(depth), [1]
        while stack:
            node, (feature, threshold) = stack.pop(), next(nodes)
            if feature:
                tree.features[node], tree.borders[node] = (
                    int(feature),
                    borders[int(feature)][int(float(threshold))],
                )
                stack += [2 * node + 1, 2 * node]
        yield tree


def _compute_node_sums(leaf_values: np.ndarray) -> np.ndarray:
    """Return the sum of ``leaf_values`` in each node's subtree, indexed by node number."""
    levels = [leaf_values]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
    return np.concatenate([[0], *reversed(levels)])
