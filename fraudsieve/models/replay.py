"""Per-round evaluation metrics for a trained boosted model."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from fraudsieve.functions.vectors import vector
from fraudsieve.models.binning import Binning
from fraudsieve.models.boosted_model import BoostedModel, running_margins
from fraudsieve.models.fitting import StepEvaluator
from fraudsieve.models.trees import Tree
from fraudsieve.session import run_concurrently, create_small_dataframe
from fraudsieve.sources.tables import require_columns

HISTORY_SCHEMA = """
    round_no int, train_logloss double, val_logloss double, val_auc double, is_best boolean, kept boolean"""


def compute_boosting_history(df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Compute the mean log losses and exact validation ROC AUC after each boosting round, without shuffling margins.

    ``df`` must be labelled, with ``split`` set to 'train' or 'val'. The best round is the earliest with
    the highest AUC, or the last if AUC is undefined. Rounds up to and including it are flagged as ``kept``.
    """
    spark, trees = df.sparkSession, sorted(trees, key=lambda tree: tree.round_no)
    if not trees:
        return create_small_dataframe(spark, [], HISTORY_SCHEMA)
    model = BoostedModel.from_symmetric(trees)
    require_columns(df, model.features, "the feature table, for these models,")
    inputs = model.features or ["0"]
    binning = Binning.of(model.trees, len(inputs))

    def build_evaluator(split: str, **options) -> StepEvaluator:
        examples_df = df.filter(f"split = '{split}'").select(
            vector(inputs).alias("x"), "target"
        )
        return StepEvaluator(examples_df, running_margins, **options)

    train_metrics, val_metrics = run_concurrently(
        spark,
        lambda: build_evaluator("train", ranked=False).measure(model.trees, 0),
        lambda: build_evaluator(
            "val", ranked=True, binning=binning, keep=True, rank_by=_round_margins
        ).measure(model.trees, 0),
    )
    last_tree_index = {tree.round_no: i for i, tree in enumerate(trees)}
    auc_by_round = {
        round_no: val_metrics[i].auc
        for round_no, i in last_tree_index.items()
        if val_metrics[i].auc is not None
    }
    best_round = max(auc_by_round, key=auc_by_round.get, default=trees[-1].round_no)
    history = [
        (
            round_no,
            train_metrics[i].loss,
            val_metrics[i].loss,
            val_metrics[i].auc,
            round_no == best_round,
            round_no <= best_round,
        )
        for round_no, i in last_tree_index.items()
    ]
    return create_small_dataframe(spark, history, HISTORY_SCHEMA)


def _round_margins(margins: np.ndarray) -> np.ndarray:
    """Round to nine decimals so that floating-point summation order doesn't affect comparisons."""
    return np.rint(margins * 1e9) / 1e9
