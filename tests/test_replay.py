"""Tests for recomputing boosting history from synthetic trees and data."""

import numpy as np
import pytest

from fraudsieve.models.replay import compute_boosting_history
from fraudsieve.models.trees import Tree
from fraudsieve.operators import evaluation


def test_boosting_history_ranks_without_shuffle_and_rounds_margins_to_nine_decimals(
    spark, monkeypatch
):
    monkeypatch.delattr(evaluation, "in_ranges")
    df = spark.range(40).selectExpr(
        "int(id % 2) AS target",
        "target / 1 AS x",
        "if(id < 8, 'val', 'train') AS split",
    )
    leaf_values = [(2, [0.0, 0.2]), (2, [0.3, 0.1]), (5, [0.0, 1.0]), (7, [3.0, 0.0])]
    trees = [
        Tree(("x",), (0.5,), np.array(values), np.ones(2), round_no)
        for round_no, values in leaf_values
    ]
    history = compute_boosting_history(df, trees).collect()
    assert [(row.round_no, row.val_auc, row.kept) for row in history] == [
        (2, 0.5, True),
        (5, 1, True),
        (7, 0, False),
    ]
    assert history[1][1:3] == pytest.approx(
        [np.logaddexp(0, [0.3, -1.3]).mean()] * 2, rel=1e-12
    )
