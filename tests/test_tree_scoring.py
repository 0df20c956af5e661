"""Tests for vectorized tree ensemble scoring, using synthetic trees and rows."""

import numpy as np
import pytest

from fraudsieve.models import boosted_model
from fraudsieve.models.boosted_model import BoostedModel, DecisionTree


def random_tree(rng, depth):
    thresholds = rng.choice([0.0, 1.0, 2.0, np.inf], 2**depth)
    return DecisionTree(
        rng.integers(0, 3, 2**depth), thresholds, *rng.random((3, 2**depth))
    )


@pytest.mark.parametrize(
    "rows, max_tests", [(1, 8192), (64, 8192), (333, 8192), (333, 4)]
)
def test_margins_match_sum_of_leaf_values_without_per_tree_traversal(
    monkeypatch, rows, max_tests
):
    rng = np.random.default_rng(0)
    trees = [random_tree(rng, depth) for depth in (0, 1, 3, 6, 8, 9)]
    x = rng.choice([-1.0, 0.0, 1.0, 1.5, 3.0, np.nan], (rows, 3))
    expected = sum(tree.values[tree.leaves(x)] for tree in trees)
    monkeypatch.delattr(DecisionTree, "leaves")
    monkeypatch.setattr(boosted_model, "MAX_TESTS", max_tests)
    assert BoostedModel(trees, list("xyz")).margins(x).tolist() == expected.tolist()


def test_scores_align_with_rows_across_batches_and_blocks(spark):
    rng = np.random.default_rng(1)
    model = BoostedModel([random_tree(rng, 4) for _ in range(5)], list("xyz"))
    features_df = spark.range(0, 95_001, 1, 1).selectExpr(
        *(f"double(pmod(hash(id, '{n}'), 4)) AS {n}" for n in "xyz")
    )
    scored_pdf = model.score(features_df).toArrow().to_pandas()
    margins = sum(
        tree.values[tree.leaves(scored_pdf[model.features].to_numpy())]
        for tree in model.trees
    )
    np.testing.assert_allclose(
        scored_pdf.fraud_probability, 1 / (1 + np.exp(-margins)), rtol=1e-12
    )
