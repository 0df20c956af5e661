"""Tests for scoring synthetic sparse trees, which have few split nodes."""

import numpy as np
import pytest

from fraudsieve.models import boosted_model
from fraudsieve.models.boosted_model import DecisionTree, compute_leaf_indices


@pytest.mark.parametrize("share", [0, 0.3, 0.7, 1])
def test_leaf_indices_match_tree_traversal_at_any_sparsity(share):
    rng = np.random.default_rng(0)
    x, trees = rng.random((333, 4)), []
    for size in [1, 2, 8, 64, 512] * 4:
        thresholds = np.where(rng.random(size) < share, rng.random(size), np.inf)
        trees.append(
            DecisionTree(rng.integers(0, 4, size), thresholds, *rng.random((3, size)))
        )
    for tree, leaves in zip(trees, compute_leaf_indices(trees, x), strict=True):
        assert leaves.tolist() == tree.leaves(x).tolist()


def test_unsplit_nodes_are_not_evaluated(monkeypatch):
    tree = DecisionTree.unsplit(8)
    original_outcomes = boosted_model._outcomes
    tree.borders[1] = 0.5
    monkeypatch.setattr(
        boosted_model, "_outcomes", lambda *args: original_outcomes(*args)[:1]
    )
    assert next(compute_leaf_indices([tree], np.array([[0.0], [1.0]]))).tolist() == [
        0,
        128,
    ]
