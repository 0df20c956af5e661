"""Tests for evaluating synthetic trees on rows stored as bin indices."""

import numpy as np
import pytest

from fraudsieve.functions.vectors import to_binary_array, to_matrix, vector
from fraudsieve.models import fitting
from fraudsieve.models.binning import Binning
from fraudsieve.models.boosted_model import DecisionTree, running_margins


def make_random_trees(borders, count):
    rng = np.random.default_rng(0)
    return [
        DecisionTree(
            rng.integers(0, 3, 8), rng.choice(borders, 8), *rng.normal(size=(3, 8))
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("bins", [10, 1000])
def test_packing_reduces_size_and_preserves_margins_including_at_bin_borders(bins):
    borders = np.arange(1, bins) / bins
    x = np.random.default_rng(1).integers(-1, bins + 2, (500, 3)) / bins
    binning = Binning([borders] * 3)
    trees = make_random_trees(borders, 9)
    packed = to_matrix(to_binary_array(binning.pack(x))[7:])
    assert packed.nbytes < 0.6 * x.nbytes
    np.testing.assert_array_equal(
        list(binning.margins(trees, 2, packed)), list(running_margins(trees, 2, x[7:]))
    )


@pytest.mark.parametrize(
    "known_frauds, sent_margins", [(10_000, 10**6), (0, 1000), (0, 10)]
)
def test_evaluation_resumes_from_stored_margins(
    spark, monkeypatch, known_frauds, sent_margins
):
    x = vector(f"pmod(xxhash64(id, {column}), 20) / 20" for column in range(3))
    examples = (
        spark.range(0, 900, 1, 2)
        .withColumn("x", x)
        .selectExpr("x", "int(id % 3 = 0) AS target")
    )
    borders = np.arange(1, 10) / 10
    trees = make_random_trees(borders, 12)
    expected = fitting.StepEvaluator(examples, running_margins, ranked=True).measure(
        trees, 0
    )
    monkeypatch.setattr(fitting, "REPEATED_TREES", 4)
    monkeypatch.setattr(fitting, "KNOWN_FRAUDS", known_frauds)
    monkeypatch.setattr(fitting, "SENT_MARGINS", sent_margins)
    evaluator = fitting.StepEvaluator(
        examples,
        running_margins,
        ranked=True,
        binning=Binning([borders] * 3),
        keep=True,
    )
    actual = [
        metrics
        for n_trees in (4, 8, 12)
        for metrics in evaluator.measure(trees[:n_trees], n_trees - 4)
    ]
    assert evaluator.stored_steps == 8
    np.testing.assert_allclose(actual, expected, rtol=1e-12)
