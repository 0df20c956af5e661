"""Tests for training boosted trees and the neural network on small synthetic datasets."""

from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from fraudsieve.functions.vectors import to_matrix, vector
from fraudsieve.models import boosting, fitting
from fraudsieve.models.boosted_model import BoostedModel, DecisionTree
from fraudsieve.models.boosting import BoostingConfig, fit_boosted, extract_trees
from fraudsieve.models.ensemble import TreeBlend
from fraudsieve.models.network import NetworkConfig, Network
from fraudsieve.models.settings import ModelSettings
from fraudsieve.session import in_background
from tests.comparing import pairwise_roc_auc

INPUTS = list("xyz")
FAST_BOOSTING = BoostingConfig(
    depth=3, learning_rate=0.3, max_rounds=4, row_share=0.75, trees_per_pass=2, l2=1.0
)


@pytest.fixture
def toy_rows(spark):
    return spark.range(6000).selectExpr(
        "id AS txn_id",
        "bigint(NULL) AS profile_id",
        *(f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}" for name in INPUTS),
        "int(x + y + z / 3 > 1.6) AS target",
        "elt(int(id % 4) + 1, 'train', 'train', 'val', 'test') AS split",
    )


def test_models_are_independent_of_cores_partitioning_and_test_labels(
    toy_rows, output, configure, monkeypatch
):
    def fit_and_score(df, cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        configure(
            dict.fromkeys(
                [
                    "spark.sql.shuffle.partitions",
                    "spark.sql.leafNodeDefaultParallelism",
                ],
                str(cores),
            )
        )
        tree_model = fit_boosted(
            df.repartition(cores),
            INPUTS,
            replace(FAST_BOOSTING, max_rows=2000),
            output / str(cores),
        )
        network, _ = Network.fit(
            df.repartition(cores), INPUTS, NetworkConfig(max_epochs=2)
        )
        return (
            network.score(tree_model.score(toy_rows, "p_main"), "p_net")
            .sort("txn_id")
            .toPandas()
        )

    flipped_df = toy_rows.withColumn(
        "target", F.expr("if(split = 'test', 1 - target, target)")
    )
    single_core = fit_and_score(toy_rows, cores=1)
    multi_core = fit_and_score(flipped_df, cores=5)
    assert single_core.p_main.equals(multi_core.p_main)
    np.testing.assert_allclose(single_core.p_net, multi_core.p_net, atol=1e-9)


def test_each_boosting_round_applies_newton_step(toy_rows, output):
    model = fit_boosted(
        toy_rows, INPUTS, replace(FAST_BOOSTING, balanced=False), output
    )
    train_pdf = toy_rows.where("split = 'train'").toPandas()
    margins = np.zeros(len(train_pdf))
    for tree in model.trees:
        leaves = tree.leaves(train_pdf[INPUTS].to_numpy())
        scores = 1 / (1 + np.exp(-margins))
        for leaf in set(leaves):
            mask = leaves == leaf
            step = (train_pdf.target[mask] - scores[mask]).sum() / (
                (scores[mask] * (1 - scores[mask])).sum() + 1
            )
            assert tree.values[leaf] == pytest.approx(0.3 * step)
        margins += tree.values[leaves]
    assert len(model.trees) > 2


def test_concurrent_split_search_matches_sequential(toy_rows, output, monkeypatch):
    monkeypatch.setattr(boosting, "PASSES_PER_LEAD", 1)
    config = replace(FAST_BOOSTING, max_rounds=12, passes_ahead=3)
    x = np.random.default_rng(0).random((200, 3))
    concurrent = fit_boosted(toy_rows, INPUTS, config, output / "side_by_side")
    monkeypatch.setattr(
        boosting, "in_background", lambda spark, threads: in_background(spark, 1)
    )
    sequential = fit_boosted(toy_rows, INPUTS, config, output / "single_file")
    assert (
        len(concurrent.trees) > 4
        and concurrent.margins(x).tolist() == sequential.margins(x).tolist()
    )


def test_pass_size_grows_with_completed_rounds_up_to_patience(toy_rows):
    config = replace(FAST_BOOSTING, max_rounds=20, patience=5, pass_growth=0.5)
    passes = boosting._Booster(toy_rows, INPUTS, config).passes()
    assert (
        [len(trees) for trees in passes] == config.pass_sizes() == [2, 2, 2, 3, 4, 5, 5]
    )
    assert replace(config, trees_per_pass=1, pass_growth=0).pass_sizes() == [1] * 20


def test_extracted_trees_match_forest_leaf_assignments(toy_rows):
    df = toy_rows.withColumn("bins", vector(f"floor({name} * 10)" for name in INPUTS))
    df = df.withColumn("features", array_to_vector("bins"))
    forest = RandomForestRegressor(
        labelCol="target", leafCol="leaves", numTrees=3, maxDepth=4, seed=1
    ).fit(df)
    rows = forest.transform(df).select("bins", "leaves").collect()
    bins = np.array([row.bins for row in rows])
    expected = np.array([row.leaves.toArray() for row in rows])
    for tree, leaves in zip(
        extract_trees(forest, 4, [np.arange(10.0)] * 3), expected.T, strict=True
    ):
        assert (
            np.unique(tree.leaves(bins), return_inverse=True)[1].tolist()
            == leaves.tolist()
        )


@pytest.mark.parametrize("known_frauds", [0, 10_000])
def test_early_stopping_ignores_better_step_after_patience_is_exhausted(
    toy_rows, monkeypatch, known_frauds
):
    monkeypatch.setattr(fitting, "KNOWN_FRAUDS", known_frauds)
    steps = [(1, 0, 0), (1, 1, 0), (0, 0, 1), (1, 1, 0), (3, 3, 1)]

    def margin_fn(fitted_steps, skip, x):
        return (np.round(x @ weights, 1) for weights in fitted_steps[skip:])

    history = fitting.train_with_early_stopping(
        toy_rows, vector(INPUTS), lambda: steps, margin_fn, patience=2, limit=9
    )
    assert history.kept == steps[:2] and len(history.val) == len(history.train) == 4
    val = (
        toy_rows.where("split = 'val'")
        .select(vector(INPUTS).alias("x"), "target")
        .toArrow()
    )
    expected = [
        pairwise_roc_auc(val["target"], margin)
        for margin in margin_fn(steps[:4], 0, to_matrix(val["x"]))
    ]
    np.testing.assert_allclose(
        [metrics.auc for metrics in history.val], expected, rtol=0, atol=1e-12
    )


@pytest.mark.parametrize("known_frauds", [0, 10_000])
def test_step_losses_precision_and_recall_match_definitions(
    toy_rows, monkeypatch, known_frauds
):
    monkeypatch.setattr(fitting, "KNOWN_FRAUDS", known_frauds)

    def margin_fn(scales, skip, x):
        return (scale * np.round(x[:, 0] - 0.7, 1) for scale in scales[skip:])

    history = fitting.train_with_early_stopping(
        toy_rows, vector(INPUTS), lambda: [1, 5000], margin_fn, patience=2, limit=2
    )
    for split, split_metrics in (("train", history.train), ("val", history.val)):
        split_pdf = toy_rows.where(F.col("split") == split).toPandas()
        is_fraud = split_pdf.target.to_numpy() == 1
        for metrics, margin in zip(
            split_metrics,
            margin_fn([1, 5000], 0, split_pdf[INPUTS].to_numpy()),
            strict=True,
        ):
            loss = np.logaddexp(0, np.where(is_fraud, -margin, margin))
            flagged = margin >= 0
            assert metrics.loss == pytest.approx(loss.mean())
            assert metrics.balanced_loss == pytest.approx(
                (loss[is_fraud].mean() + loss[~is_fraud].mean()) / 2
            )
            assert metrics[3:] == pytest.approx(
                (is_fraud[flagged].mean(), flagged[is_fraud].mean())
            )


@pytest.mark.parametrize("balanced", [True, False])
def test_downsampling_preserves_minority_rows_and_class_weights(toy_rows, balanced):
    sample = fitting.sample_training_rows(
        toy_rows, vector(INPUTS), 2500, balanced
    ).toPandas()
    fraud_count = toy_rows.where("target = 1").count()
    assert abs(len(sample) - 2500) < 120 and sample.target.sum() == fraud_count
    fraud_weight_fraction = sample.cost[sample.target == 1].sum() / sample.cost.sum()
    assert fraud_weight_fraction == pytest.approx(
        0.5 if balanced else fraud_count / 6000, rel=0.05
    )


def test_keeps_last_step_when_validation_set_has_no_fraud(toy_rows, output):
    df = toy_rows.where("split != 'val' OR target = 0")
    _, epoch_history = Network.fit(df, INPUTS, NetworkConfig(patience=3))
    assert (
        len(fit_boosted(df, INPUTS, replace(FAST_BOOSTING, patience=3), output).trees)
        == 3
    )
    for history in (epoch_history, output.read_table("history")):
        assert history.select("val_auc", "is_best").collect() == [
            (None, False),
            (None, False),
            (None, True),
        ]


def test_score_is_constant_with_single_class_and_no_validation_set(toy_rows, output):
    model = fit_boosted(
        toy_rows.where("split = 'train' AND target = 0"), INPUTS, FAST_BOOSTING, output
    )
    assert model.score(toy_rows).select("fraud_probability").distinct().count() == 1


def test_blend_fits_without_feature_selection_or_oversampling(toy_rows, output):
    members = dict.fromkeys("abc", FAST_BOOSTING)
    TreeBlend.fit(
        toy_rows, INPUTS, output, members, select_features=False, oversample_fraud=False
    )
    blend = TreeBlend.load(output)
    assert blend.config["features"] == INPUTS
    assert not blend.config["select_features"] and not blend.config["oversample_fraud"]
    predictions = blend.score(toy_rows.where("split = 'test'")).toPandas()
    assert pairwise_roc_auc(predictions.target, predictions.fraud_probability) > 0.9


def test_model_with_max_rounds_and_depth_round_trips(output):
    rng = np.random.default_rng(0)
    trees = [
        DecisionTree(rng.integers(0, 3, 256), *rng.random((4, 256)))
        for _ in range(2000)
    ]
    model = BoostedModel(trees, INPUTS)
    x = rng.random((20, 3))
    model.save(output)
    assert BoostedModel.load(output).margins(x).tolist() == model.margins(x).tolist()


def test_settings_overrides_are_applied_and_validated():
    defaults = ModelSettings()
    overridden = ModelSettings.changed('{"main": {"depth": 4}, "beta": 1}')
    assert overridden == replace(
        defaults, main=replace(defaults.main, depth=4), beta=1.0
    )
    assert [astuple(config)[:4] for config in defaults.members.values()] == [
        (d, 0.03, 2000, 100) for d in (5, 7, 8)
    ]
    for invalid in (
        {"main": {"height": 4}},
        {"other": {}},
        {"net": {"patience": 0}},
        {"a": {"passes_ahead": -1}},
    ):
        with pytest.raises(ValueError):
            ModelSettings.changed(invalid)
