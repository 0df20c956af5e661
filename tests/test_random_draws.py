from collections import Counter

import numpy as np
import pytest

from fraudsieve.operators.splitting import (
    VALIDATION_ONLY_FRACTIONS,
    StratifiedSplit,
    sample_exactly,
)
from fraudsieve.plans.preparation import sample_test_rows, stratified_split
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("frauds", [0, 2, 3, 1237])
def test_stratified_split_has_exact_sizes_per_class(spark, frauds):
    df = spark.range(50_003).selectExpr(
        "id AS txn_id", f"if(id < {frauds}, 1, if(id < 50000, 0, NULL)) AS target"
    )
    counts_df = StratifiedSplit.fit(df).assign(df).groupBy("target", "split").count()
    expected = Counter()
    for target, size in enumerate([50_000 - frauds, frauds]):
        n_test = round(size / 5)
        n_val = round((size - n_test) / 5)
        expected += {
            (target, "test"): n_test,
            (target, "val"): n_val,
            (target, "train"): size - n_test - n_val,
        }
    assert {
        (target, split): count for target, split, count in counts_df.collect()
    } == expected


def test_split_is_independent_of_id_order_and_partitioning(spark):
    df = spark.range(5 * 10**9, 5 * 10**9 + 20_000).selectExpr(
        "id AS txn_id", "0 AS target"
    )
    split = StratifiedSplit.fit(df, VALIDATION_ONLY_FRACTIONS)
    assert split == StratifiedSplit.fit(df.repartition(3), VALIDATION_ONLY_FRACTIONS)
    is_val = (
        split.assign(df).toPandas().sort_values("txn_id").split.eq("val").to_numpy()
    )
    assert (
        np.abs(is_val.reshape(10, -1).mean(axis=1) - 0.2).max()
        < 4 * (0.2 * 0.8 / 2000) ** 0.5
    )


def test_loaded_split_reproduces_saved_assignment(spark, awkward_data, output):
    assignment_df = stratified_split(spark, awkward_data, output.path)
    labelled = run_sql(
        "SELECT txn_id, target FROM transfers WHERE target IN (0, 1)", awkward_data
    )
    loaded_split = StratifiedSplit.load(output.latest("split"))
    assert_same_rows(
        loaded_split.assign(spark.createDataFrame(labelled)).toArrow(),
        assignment_df.toArrow(),
    )


def test_sample_has_exact_size_and_is_deterministic(spark):
    df = spark.range(10_000).toDF("txn_id")
    sample = dict(sample_exactly(df, 500).collect())
    assert sorted(sample.values()) == list(range(1, 501))
    assert sample == dict(sample_exactly(df.repartition(5), 500).collect())
    assert 200 < sum(txn_id < 5_000 for txn_id in sample) < 300


def test_sample_returns_all_rows_of_small_population(spark, awkward_data):
    test_filter = "txn_id IN (SELECT txn_id FROM holdout_scores WHERE holdout = 'test')"
    expected = run_sql(
        f"SELECT txn_id, cst_dim_id, direction, target FROM transfers WHERE {test_filter}",
        awkward_data,
    )
    assert_same_rows(
        sample_test_rows(spark, awkward_data).drop("draw_no").toArrow(), expected
    )
