"""Tests for per-step training metrics on synthetic data with many fraud rows."""

import numpy as np
import pytest
from pyspark import SparkContext, TaskContext

from fraudsieve.functions.vectors import to_matrix, vector
from fraudsieve.models import fitting
from tests.comparing import pairwise_roc_auc

STEPS = [(1, 0), (1, 1), (0, 1), (2, 1), (0, 0)]


@pytest.mark.parametrize(
    "sent_margins, ranked_by_shuffle", [(10**6, False), (1500, False), (10, True)]
)
def test_roc_auc_is_exact_and_shuffles_only_above_margin_limit(
    spark, monkeypatch, sent_margins, ranked_by_shuffle
):
    df = spark.range(0, 3000, 1, 3).selectExpr(
        *(f"pmod(xxhash64(id, '{name}'), 100) / 100 AS {name}" for name in "xy"),
        "int(x + y > 1.1) AS target",
        "if(id % 2 = 0, 'train', 'val') AS split",
    )
    monkeypatch.setattr(fitting, "KNOWN_FRAUDS", 100)
    monkeypatch.setattr(fitting, "SENT_MARGINS", sent_margins)
    if not ranked_by_shuffle:
        monkeypatch.delattr(fitting, "roc_auc")

    def margin_fn(fitted_steps, skip, x):
        return (np.round(x[:, 0] * a + x[:, 1] * b, 1) for a, b in fitted_steps[skip:])

    history = fitting.train_with_early_stopping(
        df, vector("xy"), lambda: STEPS, margin_fn, 5, 5, train_auc=True
    )
    for split, split_metrics in (("train", history.train), ("val", history.val)):
        table = (
            df.filter(f"split = '{split}'")
            .select(vector("xy").alias("x"), "target")
            .toArrow()
        )
        expected = [
            pairwise_roc_auc(table["target"], margin)
            for margin in margin_fn(STEPS, 0, to_matrix(table["x"]))
        ]
        np.testing.assert_allclose(
            [metrics.auc for metrics in split_metrics], expected, rtol=0, atol=1e-12
        )


def test_margins_for_large_fraud_set_are_computed_on_all_cores(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    fraud_df = spark.range(0, 12_000, 1, 8).selectExpr(
        "array(id / 1) AS x", "1 AS target"
    )

    def emit_partition_ids(x):
        yield np.full(len(x), TaskContext.get().partitionId())

    assert set(
        fitting.StepEvaluator(fraud_df, None, ranked=True)._ladders(
            emit_partition_ids, 1
        )[0]
    ) == {0, 1, 2, 3}
