"""Tests that the approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest

from fraudsieve.columns import MEASURE_COLUMNS
from fraudsieve.operators.evaluation import (
    roc_auc,
    count_labels_by_score,
    sketch_roc_auc,
)
from fraudsieve.plans.exploration import approx_cardinalities, approx_column_quartiles
from fraudsieve.plans.inputs_sql import CLEAN_PATTERNS, CLEAN_TRANSFERS
from fraudsieve.plans.quality import approx_roc_auc
from fraudsieve.plans.quality_sql import EVALUATE_MODELS
from fraudsieve.sources.tables import read_table
from tests.comparing import run_sql

CARDINALITIES = f"""
WITH {CLEAN_TRANSFERS}
SELECT period, count(*), count(DISTINCT cst_dim_id), count(DISTINCT cst_dim_id) FILTER (target = 1),
    count(DISTINCT direction)
FROM (SELECT *, unnest([coalesce(strftime(trans_date, '%Y-%m'), 'unknown'), 'all']) AS period FROM clean_transfers)
GROUP BY period"""


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_data):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_data


def test_quartiles_are_within_rank_error_bound(spark, data_dir):
    rows = approx_column_quartiles(spark, data_dir).collect()
    assert [row.column_name for row in rows] == ["amount", *MEASURE_COLUMNS]
    for row in rows:
        source = "clean_transfers" if row.column_name == "amount" else "clean_patterns"
        query = f"WITH {CLEAN_TRANSFERS}, {CLEAN_PATTERNS} SELECT {row.column_name} FROM {source}"
        values = run_sql(query, data_dir)[0].drop_null().to_numpy()
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_cardinalities_are_within_five_percent(spark, data_dir):
    exact = {
        period: rest
        for period, *rest in map(
            dict.values, run_sql(CARDINALITIES, data_dir).to_pylist()
        )
    }
    estimates = {
        period: rest
        for period, *rest in approx_cardinalities(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for period, (n_rows, *counts) in exact.items():
        assert estimates[period] == [
            n_rows,
            *(pytest.approx(count, rel=0.05) for count in counts),
        ]


def test_cardinalities_ignore_duplicates_and_row_order(spark, data_root, tmp_path):
    transfers = read_table(spark, data_root / "sf0.1", "transfers")
    transfers.coalesce(1).write.parquet(str(tmp_path / "once" / "transfers.parquet"))
    transfers.union(transfers).repartition(7).write.parquet(
        str(tmp_path / "twice" / "transfers.parquet")
    )
    once, twice = (
        approx_cardinalities(spark, tmp_path / name).drop("n_rows").collect()
        for name in ("once", "twice")
    )
    assert sorted(once) == sorted(twice)


def test_estimates_handle_empty_input(spark, empty_data):
    assert list(map(tuple, approx_cardinalities(spark, empty_data).collect())) == [
        ("all", 0, 0, 0, 0)
    ]
    assert {
        row[1:] for row in approx_column_quartiles(spark, empty_data).collect()
    } == {(0, *[None] * 5)}
    assert approx_roc_auc(spark, empty_data).collect() == []


def test_approx_roc_auc_of_score_log_is_within_tolerance(spark, data_dir):
    exact = {
        (row["model"], row["holdout"]): row
        for row in run_sql(EVALUATE_MODELS, data_dir).to_pylist()
    }
    estimates = approx_roc_auc(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row.model, row.holdout]
        assert (row.fraud_rows, row.clean_rows) == (
            expected["tp"] + expected["fn"],
            expected["fp"] + expected["tn"],
        )
        assert row.roc_auc == pytest.approx(expected["roc_auc"], abs=0.002)


def test_roc_auc_depends_only_on_score_ranks(spark, as_if_large):
    df = spark.range(90_000).selectExpr(
        "int(id % 50 = 0) AS label", "pmod(xxhash64(id), 30000) AS noise"
    )
    base = "greatest(noise + 9000 * label, 10000)"
    scales = (
        f"'wide', {base} / 4e4, 'low', {base} * 1e-30, 'tight', 0.5 + {base} * 1e-14"
    )
    scored = df.selectExpr("label", f"stack(3, {scales}) AS (model, score)")
    exact = {
        row.roc_auc
        for row in roc_auc(
            count_labels_by_score(scored, ["model"]), ["model"]
        ).collect()
    }
    scores_pdf = scored.where("model = 'wide'").toPandas()
    ranks = scores_pdf.score.rank()[scores_pdf.label == 1]
    assert list(exact) == [
        pytest.approx(
            (ranks.mean() - (len(ranks) + 1) / 2) / (len(scores_pdf) - len(ranks))
        )
    ]
    np.testing.assert_allclose(
        sketch_roc_auc(scored, ["model"]).toPandas().roc_auc, exact.pop(), atol=0.002
    )
