"""Tests for joining feature rows to holdout assignments in the score log. Conflicting log entries are synthetic."""

import pytest

from fraudsieve.operators.splitting import logged_training_rows, with_logged_holdout
from fraudsieve.plans.inputs import (
    feature_rows,
    logged_feature_rows,
    read_score_log,
    training_feature_rows,
)
from tests.comparing import assert_same_rows, physical_plan
from tests.made_up import make_edge_case_tables, write_tables
from tests.test_feature_joins import shuffled_columns


@pytest.fixture
def twice_logged(tmp_path):
    tables = make_edge_case_tables()
    log_rows = tables["holdout_scores"]
    conflicting_rows = [
        row | {"holdout": "val" if row["holdout"] == "test" else "test"}
        for row in log_rows[::2]
    ]
    return write_tables(
        tmp_path, tables | {"holdout_scores": [*log_rows, *conflicting_rows]}
    )


def test_score_log_join_does_not_shuffle_features_or_change_statistics(
    spark, twice_logged, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    features_df = feature_rows(spark, twice_logged)
    log_df = read_score_log(spark, twice_logged)
    for read_fn, join_fn in (
        (logged_feature_rows, with_logged_holdout),
        (training_feature_rows, logged_training_rows),
    ):
        df = read_fn(spark, twice_logged)
        assert not shuffled_columns(df)
        assert_same_rows(df.toArrow(), join_fn(features_df, log_df).toArrow())


def test_score_log_is_shuffled_once(spark, twice_logged, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    transfers_df = spark.range(10).selectExpr("id AS txn_id", "0 AS target")
    joined_df = with_logged_holdout(
        transfers_df, read_score_log(spark, twice_logged), "holdout_no"
    )
    assert physical_plan(joined_df).count("Arguments: hashpartitioning") == 2
