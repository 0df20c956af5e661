"""One test per job family, using synthetic tables small enough to compute the expected results by hand."""

import math

import pytest

from fraudsieve.plans import exploration, features, preparation, quality, review
from fraudsieve.streaming import monitoring
from tests.made_up import NOON, write_tables

SATURDAY, MONDAY = "2024-03-09", "2024-03-11"

# Transaction ID, client ID, day, hour, amount, recipient and fraud label.
TRANSFERS = [
    (1, 1, SATURDAY, 3, 1000.0, "x", 0),
    (2, 1, SATURDAY, 12, 3000.0, "x", 1),
    (3, 1, MONDAY, 19, 5000.0, "y", 0),
    (4, 2, MONDAY, 20, math.nan, "x", 0),
    (5, None, MONDAY, 21, 20000.0, None, None),
]

# Transaction ID, holdout, label, main model score and neural network score. Every ensemble member scores 0.3.
SCORES = [
    (3, "test", 0, 0.6, None),
    (100, "test", 1, 0.6, None),
    *[(101, "test", 1, 0.9, 0.1)] * 2,
    (102, "test", 0, 0.2, None),
    (200, "val", 1, 0.3, None),
    (201, "val", 0, 0.12, None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    transfers = [
        {
            "txn_id": txn_id,
            "cst_dim_id": client_id,
            "amount": amount,
            "direction": recipient,
            "target": target,
        }
        | {
            "transdate": f"'{day} 00:00:00.000'",
            "transdatetime": f"{day} {hour:02d}:00:00.000",
        }
        for txn_id, client_id, day, hour, amount, recipient, target in TRANSFERS
    ]
    patterns = [
        {
            "profile_id": profile_id,
            "cst_dim_id": 1,
            "transdate": f"{SATURDAY} 00:00:00.000",
            "logins_last_7_days": logins,
        }
        for profile_id, logins in [(10, 0), (11, 6)]
    ]
    common_fields = {"scored_at": NOON, "p_a": 0.3, "p_b": 0.3, "p_c": 0.3}
    score_log = [
        dict(zip(["txn_id", "holdout", "label", "p_main", "p_net"], row))
        | common_fields
        for row in SCORES
    ]
    splits = [
        {"feature": "amount", "border": 2000.0},
        {"feature": "hour", "border": 6.0},
    ]
    leaves = {"leaf_values": [0.0, 0.0, 0.0, 4.0], "leaf_weights": [1.0] * 4}
    tables = {
        "transfers": transfers,
        "login_patterns": patterns,
        "holdout_scores": score_log,
        "saved_trees": [
            {"tree_id": 1, "model": "main", "round_no": 1, "splits": splits} | leaves
        ],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables)


def assert_row(df, condition, **expected):
    (row,) = df.filter(condition).collect()
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_exploration(spark, data_dir):
    profile = exploration.profile_transactions(spark, data_dir)
    assert_row(
        profile,
        "true",
        fraud_rate=0.25,
        amount_q1=2500,
        amount_median=4000,
        span_days=2,
        n_recipients=2,
    )
    coverage = exploration.pattern_join_coverage(spark, data_dir)
    assert_row(
        coverage,
        "class_name = 'clean'",
        n_transfers=3,
        with_pattern=1,
        several_patterns=1,
        merged_rows=4,
    )


def test_features_avoid_data_leakage(spark, data_dir):
    history = features.point_in_time_features(spark, data_dir)
    assert_row(
        history,
        "txn_id = 3",
        client_trans_count=2,
        client_amount_mean=2000,
        client_unique_recipients=1,
    )
    encoded = features.recipient_target_encoding(spark, data_dir)
    assert_row(encoded, "txn_id = 1", evidence_rows=2, recipient_fraud_rate=0.5)


def test_preparation(spark, data_dir):
    assert_row(
        preparation.class_weights(spark, data_dir),
        "txn_id = 2",
        half_total_weight=1.5,
        balanced_weight=2,
    )


def test_model_quality_in_batch_and_streaming(spark, data_dir):
    metrics = quality.evaluate_models(spark, data_dir)
    assert_row(
        metrics,
        "model = 'main' AND holdout = 'test'",
        tp=2,
        fp=1,
        tn=1,
        roc_auc=3.5 / 4,
        f2=10 / 11,
    )
    assert_row(
        monitoring.stream_model_quality(spark, data_dir),
        "model = 'main'",
        tp=2,
        fp=1,
        fn=1,
        tn=2,
    )


def test_review(spark, data_dir):
    summary = review.flagged_run_summary(spark, data_dir)
    assert_row(
        summary, "risk_band = 'medium'", flagged_rows=2, caught_fraud=1, false_alarms=1
    )
