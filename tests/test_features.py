import datetime
import random
import statistics

import pytest

from fraudsieve.columns import FEATURES, MEASURE_COLUMNS, PATTERN_VALUE_COLUMNS
from fraudsieve.operators.feature_table import FEATURE_LIST_FILE, FeatureBuilder
from fraudsieve.operators.history import TimeSlices, point_in_time_statistics
from fraudsieve.plans import features
from fraudsieve.plans.inputs import merged_rows
from fraudsieve.plans.stages import Stages, raw_paths
from fraudsieve.session import create_small_dataframe
from fraudsieve.storage.scratch import materialize
from tests.comparing import assert_same_rows, physical_plan
from tests.made_up import NOON


@pytest.fixture(scope="module")
def merged(spark, awkward_data):
    return materialize(merged_rows(spark, awkward_data))


def test_merge_writes_csv_export_and_match_report(spark, awkward_data, output):
    df = features.merge_transactions_patterns(spark, awkward_data, output.path)
    assert_same_rows(
        output.latest("merged_csv").read_csv("csv", df.schema).toArrow(), df.toArrow()
    )
    report = output.latest("merged").read_json("matches.json")
    assert report["matched_rows"] == df.where("profile_id IS NOT NULL").count()
    assert (
        report["merged_rows"] - report["matched_rows"]
        == report["unmatched_rows"]
        > report["null_key_rows"]
        > 0
    )


def test_merge_error_lists_missing_columns(spark, awkward_data, output):
    transfers_path, patterns_path = raw_paths(awkward_data)
    output.write_table(
        "narrow", spark.read.parquet(transfers_path).drop("amount", "target")
    )
    with pytest.raises(ValueError, match="lacks required columns: amount, target"):
        Stages.at(spark, (output / "narrow").path, patterns_path, output.path).merged()


def test_loaded_builder_reproduces_features_and_handles_unseen_values(merged, output):
    features_df = FeatureBuilder.fit(merged, output).transform(merged)
    assert output.read_lines(FEATURE_LIST_FILE) == list(FEATURES)
    builder = FeatureBuilder.load(output)
    batch_filter = "txn_id % 7 = 0"
    assert_same_rows(
        builder.transform(merged.where(batch_filter)).toArrow(),
        features_df.where(batch_filter).toArrow(),
    )

    unseen_df = (
        merged.replace({1: -1}, subset="cst_dim_id")
        .where("cst_dim_id = -1")
        .fillna("never seen")
    )
    unseen_pdf = builder.transform(unseen_df).toPandas()
    assert not unseen_pdf[list(FEATURES)].isna().any(axis=None)
    assert set(unseen_pdf.client_trans_count) == {0} and -1 in set(
        unseen_pdf.last_os_categorical_encoded
    )


def test_behaviour_features_are_omitted_without_pattern_columns(merged, output):
    transfers = merged.drop("profile_id", *PATTERN_VALUE_COLUMNS)
    features_df = FeatureBuilder.fit(transfers, output).transform(transfers)
    expected = [
        *FEATURES[: FEATURES.index(MEASURE_COLUMNS[0])],
        "time_of_day_encoded",
        "amount_category_encoded",
    ]
    assert output.read_lines(FEATURE_LIST_FILE) == features_df.columns[4:] == expected


def test_feature_list_projection_writes_selected_and_unknown_names(
    spark, awkward_data, output
):
    features.project_feature_list(spark, awkward_data, output.path)
    saved = output.latest("feature_list")
    assert saved.read_lines(FEATURE_LIST_FILE) == ["hour", "amount"]
    assert saved.read_json("unknown_names.json") == ["gone", "target", "AMOUNT"]


def test_row_features_prune_columns_and_avoid_shuffle(spark, small_data):
    plan = physical_plan(features.amount_features(spark, small_data))
    assert (
        "ReadSchema: struct<txn_id:bigint,amount:double>" in plan
        and "Exchange" not in plan
    )


def test_point_in_time_stddev_is_numerically_stable_for_large_similar_amounts(
    spark, as_if_large
):
    rng = random.Random(1)
    rows = [
        (
            txn_id,
            1,
            "r",
            rng.choice([98765432.11, 98765432.12, None]),
            NOON + datetime.timedelta(rng.randrange(25)),
        )
        for txn_id in range(200)
    ]
    schema = "txn_id long, cst_dim_id long, direction string, amount double, trans_datetime timestamp_ntz"
    for row in point_in_time_statistics(
        create_small_dataframe(spark, rows, schema)
    ).collect():
        prior_amounts = [
            amount
            for *_, amount, timestamp in rows
            if timestamp < rows[row.txn_id][-1] and amount
        ]
        expected = (
            pytest.approx(statistics.stdev(prior_amounts), abs=1e-7)
            if len(prior_amounts) > 1
            else None
        )
        assert row.client_amount_std == expected


def test_time_slices_salt_hot_timestamps(spark):
    events = spark.range(30_000).selectExpr(
        "id AS txn_id", "if(id % 3 = 0, 15000, id) AS moment"
    )
    partition_sizes = (
        TimeSlices.fit(events, 32).assign(events).groupBy("slice", "salt").count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 1.3 * 30_000 / 32
