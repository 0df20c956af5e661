"""Tests for which data is shuffled or broadcast when building features."""

import re

from pyspark.sql import functions as F

from fraudsieve.operators.joins import (
    SMALL_TABLE_SETTING,
    HotKeys,
    Lookup,
    join_lookups,
)
from fraudsieve.operators.parties import client_aggregates, client_statistics
from fraudsieve.plans.inputs import feature_rows, merged_rows
from tests.comparing import assert_same_rows, physical_plan


def shuffled_columns(df):
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", physical_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_features_are_derived_after_shuffle(spark, awkward_data, as_if_large):
    shuffled = shuffled_columns(feature_rows(spark, awkward_data))
    assert "amount" in shuffled and not shuffled & {
        "amount_log",
        "hour",
        "time_of_day",
        "amount_category",
    }


def test_large_lookup_broadcasts_most_frequent_keys(spark, configure):
    configure({SMALL_TABLE_SETTING: "1000"})
    key_expr = (
        "CASE WHEN id % 7 = 0 THEN NULL WHEN id % 2 = 0 THEN id % 10 ELSE id DIV 8 END"
    )
    df = spark.range(5000).selectExpr("id AS txn_id", f"string({key_expr}) AS key")
    lookup_df = df.filter("txn_id < 4000").groupBy("key").count()
    lookup = Lookup.measure(lookup_df, "key", frequency="count")
    assert not lookup.is_small and {
        row.key for row in lookup.most_frequent().collect()
    } == set("02468")
    assert_same_rows(
        join_lookups(df, lookup).toArrow(), df.join(lookup_df, "key", "left").toArrow()
    )


def test_only_hot_clients_use_partial_aggregation(spark, as_if_large):
    df = spark.range(40_000).selectExpr(
        "id AS txn_id",
        "if(id % 2 = 0, 0, nullif(id % 999, 5)) AS cst_dim_id",
        "string(nullif(id % 31, 3)) AS direction",
        "nullif(id % 101, 7) / 4 AS amount",
    )
    expected = df.dropna(subset="cst_dim_id").groupBy("cst_dim_id")
    expected = expected.agg(
        *client_aggregates(),
        F.count_distinct("direction").alias("client_unique_recipients"),
    )
    assert_same_rows(client_statistics(df).toArrow(), expected.toArrow())
    assert "m2" in shuffled_columns(client_statistics(df))
    assert shuffled_columns(client_statistics(df.filter("cst_dim_id > 0"))) == {
        "cst_dim_id",
        "direction",
        "amount",
    }


def test_large_tables_are_parsed_before_join(spark, awkward_data, as_if_large):
    plan = physical_plan(
        merged_rows(spark, awkward_data).select("trans_datetime", "monthly_os_changes")
    )
    assert plan.rindex("RLIKE") < plan.rindex(") SortMergeJoin")


def test_feature_fitting_does_not_checkpoint_row_level_data(
    spark, awkward_data, monkeypatch
):
    df_class = type(spark.range(0))
    checkpointed_cols = set()
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_cols.update(df.columns) or checkpoint(df),
    )
    feature_rows(spark, awkward_data)
    assert checkpointed_cols == {"column_name", "category", "n_rows"}


def test_broadcast_lookup_rows_are_excluded_from_shuffle(spark, configure, monkeypatch):
    configure({SMALL_TABLE_SETTING: "1000"})
    lookup_df = spark.range(200).selectExpr("id AS key", "if(id < 5, 50, 1) AS n")
    shuffled_counts = []
    copy = HotKeys.copy
    monkeypatch.setattr(
        HotKeys,
        "copy",
        lambda self, df, name: shuffled_counts.append(df.count())
        or copy(self, df, name),
    )
    joined = join_lookups(
        lookup_df.selectExpr("key AS txn_id", "key"),
        Lookup.measure(lookup_df, "key", frequency="n"),
    )
    assert shuffled_counts == [195] and joined.dropna().count() == 200
