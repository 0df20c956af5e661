"""Tests that bucketing a large merged table by client avoids further shuffles, using synthetic data."""

import re

import pytest
from pyspark.sql import functions as F

from fraudsieve.operators import joins
from fraudsieve.operators.joins import (
    BucketLayout,
    Lookup,
    join_lookups,
    salted_left_join,
)
from fraudsieve.operators.merge import merge, merge_and_store
from fraudsieve.operators.parties import client_statistics
from fraudsieve.plans.inputs import feature_rows, logged_feature_rows
from fraudsieve.sources.tables import read_table
from tests.comparing import assert_same_rows, largest_task_share, physical_plan

KEYS = ["cst_dim_id", "day"]


def get_shuffles(df):
    """Return the input columns and partitioning keys of each shuffle in the physical plan."""
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", physical_plan(df)
    )
    return [
        [set(re.findall(r"(\w+)#", part)) for part in exchange]
        for exchange in exchanges
    ]


def join_by_client(left, right):
    buckets = BucketLayout.for_join(
        left, right, ["cst_dim_id"], ["txn_id"], ["profile_id"]
    )
    return buckets, salted_left_join(
        left, right, KEYS, ["txn_id"], ["profile_id"], buckets
    )


@pytest.fixture
def transfers(spark):
    """Return skewed transfers: client 0 has a third of the rows, all on one day, and a quarter have a null client."""
    return spark.range(90_000).selectExpr(
        "id AS txn_id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 8 < 3 THEN NULL ELSE id DIV 20 + 1 END AS cst_dim_id",
        "id % 3 AS day",
        "string(nullif(id % 31, 3)) AS direction",
        "nullif(id % 101, 7) / 4 AS amount",
    )


@pytest.fixture
def patterns(spark):
    """Return skewed login patterns: client 5 has half of the rows, all on one day."""
    return spark.range(12_000).selectExpr(
        "id AS profile_id",
        "if(id < 6000, id DIV 2, 5) AS cst_dim_id",
        "if(id < 6000, id % 2, 1) AS day",
    )


@pytest.mark.parametrize("features", [feature_rows, logged_feature_rows])
def test_client_join_does_not_shuffle_merged_rows(
    spark, awkward_data, as_if_large, features
):
    partition_keys = set().union(
        *(
            keys
            for cols, keys in get_shuffles(features(spark, awkward_data))
            if "txn_id" in cols
        )
    )
    assert "direction" in partition_keys and "cst_dim_id" not in partition_keys


def test_bucketed_join_shuffles_each_side_once(
    spark, transfers, patterns, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_BUCKET", 5_000)
    buckets, merged_df = join_by_client(transfers, patterns)
    assert sum("day" in cols for cols, _ in get_shuffles(merged_df)) == 2
    bucketed_df = buckets.store(merged_df)
    assert len(bucketed_df.inputFiles()) == buckets.count > 20
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    assert_same_rows(
        bucketed_df.drop(buckets.salt).toArrow(),
        transfers.join(patterns, KEYS, "left").toArrow(),
    )


def test_salting_spreads_hot_and_null_clients_and_preserves_statistics(
    transfers, patterns, as_if_large
):
    buckets, merged_df = join_by_client(transfers, patterns)
    bucketed_df = buckets.store(merged_df)
    unsalted_df = transfers.join(patterns, KEYS, "left")
    client_stats = client_statistics(bucketed_df)
    assert not [cols for cols, _ in get_shuffles(client_stats) if "amount" in cols]
    joined = join_lookups(bucketed_df, Lookup.measure(client_stats, "cst_dim_id")).drop(
        buckets.salt
    )
    assert_same_rows(
        joined.toArrow(),
        unsalted_df.join(
            client_statistics(unsalted_df), "cst_dim_id", "left"
        ).toArrow(),
    )
    task_counts = (
        joined.withColumn("task", F.spark_partition_id())
        .groupBy("cst_dim_id")
        .agg(F.count_distinct("task"))
    )
    assert {client_id for client_id, count in task_counts.collect() if count > 1} == {
        0,
        5,
        None,
    }
    assert largest_task_share(joined) < 2 / buckets.count


@pytest.mark.parametrize("id_type", ["bigint", "double"])
def test_merge_and_store_matches_merge(spark, awkward_data, as_if_large, id_type):
    transfers, patterns = (
        read_table(spark, awkward_data, name)
        for name in ("transfers", "login_patterns")
    )
    patterns = patterns.withColumn("cst_dim_id", F.col("cst_dim_id").cast(id_type))
    expected = merge(transfers, patterns).drop("trans_date")
    assert_same_rows(
        merge_and_store(transfers, patterns).select(expected.columns).toArrow(),
        expected.toArrow(),
    )
