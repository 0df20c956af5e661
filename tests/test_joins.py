import pytest
from pyspark.sql import functions as F

from fraudsieve.operators.joins import (
    SMALL_TABLE_SETTING,
    Lookup,
    join_lookups,
    salted_left_join,
    split_by_possible_match,
)
from tests.comparing import assert_same_rows, largest_task_share, physical_plan


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a quarter have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 8 < 3 THEN NULL ELSE id END AS key"
    )
    return spark.range(120_000).selectExpr("id AS txn_id", key_expr)


@pytest.fixture
def table(spark):
    return spark.range(0, 100_000, 2).selectExpr("id AS key", "string(-id) AS value")


def test_small_lookup_is_broadcast_without_shuffle(rows, table):
    plan = physical_plan(join_lookups(rows, Lookup.measure(table, "key")))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(rows, table, as_if_large):
    baseline_df = rows.join(table, "key", "left")
    joined_df = join_lookups(rows, Lookup.measure(table, "key"))
    assert_same_rows(joined_df.toArrow(), baseline_df.toArrow())
    assert largest_task_share(joined_df) < 1 / 3 < largest_task_share(baseline_df)


def test_lookup_size_includes_string_bytes(spark):
    long_text_df = spark.range(10).selectExpr("id", "repeat('я', 1000) AS text")
    assert Lookup.measure(long_text_df, "id").size_bytes > 20_000


def test_large_lookup_is_pruned_to_small_batch_keys(rows, table, configure):
    configure({SMALL_TABLE_SETTING: "10000"})
    batch_df = rows.filter("txn_id < 50")
    lookup = Lookup.measure(table, "key")
    pruned_lookup = lookup.narrowed_to(batch_df)
    assert pruned_lookup.is_small and not lookup.narrowed_to(rows).is_small
    assert_same_rows(
        join_lookups(batch_df, pruned_lookup).toArrow(),
        batch_df.join(table, "key", "left").toArrow(),
    )


def test_salted_join_handles_hot_keys_on_either_side(spark, rows, as_if_large):
    right_df = spark.range(150_000).selectExpr(
        "id AS partner", "if(id % 3 > 0, 7, nullif(id DIV 6, 5)) AS key"
    )
    joined_df = salted_left_join(rows, right_df, ["key"], ["txn_id"], ["partner"])
    baseline_df = rows.join(right_df, "key", "left")
    assert_same_rows(joined_df.toArrow(), baseline_df.toArrow())
    assert largest_task_share(joined_df) < 1 / 3 < largest_task_share(baseline_df)


def test_salted_join_emits_each_pair_once_when_key_is_hot_on_both_sides(
    spark, as_if_large
):
    left_df, right_df = (
        spark.range(3_000).selectExpr(f"id AS {name}", "sign(id) AS key")
        for name in ("a", "b")
    )
    joined_df = salted_left_join(left_df, right_df, ["key"], ["a"], ["b"])
    checksum_exprs = [F.count("*"), F.bit_xor(F.xxhash64("a", "b"))]
    assert (
        joined_df.agg(*checksum_exprs).first()
        == left_df.join(right_df, "key", "left").agg(*checksum_exprs).first()
    )


@pytest.mark.parametrize("wanted", ["true", "false"])
def test_prefilter_separates_most_unmatched_rows_without_false_negatives(
    rows, table, wanted
):
    table = table.filter(wanted)
    candidate_df, unmatched_df = split_by_possible_match(rows, table, "key")
    assert_same_rows(candidate_df.union(unmatched_df).toArrow(), rows.toArrow())
    assert unmatched_df.join(table, "key", "semi").isEmpty()
    assert (
        unmatched_df.dropna().count()
        > 0.9 * rows.dropna().join(table, "key", "anti").count()
    )
