"""Tests for the stored columns and statistics of attribution reports, using synthetic data."""

from fraudsieve.operators import attribution


def test_summary_stores_only_feature_values_and_attributions(spark):
    attributions = spark.range(5).selectExpr(
        "id AS txn_id", "id / 1 AS a", "id / 2 AS margin", "-id / 2 AS attribution_a"
    )
    stored_df, ranking = attribution.store_and_rank(attributions, ["a"])
    assert stored_df.columns == ["a", "attribution_a"]
    assert attribution.summarise_attributions(stored_df, ranking).first()[:8] == (
        "a",
        1,
        1,
        -2,
        -1.5,
        -1,
        -0.5,
        0,
    )
