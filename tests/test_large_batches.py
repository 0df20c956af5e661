"""Tests for batches with too many keys to broadcast."""

from fraudsieve.operators import joins
from fraudsieve.streaming import merging


def test_large_batch_keys_are_not_materialized(spark, configure, monkeypatch):
    configure({joins.SMALL_TABLE_SETTING: "1000"})
    stored_df = spark.range(3000).selectExpr(
        "id AS cst_dim_id", "int(id % 3) AS day_no", "string(id % 3) AS day_text"
    )
    batch_df = stored_df.filter("day_no > 0")
    lookup = joins.Lookup.measure(stored_df, "cst_dim_id")
    for module in (joins, merging):
        monkeypatch.delattr(module, "checkpointed")
    assert lookup.narrowed_to(batch_df) is lookup
    assert sorted(merging.prune_to_batch(stored_df, batch_df).collect()) == sorted(
        batch_df.drop("day_no").collect()
    )
