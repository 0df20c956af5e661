"""Per-group prefix sums that scale to high-cardinality keys and to groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_prefix_sums(
    df: DataFrame,
    group_col: str,
    bucket: Column,
    order_by: Sequence[Column | str],
    value: Column | str,
    group_attrs: DataFrame | None = None,
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``value`` within each group, and the group's ``total``.

    ``bucket`` splits a group into ranges summed in separate tasks; it must be non-decreasing in ``order_by`` order.
    ``group_attrs`` has at most one row per group. It is joined to the per-bucket sums, so the input rows are
    never joined on the group key alone. ``group_col`` must not contain nulls, and ``df`` is read twice.
    """
    df = df.withColumn("_part", F.struct(group_col, bucket.alias("stretch")))
    bucket_sums = (
        df.groupBy("_part")
        .agg(F.sum(value).alias("_sum"))
        .withColumn(group_col, F.col("_part")[group_col])
    )
    group_window = Window.partitionBy(group_col)
    bucket_offset = F.sum("_sum").over(group_window.orderBy("_part.stretch")) - F.col(
        "_sum"
    )
    bucket_sums = bucket_sums.select(
        "_part",
        group_col,
        bucket_offset.alias("_before"),
        F.sum("_sum").over(group_window).alias("total"),
    )
    if group_attrs is not None:
        bucket_sums = bucket_sums.join(group_attrs, group_col, "left")
    preceding_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.col("_before") + F.coalesce(
        F.sum(value).over(preceding_window), F.lit(0)
    )
    return (
        df.join(bucket_sums.drop(group_col).hint("merge"), "_part")
        .withColumn("start", prefix_sum)
        .drop("_part", "_before")
    )
