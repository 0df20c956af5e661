"""Distributed ranks and running sums for data too large to sort in one task.

A window over a whole table, or over a few large groups, runs in only a few tasks. These operators
range-partition the rows, compute within each partition, and offset the result by the totals of the
preceding partitions. Only those totals, one row per partition and group, are collected or broadcast.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.session import create_small_dataframe
from fraudsieve.storage.scratch import checkpointed

RANGE_ID_COLUMN = "_range"


def in_ranges(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the partition id as ``RANGE_ID_COLUMN``.

    Each query resamples the range boundaries, so checkpoint the result before reusing it.
    """
    return rows.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COLUMN, F.spark_partition_id()
    )


def add_running_sums(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add the running sum ``name`` and the group total ``name_total`` for each name in ``sum_exprs``.

    ``sum_exprs`` maps names to integer SQL expressions. ``order_by`` must be unique within each ``by`` group.
    Groups may be any size, but there must be a small, fixed number of them, such as one per model.
    """
    partitioned = checkpointed(in_ranges(rows, *by, *order_by))
    totals = partitioned.groupBy(*by, RANGE_ID_COLUMN).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *by,
        RANGE_ID_COLUMN,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in sum_exprs
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_exprs),
    )
    running_window = (
        Window.partitionBy(*by, RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(name) + F.sum(F.expr(expr)).over(running_window)
        for name, expr in sum_exprs.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), [*by, RANGE_ID_COLUMN])
        .withColumns(running_sums)
        .drop(RANGE_ID_COLUMN)
    )


def add_row_numbers(
    rows: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers, sorted by ``order_by``, within each of a small number of ``by`` groups."""
    # Ids are consecutive within each sorted partition, so a per-partition offset avoids a second shuffle.
    ordered = in_ranges(rows, *by, *order_by).sortWithinPartitions(*by, *order_by)
    with_ids = checkpointed(
        ordered.withColumn(output_column, F.monotonically_increasing_id())
    )
    range_stats = (
        with_ids.groupBy(*by, RANGE_ID_COLUMN)
        .agg(F.count("*"), F.max(output_column))
        .collect()
    )
    running_counts, offsets = Counter(), []
    for *group_key, range_id, row_count, last_id in sorted(
        range_stats, key=lambda row: row[RANGE_ID_COLUMN]
    ):
        running_counts[tuple(group_key)] += row_count
        offsets.append(
            (*group_key, range_id, running_counts[tuple(group_key)] - last_id)
        )
    offsets_df = create_small_dataframe(
        rows.sparkSession,
        offsets,
        with_ids.selectExpr(*by, RANGE_ID_COLUMN, "0L AS _shift").schema,
    )
    numbered = with_ids.join(
        F.broadcast(offsets_df), [*by, RANGE_ID_COLUMN]
    ).withColumn(output_column, F.col(output_column) + F.col("_shift"))
    return numbered.drop(RANGE_ID_COLUMN, "_shift")


def top_n(
    rows: DataFrame, n: int, rank_column: str, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with their 1-based rank in ``rank_column``.

    Each task emits only its local top ``n`` rows.
    """
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order_by))
    )
