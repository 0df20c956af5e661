"""Incremental updates to the login patterns table and the merged table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.columns import MEASURE_COLUMNS, PATTERN_VALUE_COLUMNS, ROW_KEY
from fraudsieve.functions.parsing import read_date, cast_numeric_columns
from fraudsieve.operators.joins import (
    has_high_cardinality,
    is_small,
    estimate_row_bytes,
)
from fraudsieve.operators.merge import (
    DAY_KEY,
    join_patterns,
    cast_merged_columns,
    add_day_key,
)
from fraudsieve.session import run_concurrently
from fraudsieve.sources.tables import stream_table
from fraudsieve.storage.changelog import ChangeLog, latest_by
from fraudsieve.storage.scratch import checkpointed, output_folder
from fraudsieve.streaming.batches import process_available

BY_DAY = ("day_no", "cst_dim_id")


def with_day_number(rows: DataFrame) -> DataFrame:
    """Add the join key and the clustering column ``day_no``, which is -1 for unparseable dates."""
    keyed_df = add_day_key(rows)
    return keyed_df.withColumn(
        "day_no", F.coalesce(F.unix_date(read_date("day_text")), F.lit(-1))
    )


def prune_to_batch(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Prune a stored table to the rows that can match a batch, before the join shuffles them.

    Only the batch's days are read; the number of distinct dates is bounded, so they are safe to collect.
    If the batch's join keys are small enough, a broadcast semi join filters the rows further.
    """
    keys_df = batch_df.select("day_no", *DAY_KEY).dropna()
    is_high_cardinality = has_high_cardinality(keys_df, keys_df.columns)
    keys_df = keys_df if is_high_cardinality else checkpointed(keys_df.distinct())
    bytes_by_day = dict(
        keys_df.groupBy("day_no").agg(F.sum(estimate_row_bytes(keys_df))).collect()
    )
    pruned_df = stored_df.filter(
        f"day_no IN ({', '.join(map(str, bytes_by_day)) or 'NULL'})"
    ).drop("day_no")
    if not is_high_cardinality and is_small(
        stored_df.sparkSession, sum(bytes_by_day.values())
    ):
        return pruned_df.join(
            F.broadcast(keys_df.drop("day_no")), list(DAY_KEY), "semi"
        )
    return pruned_df


def stream_merge_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally join transfers to login patterns, matching the batch merge however late either arrives.

    A stream-stream join would need a watermark to emit unmatched transfers. Instead, both sides
    are persisted and each batch is joined with the stored rows that share its join keys.
    """
    folder = output_folder(spark, output) / "streamed_merge"
    transfers_df, patterns_df = (
        with_day_number(stream_table(spark, data_dir, name))
        for name in ("transfers", "login_patterns")
    )
    union_df = transfers_df.unionByName(patterns_df, allowMissingColumns=True)
    arrivals_df = union_df.selectExpr("*", "0L AS batch_no")
    arrivals = ChangeLog(
        folder / "arrivals", arrivals_df.schema, cluster_by=[*BY_DAY, *ROW_KEY]
    )
    schema = _merged_rows(
        transfers_df.join(patterns_df, list(DAY_KEY)), is_late=False
    ).schema
    merged_table = ChangeLog(folder / "table", schema, _drop_superseded_rows)

    def split_sources(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            rows.filter("txn_id IS NOT NULL").selectExpr(*transfers_df.columns),
            rows.filter("profile_id IS NOT NULL").selectExpr(*patterns_df.columns),
        )

    def process_batch(df: DataFrame, batch_no: int) -> None:
        new_transfers, new_patterns = split_sources(
            arrivals.apply(batch_no, df.withColumn("batch_no", F.lit(batch_no)))
        )
        _, all_patterns = split_sources(arrivals.read())
        change = _merged_rows(
            join_patterns(new_transfers, prune_to_batch(all_patterns, new_transfers)),
            is_late=False,
        )
        if batch_no:
            earlier_transfers, _ = split_sources(
                arrivals.read().filter(f"batch_no < {batch_no}")
            )
            late_matches = join_patterns(
                prune_to_batch(earlier_transfers, new_patterns), new_patterns
            )
            change = change.union(
                _merged_rows(
                    late_matches.filter("profile_id IS NOT NULL"), is_late=True
                )
            )
        merged_table.apply(batch_no, change)

    process_available(union_df, folder, process_batch)
    return merged_table.read().drop("is_late")


def _merged_rows(joined_df: DataFrame, is_late: bool) -> DataFrame:
    return cast_merged_columns(joined_df).withColumn("is_late", F.lit(is_late))


def _drop_superseded_rows(rows: DataFrame) -> DataFrame:
    """Drop the unmatched row of each transfer that has since matched a late-arriving pattern."""
    unmatched_df = rows.filter("profile_id IS NULL").join(
        rows.filter("is_late").select("txn_id"), "txn_id", "anti"
    )
    return rows.filter("profile_id IS NOT NULL").unionByName(unmatched_df)


def stream_upsert_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert login patterns, keeping the highest ``profile_id`` per client and day regardless of arrival order.

    Rows without a client ID or a parseable date are quarantined.
    """
    folder = output_folder(spark, output) / "current_patterns"
    keys = ["cst_dim_id", "pattern_date"]
    has_key = F.expr("cst_dim_id IS NOT NULL AND pattern_date IS NOT NULL")
    combine = latest_by("profile_id", keys, totals=["deliveries"])

    def get_latest_patterns(rows: DataFrame) -> DataFrame:
        typed_df = cast_numeric_columns(rows.filter(has_key), MEASURE_COLUMNS)
        return combine(
            typed_df.selectExpr(
                *keys, "profile_id", "1L AS deliveries", *PATTERN_VALUE_COLUMNS
            )
        )

    stream_df = stream_table(spark, data_dir, "login_patterns").withColumn(
        "pattern_date", read_date("transdate")
    )
    table = ChangeLog(folder / "table", get_latest_patterns(stream_df).schema, combine)
    quarantine = ChangeLog(folder / "quarantine", stream_df.schema)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        run_concurrently(
            spark,
            lambda: table.apply(batch_no, get_latest_patterns(batch_df)),
            lambda: quarantine.apply(batch_no, batch_df.filter(~has_key)),
        )

    process_available(stream_df, folder, process_batch)
    return table.read()
