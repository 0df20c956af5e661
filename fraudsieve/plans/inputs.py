"""Derived input tables shared across jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from fraudsieve.functions.parsing import finite_or_null
from fraudsieve.operators.feature_table import FeatureBuilder
from fraudsieve.operators.joins import get_salt_column_name
from fraudsieve.operators.merge import merge, merge_and_store
from fraudsieve.operators.parties import CLIENT_KEY
from fraudsieve.operators.score_log import deduplicate_scores, filter_labelled_scores
from fraudsieve.operators.splitting import logged_training_rows, with_logged_holdout
from fraudsieve.plans.stages import Stages
from fraudsieve.sources.tables import read_table
from fraudsieve.storage.scratch import checkpointed, scratch_folder


def read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transfers, replacing non-finite amounts with null."""
    return read_table(spark, data_dir, "transfers").withColumn(
        "amount", finite_or_null("amount")
    )


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout scores logged by earlier models."""
    return read_table(spark, data_dir, "holdout_scores")


def read_paired_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated scores for labelled transfers scored by both the ``main`` and ``net`` models."""
    return deduplicate_scores(
        filter_labelled_scores(read_score_log(spark, data_dir)), ["main", "net"]
    )


def merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table as a lazy plan, so column pruning limits what each job reads and shuffles."""
    return merge(
        read_table(spark, data_dir, "transfers"),
        read_table(spark, data_dir, "login_patterns"),
    )


def feature_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the feature table, optionally filtered by ``only``. Statistics are computed over all rows.

    Jobs with the same ``output`` share the table as a stage. Without ``output``, the result is a lazy plan over
    the stored merged table, which avoids writing the wide table; materialize it before reading it repeatedly.
    """
    if output is not None:
        features_df = Stages.over(spark, data_dir, output).features.read_table("table")
        return only(features_df) if only else features_df
    merged_df = merge_and_store(
        read_table(spark, data_dir, "transfers"),
        read_table(spark, data_dir, "login_patterns"),
    )
    builder = FeatureBuilder.fit(merged_df, scratch_folder(spark))
    if only is None:
        return builder.transform(merged_df)
    filtered_df = checkpointed(only(merged_df.drop(get_salt_column_name([CLIENT_KEY]))))
    return builder.narrowed_to(filtered_df).transform(filtered_df)


def logged_feature_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    wanted: Column | str = "true",
) -> DataFrame:
    """Return ``feature_rows`` with the ``holdout`` and ``is_train`` columns derived from the score log.

    ``wanted`` is a filter predicate on those columns and ``target``. Without a shared feature table, the log is
    joined to the raw transfers, which are much narrower than feature rows, and features are built only for
    matching rows. Statistics are always computed over all rows.
    """
    score_log_df = read_score_log(spark, data_dir)
    if output is not None:
        return with_logged_holdout(
            feature_rows(spark, data_dir, output), score_log_df
        ).filter(wanted)
    raw_df = read_table(spark, data_dir, "transfers")
    patterns_df = read_table(spark, data_dir, "login_patterns")
    transfers_df = with_logged_holdout(raw_df, score_log_df, "holdout_no")
    merged_df = merge_and_store(
        transfers_df, patterns_df, "holdout", "holdout_no", "is_train", raw=raw_df
    )
    builder = FeatureBuilder.fit(
        merged_df.filter("nvl(holdout_no, 1) = 1"), scratch_folder(spark)
    )
    return builder.transform(merged_df.filter(wanted), "holdout", "is_train")


def training_feature_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return ``feature_rows`` for the labelled transfers that are not in the score log."""
    if output is not None:
        return logged_training_rows(
            feature_rows(spark, data_dir, output), read_score_log(spark, data_dir)
        )
    return logged_feature_rows(
        spark, data_dir, wanted="is_train AND holdout_no IS NULL"
    ).drop("holdout", "is_train")
