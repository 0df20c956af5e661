"""Streaming aggregations by client, day and model.

No watermark is set: late data is always counted, so the state store retains one entry per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.columns import MODELS
from fraudsieve.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    metrics,
    sum_counts,
)
from fraudsieve.functions.parsing import finite_or_null, read_date
from fraudsieve.functions.scores import apply_threshold, valid_score
from fraudsieve.operators.parties import (
    CLIENT_KEY,
    CLIENT_STATISTICS,
    RECIPIENT_KEY,
    client_aggregates,
)
from fraudsieve.operators.score_log import filter_labelled_scores
from fraudsieve.session import run_concurrently
from fraudsieve.sources.tables import stream_table
from fraudsieve.storage.changelog import ChangeLog, latest_by
from fraudsieve.storage.scratch import output_folder
from fraudsieve.streaming.batches import (
    process_available,
    upsert_aggregates,
    aggregate_with_new_flag,
)

# Base-3 sentinel digit for a missing model score; predictions are 0 or 1.
NO_SCORE = 2


def stream_client_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each client's amount statistics, activity and exact distinct recipient count.

    One query aggregates per-client statistics. A second deduplicates (client, recipient) pairs and adds
    each batch's new pairs to the count, so no state entry holds a client's full recipient set.
    """
    folder = output_folder(spark, output) / "client_statistics"
    df = stream_table(spark, data_dir, "transfers").filter(F.isnotnull(CLIENT_KEY))
    clients_df = (
        df.withColumn("amount", finite_or_null("amount"))
        .groupBy(CLIENT_KEY)
        .agg(*client_aggregates())
    )
    pairs_df = aggregate_with_new_flag(
        df.filter(F.isnotnull(RECIPIENT_KEY)), [CLIENT_KEY, RECIPIENT_KEY]
    )
    recipient_count_col = CLIENT_STATISTICS[-1]

    def sum_recipient_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(CLIENT_KEY).agg(*sum_counts(recipient_count_col))

    def count_new_recipients(updates: DataFrame, batch_no: int) -> DataFrame:
        return sum_recipient_counts(
            updates.filter("is_new").withColumn(recipient_count_col, F.lit(1))
        )

    statistics_df, recipient_counts_df = run_concurrently(
        spark,
        lambda: upsert_aggregates(
            clients_df, folder, _with_batch_no, latest_by("batch_no", [CLIENT_KEY])
        ),
        lambda: upsert_aggregates(
            pairs_df, folder / "recipients", count_new_recipients, sum_recipient_counts
        ),
    )
    return (
        statistics_df.drop("batch_no")
        .join(recipient_counts_df, CLIENT_KEY, "left")
        .fillna({recipient_count_col: 0})
    )


def stream_daily_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track daily volume, fraud rate and amounts; late-arriving rows update their event date.

    Rows with an unparseable timestamp are quarantined.
    """
    folder = output_folder(spark, output) / "daily_profile"
    transfers_df = stream_table(spark, data_dir, "transfers").withColumn(
        "event_date", read_date("transdatetime")
    )
    daily_df = (
        transfers_df.withColumn("amount", finite_or_null("amount"))
        .groupBy("event_date")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(target = 0) AS clean_rows"),
            F.expr("count_if(target = 1) AS fraud_rows"),
            F.expr("avg(if(target IN (0, 1), target, NULL)) AS fraud_rate"),
            F.expr("avg(if(target = 0, amount, NULL)) AS clean_amount_mean"),
            F.expr("avg(if(target = 1, amount, NULL)) AS fraud_amount_mean"),
            F.expr("max(amount) AS amount_max"),
        )
    )

    def build_change(updates: DataFrame, batch_no: int) -> DataFrame:
        return _with_batch_no(updates.filter("event_date IS NOT NULL"), batch_no)

    quarantine = ChangeLog(folder / "quarantine", transfers_df.schema)
    profile_df, _ = run_concurrently(
        spark,
        lambda: upsert_aggregates(
            daily_df, folder, build_change, latest_by("batch_no", ["event_date"])
        ),
        lambda: process_available(
            transfers_df.filter("event_date IS NULL"),
            quarantine.folder,
            lambda batch_df, batch_no: quarantine.apply(batch_no, batch_df),
        ),
    )
    return profile_df.drop("batch_no")


def stream_model_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each model's daily recall and false positives, deduplicating the score log by ``txn_id``.

    The state for each transfer holds its date, its label and the predictions, encoded as one base-3 digit per model.
    """
    scores_df = filter_labelled_scores(stream_table(spark, data_dir, "holdout_scores"))
    digits = (
        F.coalesce(apply_threshold(valid_score(f"p_{model}")), F.lit(NO_SCORE))
        for model in MODELS
    )
    deduplicated_df = aggregate_with_new_flag(
        scores_df,
        ["txn_id"],
        F.min(F.col("scored_at").cast("date")).alias("score_date"),
        F.min("label").alias("label"),
        F.min(sum(digit * 3**index for index, digit in enumerate(digits))).alias(
            "decisions"
        ),
    )
    keys = ["model", "score_date"]

    def with_metrics(counts_df: DataFrame) -> DataFrame:
        return counts_df.select(
            "*", *metrics("precision", "fraud_catch_rate", "false_positive_rate", "f2")
        )

    def build_change(updates: DataFrame, batch_no: int) -> DataFrame:
        stack_args = ", ".join(
            f"'{model}', decisions div {3**index} % 3"
            for index, model in enumerate(MODELS)
        )
        long_df = updates.filter("is_new").selectExpr(
            "*", f"stack({len(MODELS)}, {stack_args}) AS (model, prediction)"
        )
        return with_metrics(
            long_df.filter(F.col("prediction") != NO_SCORE)
            .groupBy(*keys)
            .agg(*confusion_counts())
        )

    def combine(df: DataFrame) -> DataFrame:
        return with_metrics(df.groupBy(*keys).agg(*sum_counts(*CONFUSION_COLUMNS)))

    return upsert_aggregates(
        deduplicated_df,
        output_folder(spark, output) / "model_quality",
        build_change,
        combine,
    )


def _with_batch_no(updates: DataFrame, batch_no: int) -> DataFrame:
    return updates.selectExpr("*", f"{batch_no}L AS batch_no")
