"""Streaming fraud scoring and alerts for incoming transfers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudsieve.columns import ROW_KEY
from fraudsieve.functions.scores import BLEND_TOLERANCE, apply_threshold, risk_band
from fraudsieve.models.saved_run import SavedRun
from fraudsieve.models.trees import SavedEnsemble
from fraudsieve.operators.feature_table import FeatureBuilder
from fraudsieve.operators.merge import (
    join_patterns,
    merge_and_store,
    cast_merged_columns,
)
from fraudsieve.session import run_concurrently
from fraudsieve.sources.tables import read_table, stream_table
from fraudsieve.storage.changelog import ChangeLog, clustered
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import output_folder
from fraudsieve.streaming.batches import process_available
from fraudsieve.streaming.merging import BY_DAY, prune_to_batch, with_day_number

ALERT_SCHEMA = """
    txn_id bigint, profile_id bigint, cst_dim_id bigint, direction string,
    fraud_probability double, risk_band string"""


def stream_fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Score incoming transfers with saved models and write one alert per row predicted as fraud.

    ``run`` is the output folder of a saved run, which supplies the statistics, models, weights and
    threshold. If omitted, models are loaded from the ``saved_trees`` table, and the first call fits and
    freezes the statistics on the full tables. Scores are independent of micro-batch boundaries.
    """
    folder = output_folder(spark, output) / "alerts"
    (builder, score), patterns_df = run_concurrently(
        spark,
        lambda: _load_scoring_pipeline(folder, data_dir, run),
        lambda: _update_pattern_table(folder, data_dir),
    )
    alerts = ChangeLog(folder / "table", StructType.fromDDL(ALERT_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        merged_df = cast_merged_columns(
            join_patterns(batch_df, prune_to_batch(patterns_df, batch_df))
        )
        flagged_df = score(builder.narrowed_to(batch_df).transform(merged_df)).filter(
            "prediction = 1"
        )
        band_col = risk_band("fraud_probability").alias("risk_band")
        alerts.apply(
            batch_no,
            flagged_df.select(
                *ROW_KEY, "cst_dim_id", "direction", "fraud_probability", band_col
            ),
        )

    process_available(
        with_day_number(stream_table(spark, data_dir, "transfers")),
        folder,
        process_batch,
    )
    return alerts.read()


def load_or_fit_statistics(folder: Folder, data_dir: str) -> FeatureBuilder:
    """Load the frozen feature statistics, fitting them on ``data_dir`` first if none exist."""
    if not folder.versions("statistics"):
        raw_dfs = (
            read_table(folder.spark, data_dir, name)
            for name in ("transfers", "login_patterns")
        )
        with folder.publish("statistics") as statistics_folder:
            FeatureBuilder.fit(merge_and_store(*raw_dfs), statistics_folder)
    return FeatureBuilder.load(folder.latest("statistics"))


def _load_scoring_pipeline(
    folder: Folder, data_dir: str, run: str | None
) -> tuple[FeatureBuilder, Callable[[DataFrame], DataFrame]]:
    """Return the feature builder and a scoring function that adds ``fraud_probability`` and ``prediction``."""
    if run is None:
        ensemble = SavedEnsemble.load(read_table(folder.spark, data_dir, "saved_trees"))
        return load_or_fit_statistics(folder, data_dir), ensemble.score
    saved_run = SavedRun.latest(folder.spark, run)
    prediction = apply_threshold(
        "fraud_probability", saved_run.threshold, BLEND_TOLERANCE
    )
    return saved_run.builder, lambda df: saved_run.ensemble.score(df).withColumn(
        "prediction", prediction
    )


def _update_pattern_table(folder: Folder, data_dir: str) -> DataFrame:
    """Append new login patterns, clustered by day, and return the full table."""
    stream_df = with_day_number(stream_table(folder.spark, data_dir, "login_patterns"))
    keys = [*BY_DAY, "profile_id"]
    patterns = ChangeLog(folder / "patterns", stream_df.schema, cluster_by=keys)
    process_available(
        stream_df,
        patterns.folder,
        lambda df, batch_no: patterns.apply(batch_no, clustered(df, keys)),
    )
    return patterns.read()
