"""Jobs that score transfers and prepare flagged cases for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.columns import ROW_KEY
from fraudsieve.models.trees import TREE_MODELS, SavedEnsemble
from fraudsieve.operators import cases
from fraudsieve.operators.score_log import deduplicate_scores
from fraudsieve.plans.inputs import feature_rows, read_score_log
from fraudsieve.sources.tables import read_table
from fraudsieve.storage.scratch import output_folder


def score_with_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every row with the saved main model and tree blend, without a neural network.

    Features are fitted on the tables being scored. Use ``score_transfers`` for unseen data.
    """
    ensemble = SavedEnsemble.load(read_table(spark, data_dir, "saved_trees"))
    scores = ensemble.score(feature_rows(spark, data_dir, output)).select(
        *ROW_KEY,
        *(f"p_{model}" for model in TREE_MODELS),
        "p_blend",
        "fraud_probability",
        "prediction",
    )
    with output_folder(spark, output).publish("scores") as folder:
        folder.report("members", {"net_present": False} | ensemble.weights.as_config())
        return folder.write_table("table", scores)


def export_flagged_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the flagged test transfers with all their features to CSV and JSON."""
    flagged_scores = cases.get_flagged_scores(read_score_log(spark, data_dir))
    features_df = feature_rows(
        spark,
        data_dir,
        output,
        only=lambda merged_df: merged_df.join(flagged_scores, "txn_id", "semi"),
    )
    export_df = features_df.join(flagged_scores, "txn_id").withColumn(
        "prediction", F.lit(1)
    )
    with output_folder(spark, output).publish("flagged_export") as folder:
        return cases.export_cases(export_df, folder)


def flagged_review_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 flagged transfers with their risk band, formatted for display."""
    return cases.format_review_page(_flagged_cases(spark, data_dir))


def lookup_flagged_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match analyst search queries to flagged cases, marking each as found, not found, invalid or empty."""
    return cases.search_cases(
        read_table(spark, data_dir, "case_lookups"), _flagged_cases(spark, data_dir)
    )


def flagged_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the logged test run by risk band, counting flagged rows and true positives separately."""
    test_scores = deduplicate_scores(
        read_score_log(spark, data_dir).filter("holdout = 'test'"), ["main"]
    )
    return cases.summarise_run(test_scores.withColumnRenamed("p_main", "score"))


def _flagged_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged_scores = cases.get_flagged_scores(read_score_log(spark, data_dir))
    return cases.build_flagged_cases(
        read_table(spark, data_dir, "transfers"), flagged_scores
    )
