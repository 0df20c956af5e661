"""Evaluation jobs for logged scores and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.columns import MODELS
from fraudsieve.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    metric,
    metrics,
    safe_divide,
)
from fraudsieve.functions.scores import (
    BLEND_TOLERANCE,
    DEFAULT_WEIGHTS,
    apply_threshold,
    ensemble_probability,
    is_labelled,
)
from fraudsieve.models.replay import compute_boosting_history
from fraudsieve.models.trees import load_trees
from fraudsieve.operators import evaluation
from fraudsieve.operators.score_log import (
    ensemble_member_scores,
    filter_labelled_scores,
    model_scores,
    stored_recall,
)
from fraudsieve.plans.ensembling import compare, pair_scores
from fraudsieve.plans.inputs import (
    logged_feature_rows,
    read_paired_scores,
    read_score_log,
    read_transfers,
)
from fraudsieve.session import run_concurrently
from fraudsieve.sources.tables import read_table
from fraudsieve.storage.scratch import output_folder

COMPARED_METRICS = ("f1", "f2", "precision", "recall", "roc_auc")


def evaluate_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the exact ROC AUC, confusion counts and metrics for each model and holdout set."""
    predictions = model_scores(read_score_log(spark, data_dir)).withColumn(
        "prediction", apply_threshold("score")
    )
    metrics_df = evaluation.evaluate(predictions, ["model", "holdout"]).select(
        "*", metric("accuracy")
    )
    with output_folder(spark, output).publish("model_metrics") as folder:
        return folder.write_table("table", metrics_df)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged precision, recall and F1 for each model on the test set."""
    predictions = model_scores(read_score_log(spark, data_dir), "test").withColumn(
        "prediction", apply_threshold("score")
    )
    counts = (
        evaluation.add_model_placeholders(predictions, MODELS)
        .groupBy("model")
        .agg(*confusion_counts())
    )
    return evaluation.class_report(counts)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC and precision-recall curves for each model on the test set."""
    return evaluation.compute_curve_points(
        model_scores(read_score_log(spark, data_dir), "test")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002 without sorting the scores."""
    return evaluation.sketch_roc_auc(
        model_scores(read_score_log(spark, data_dir)), ["model", "holdout"]
    )


def metric_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test metrics on which the main model, the neural network and their tuned ensemble each rank first."""
    _, scores = pair_scores(read_paired_scores(spark, data_dir))
    return evaluation.winners(compare(scores), COMPARED_METRICS)


def estimate_fraud_catch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate the fraud detected by the default ensemble on the test set to all transfers.

    Also report the same estimate based on the final ensemble's latest stored recall.
    """
    total_fraud, recall = run_concurrently(
        spark,
        read_transfers(spark, data_dir).filter("target = 1").count,
        lambda: stored_recall(read_table(spark, data_dir, "stored_metrics"), "final"),
    )
    test_scores = ensemble_member_scores(
        filter_labelled_scores(read_score_log(spark, data_dir), "test")
    )
    prediction = apply_threshold(
        ensemble_probability(DEFAULT_WEIGHTS), slack=BLEND_TOLERANCE
    )
    # Cast to decimal because the product of two counts can overflow a 64-bit integer.
    extrapolate_sql = (
        "nvl(CAST({} AS decimal(19)) * total_fraud DIV nullif(test_fraud, 0), 0)".format
    )
    return (
        test_scores.withColumn("prediction", prediction)
        .agg(*confusion_counts())
        .select(
            *CONFUSION_COLUMNS,
            *metrics("fraud_catch_rate", "false_positive_rate"),
            F.expr("tp + fn AS test_fraud"),
            F.lit(total_fraud).cast("bigint").alias("total_fraud"),
        )
        .withColumn("estimated_caught", F.expr(extrapolate_sql("tp")))
        .withColumn("estimated_share", safe_divide("estimated_caught", "total_fraud"))
        .withColumn("stored_recall", F.lit(recall).cast("double"))
        .withColumn(
            "stored_estimate",
            F.expr(
                f"nvl2(stored_recall, {extrapolate_sql('floor(stored_recall * test_fraud)')}, NULL)"
            ),
        )
    )


def replay_boosting_rounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the saved main model's per-round loss and validation ROC AUC; save it truncated at the best round."""
    saved_trees = read_table(spark, data_dir, "saved_trees").filter("model = 'main'")
    features_df = logged_feature_rows(
        spark, data_dir, output, is_labelled() & F.expr("is_train OR holdout = 'val'")
    )
    features_df = features_df.withColumn(
        "split", F.expr("if(is_train, 'train', 'val')")
    )
    history = compute_boosting_history(
        features_df, load_trees(saved_trees, ["main"])["main"]
    )
    with output_folder(spark, output).publish("replay") as folder:
        retained_rounds = history.filter("kept").select("round_no")
        folder.write_table(
            "saved_trees",
            saved_trees.join(retained_rounds, "round_no", "semi").select(
                *saved_trees.columns
            ),
        )
        return folder.write_summary("history", history)
