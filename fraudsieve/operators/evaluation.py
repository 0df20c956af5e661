"""Evaluate model scores against labels.

The operators take scored rows in long format: grouping ``keys`` such as the model, a ``label``
of 0 or 1, a non-null ``score`` and, for confusion counts, a ``prediction``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.functions.metrics import (
    CONFUSION_COLUMNS,
    RATIO_METRICS,
    REPORTED_METRICS,
    confusion_counts,
    metrics,
    safe_divide,
    sum_counts,
)
from fraudsieve.operators.ordering import RANGE_ID_COLUMN, in_ranges, add_running_sums
from fraudsieve.session import create_small_dataframe

EVALUATION_COLUMNS = (*CONFUSION_COLUMNS, "roc_auc", *REPORTED_METRICS)

# Each class's scores are approximated by this many quantiles. The ROC AUC error per class is at most
# half a quantile step plus the sketch's rank error: 2 * (1/2000 + 1/5000) = 0.0014 in total.
SKETCH_POINTS = 1000
SKETCH_ACCURACY = 5000


def add_model_placeholders(rows: DataFrame, models: Sequence[str]) -> DataFrame:
    """Add an otherwise null row per model, so that models without scores still appear in aggregations."""
    placeholders = create_small_dataframe(
        rows.sparkSession, [(model,) for model in models], "model string"
    )
    return rows.unionByName(placeholders, allowMissingColumns=True)


def count_labels_by_score(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Count ``frauds`` and ``cleans`` per distinct score. Tied scores are pre-aggregated before the shuffle."""
    return scored_df.groupBy(*keys, "score").agg(
        F.expr("count_if(label = 1) AS frauds"),
        F.expr("count_if(label = 0) AS cleans"),
        *extra_aggregates,
    )


def roc_auc(
    counts: DataFrame, keys: Sequence[str], *sum_columns: str, bounded: bool = False
) -> DataFrame:
    """Compute exact ROC AUC and the totals of ``sum_columns`` per group from ``count_labels_by_score`` output.

    AUC is the fraction of (fraud, clean) pairs where the fraud scores higher, with ties counting half. It is
    null if either class is missing. Pairs are counted within score ranges first and then across ranges, unless
    the number of scores per group is ``bounded``.
    """

    def aggregate_pair_counts(
        pair_counts: DataFrame, group_keys: Sequence[str], order_column: str
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*group_keys)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            pair_counts.withColumn("beaten", F.sum("cleans").over(preceding_window))
            .groupBy(*group_keys)
            .agg(
                F.expr("sum(won + double(frauds) * nvl(beaten, 0)) AS won"),
                *sum_counts("frauds", "cleans", *sum_columns),
            )
        )

    pair_counts, order_column = (
        counts.withColumn("won", F.expr("double(frauds) * cleans / 2")),
        "score",
    )
    if not bounded:
        pair_counts, order_column = (
            aggregate_pair_counts(
                in_ranges(pair_counts, *keys, "score"),
                [*keys, RANGE_ID_COLUMN],
                "score",
            ),
            RANGE_ID_COLUMN,
        )
    auc = F.expr("try_divide(won, double(frauds) * cleans)")
    return (
        aggregate_pair_counts(pair_counts, keys, order_column)
        .withColumn("roc_auc", auc)
        .drop("won")
    )


def evaluate(scored_df: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Compute confusion counts, exact ROC AUC and the reported metrics per group in a single pass."""
    counts = scored_df.groupBy(*keys, "score").agg(*confusion_counts())
    counts = counts.selectExpr("*", "tp + fn AS frauds", "fp + tn AS cleans")
    return roc_auc(counts, keys, *CONFUSION_COLUMNS).select(
        *keys, *CONFUSION_COLUMNS, "roc_auc", *metrics(*REPORTED_METRICS)
    )


def sketch_roc_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC from one quantile sketch per class, to within 0.002 for any score distribution."""
    probabilities = ", ".join(
        f"{(step + 0.5) / SKETCH_POINTS!r}D" for step in range(SKETCH_POINTS)
    )
    sketches = scored_df.groupBy(*keys, "label").agg(
        F.count("*").alias("n"),
        F.expr(
            f"approx_percentile(score, array({probabilities}), {SKETCH_ACCURACY}) AS points"
        ),
    )
    quantiles = sketches.selectExpr(
        *keys, "label", "n", "posexplode(points) AS (step, score)"
    )
    counts = quantiles.groupBy(*keys, "score").agg(
        F.expr("sum(label) AS frauds"),
        F.expr("sum(1 - label) AS cleans"),
        F.expr("sum(if(step = 0, label * n, 0)) AS fraud_rows"),
        F.expr("sum(if(step = 0, (1 - label) * n, 0)) AS clean_rows"),
    )
    auc_df = roc_auc(counts, keys, "fraud_rows", "clean_rows", bounded=True)
    return auc_df.select(*keys, "fraud_rows", "clean_rows", "roc_auc")


def compute_curve_points(
    scored_df: DataFrame, keys: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct score as a threshold."""
    running_sum_columns = {"tp": "frauds", "fp": "cleans"}
    return add_running_sums(
        count_labels_by_score(scored_df, keys),
        keys,
        [F.desc("score")],
        running_sum_columns,
    ).select(
        *keys,
        "score",
        "tp",
        "fp",
        safe_divide("tp", "tp_total").alias("true_positive_rate"),
        safe_divide("fp", "fp_total").alias("false_positive_rate"),
        *metrics("precision"),
    )


def class_report(counts: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Build a classification report per row of confusion counts: both classes, accuracy, macro and weighted averages."""
    metric_names = ("precision", "recall", "f1")
    clean_ratios = {"precision": ("tn", "tn + fn"), "recall": ("tn", "tn + fp")}
    clean_ratios["f1"] = ("2 * tn", "2 * tn + fn + fp")
    metrics_df = counts.select(
        *keys,
        F.expr("tp + fn AS frauds"),
        F.expr("fp + tn AS cleans"),
        *metrics("accuracy"),
        *(
            safe_divide(*RATIO_METRICS[name]).alias(f"fraud_{name}")
            for name in metric_names
        ),
        *(
            safe_divide(*clean_ratios[name]).alias(f"clean_{name}")
            for name in metric_names
        ),
    )
    weighted_avg_template = (
        "nvl(try_divide(cleans * clean_{0} + frauds * fraud_{0}, cleans + frauds), 0D)"
    )
    report_lines = {
        "clean": ("clean_{0}", "cleans"),
        "fraud": ("fraud_{0}", "frauds"),
        "accuracy": ("accuracy", "cleans + frauds"),
        "macro_avg": ("(clean_{0} + fraud_{0}) / 2", "cleans + frauds"),
        "weighted_avg": (weighted_avg_template, "cleans + frauds"),
    }
    stack_args = [
        ", ".join(
            [f"'{line}'", *(template.format(name) for name in metric_names), support]
        )
        for line, (template, support) in report_lines.items()
    ]
    output_columns = f"report_line, {', '.join(metric_names)}, support"
    return metrics_df.selectExpr(
        *keys,
        f"stack({len(report_lines)}, {', '.join(stack_args)}) AS ({output_columns})",
    )


def winners(comparison_df: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Count and list the metrics on which each model is best or tied for best. Intended for a few models."""
    metrics_df = comparison_df.unpivot("model", list(metric_names), "metric", "value")
    rounded_value = F.round("value", 9)
    won_metric = F.when(
        rounded_value == F.max(rounded_value).over(Window.partitionBy("metric")),
        F.col("metric"),
    )
    ordered_wins = F.array_intersect(F.lit(list(metric_names)), F.collect_list("won"))
    return (
        metrics_df.withColumn("won", won_metric)
        .groupBy("model")
        .agg(
            F.size(ordered_wins).alias("wins"),
            F.array_join(ordered_wins, ",").alias("won_metrics"),
        )
    )
