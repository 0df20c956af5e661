"""Metrics over the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``. Fraud is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# Numerator and denominator of each metric.
RATIO_METRICS = {
    "f1": ("2 * tp", "2 * tp + fn + fp"),
    "f2": ("5 * tp", "5 * tp + 4 * fn + fp"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "fraud_catch_rate": ("tp", "tp + fn"),
    "false_positive_rate": ("fp", "fp + tn"),
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
}

# Metrics that every evaluation reports in addition to ROC AUC.
REPORTED_METRICS = (
    "f1",
    "f2",
    "precision",
    "recall",
    "fraud_catch_rate",
    "false_positive_rate",
)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 if the denominator is zero."""
    return F.expr(f"coalesce(try_divide(double({numerator}), {denominator}), 0D)")


def metric(name: str) -> Column:
    """Return the expression for a metric in ``RATIO_METRICS``, aliased to its name."""
    return safe_divide(*RATIO_METRICS[name]).alias(name)


def metrics(*names: str) -> list[Column]:
    """Return the expressions for the given metrics in ``RATIO_METRICS``."""
    return [metric(name) for name in names]


def f_score(beta: float = 2.0) -> Column:
    """Return the F-beta score, which weights recall ``beta`` times as much as precision."""
    beta_sq = float(beta) ** 2
    return safe_divide(
        f"{1 + beta_sq!r}D * tp", f"{1 + beta_sq!r}D * tp + {beta_sq!r}D * fn + fp"
    )


def recall_first(beta: float = 2.0) -> Column:
    """Return a recall-weighted objective, for use when false negatives cost more than false positives."""
    return 0.7 * metric("recall") + 0.3 * f_score(beta)


def confusion_counts() -> list[Column]:
    """Return aggregates that compute the confusion matrix from ``label`` and ``prediction``."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in outcomes.items()
    ]


def sum_counts(*columns: str) -> list[Column]:
    """Return aggregates that sum each count column and keep its name. Empty input sums to 0."""
    return [F.expr(f"coalesce(sum(`{column}`), 0) AS `{column}`") for column in columns]
