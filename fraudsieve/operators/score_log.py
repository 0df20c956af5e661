"""Readers for the scoring log, which may contain duplicate rows and missing scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.columns import BLEND_MEMBERS, MODELS
from fraudsieve.functions.scores import is_labelled, mean_member_score, valid_score


def deduplicate_scores(
    score_log: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate transfers with valid scores from all ``required`` models; missing ``optional`` scores are null."""
    score_columns = [
        valid_score(f"p_{model}").alias(f"p_{model}")
        for model in (*required, *optional)
    ]
    for model in required:
        score_log = score_log.filter(f"p_{model} BETWEEN 0 AND 1")
    return score_log.select("txn_id", "holdout", "label", *score_columns).distinct()


def filter_labelled_scores(
    score_log: DataFrame, holdout: str | None = None
) -> DataFrame:
    """Return the labelled rows, optionally restricted to one holdout set."""
    labelled_df = score_log.filter(is_labelled("label"))
    return (
        labelled_df
        if holdout is None
        else labelled_df.filter(F.col("holdout") == holdout)
    )


def ensemble_member_scores(score_log: DataFrame) -> DataFrame:
    """Return ``p_main``, ``p_net`` and ``p_blend`` for transfers scored by the main model and all blend members.

    A missing ``p_net`` falls back to ``p_main``.
    """
    scores_df = deduplicate_scores(
        score_log, ["main", *BLEND_MEMBERS], optional=["net"]
    )
    return scores_df.withColumns(
        {"p_net": F.coalesce("p_net", "p_main"), "p_blend": mean_member_score()}
    )


def unpivot_scores(scores_df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per valid model score, with ``model``, ``score``, ``label`` and ``id_columns``."""
    score_columns = [F.col(f"p_{model}").alias(model) for model in MODELS]
    return scores_df.unpivot(
        ["label", *id_columns], score_columns, "model", "score"
    ).filter("score BETWEEN 0 AND 1")


def model_scores(score_log: DataFrame, holdout: str | None = None) -> DataFrame:
    """Return the labelled scores of all models in long format, with one row per transfer and model."""
    return unpivot_scores(
        deduplicate_scores(filter_labelled_scores(score_log, holdout), [], MODELS),
        "holdout",
    )


def stored_recall(metrics_df: DataFrame, model: str) -> float | None:
    """Return the recall of the latest successful run of ``model``, or None if there is no such run."""
    runs_df = metrics_df.filter(
        (F.col("model") == model) & F.col("recall").between(0, 1)
    )
    latest_run = (
        runs_df.orderBy(F.desc("saved_at"), F.desc("metric_id"))
        .select("recall")
        .first()
    )
    return latest_run.recall if latest_run else None
