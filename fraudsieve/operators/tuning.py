"""Grid search for thresholds and blend weights in a single pass over the scores, regardless of grid size.

Each score is bucketed by the number of thresholds it meets. Each task's shuffle output is therefore
bounded by the grid size, and all downstream steps operate on grid-sized tables.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fraudsieve.columns import BLEND_MEMBERS
from fraudsieve.functions.metrics import f_score, metrics, recall_first
from fraudsieve.functions.scores import (
    BLEND_TOLERANCE,
    DEFAULT_THRESHOLD,
    EnsembleWeights,
    round_score,
)
from fraudsieve.operators.ordering import top_n
from fraudsieve.session import create_small_dataframe
from fraudsieve.storage.scratch import checkpointed

# Candidate thresholds for each type of search.
MODEL_THRESHOLDS = tuple(percent / 100 for percent in range(10, 86, 5))
BLEND_THRESHOLDS = tuple(percent / 100 for percent in range(20, 81, 2))
VOLUME_THRESHOLDS = tuple(permille / 1000 for permille in range(1, 50))


def build_weight_grid(num_members: int, step: int) -> list[tuple[int, ...]]:
    """Return all tuples of ``num_members`` weights that are multiples of ``step`` and sum to 100, in ascending order."""
    leading_weights = itertools.product(range(0, 101, step), repeat=num_members - 1)
    return [
        (*weights, 100 - sum(weights))
        for weights in leading_weights
        if sum(weights) <= 100
    ]


def sweep_thresholds(
    scores_df: DataFrame,
    candidates_df: DataFrame,
    thresholds: Sequence[float],
    tolerance: float = 0.0,
) -> DataFrame:
    """Compute confusion counts and objectives for every candidate and threshold, including candidates with no rows.

    ``scores_df`` must have ``label``, ``score`` and the columns of ``candidates_df``; ``thresholds`` must be ascending.
    """
    group_keys = candidates_df.columns
    bucket = F.expr(
        _threshold_bucket_expr([threshold - tolerance for threshold in thresholds])
    )
    counts_df = scores_df.groupBy(*group_keys, "label", bucket.alias("reached")).agg(
        F.count("*").alias("n")
    )
    thresholds_sql = ", ".join(f"{threshold!r}D" for threshold in thresholds)
    return (
        counts_df.unionByName(candidates_df, allowMissingColumns=True)
        .selectExpr("*", f"posexplode(array({thresholds_sql})) AS (level, threshold)")
        .groupBy(*group_keys, "threshold")
        .agg(
            F.expr("sum(if(label = 1 AND reached > level, n, 0)) AS tp"),
            F.expr("sum(if(label = 0 AND reached > level, n, 0)) AS fp"),
            F.expr("sum(if(label = 1 AND reached <= level, n, 0)) AS fn"),
            F.expr("sum(if(label = 0 AND reached <= level, n, 0)) AS tn"),
        )
        .select(
            "*",
            *metrics("precision", "recall", "f2"),
            recall_first().alias("recall_first"),
        )
    )


def _threshold_bucket_expr(thresholds: Sequence[float], offset: int = 0) -> str:
    """Build a binary search as nested SQL conditions that counts the thresholds ``score`` meets or exceeds."""
    if not thresholds:
        return str(offset)
    mid = len(thresholds) // 2
    upper_expr = _threshold_bucket_expr(thresholds[mid + 1 :], offset + mid + 1)
    return f"if(score >= {thresholds[mid]!r}D, {upper_expr}, {_threshold_bucket_expr(thresholds[:mid], offset)})"


def sweep_models(
    scores_df: DataFrame,
    models: Sequence[str],
    thresholds: Sequence[float] = MODEL_THRESHOLDS,
) -> DataFrame:
    """Run a threshold sweep for each of ``models``."""
    models_df = create_small_dataframe(
        scores_df.sparkSession, [(model,) for model in models], "model string"
    )
    return sweep_thresholds(scores_df, models_df, thresholds)


def score_weight_grid(
    scores_df: DataFrame, members: Sequence[str], grid: Sequence[Sequence[int]]
) -> tuple[DataFrame, DataFrame]:
    """Score each row with every weight combination in ``grid``; return the blended scores and the candidates.

    The weights are inlined as query literals and exposed in the ``w_<member>_pct`` columns.
    """
    weight_columns = [f"w_{member}_pct" for member in members]
    grid_sql = ", ".join(f"struct{tuple(weights)}" for weights in grid)
    weighted_sum_sql = " + ".join(f"w_{member}_pct * p_{member}" for member in members)
    exploded_df = scores_df.selectExpr(
        "*", f"inline(array({grid_sql})) AS ({', '.join(weight_columns)})"
    )
    candidates_df = create_small_dataframe(
        scores_df.sparkSession, grid, ", ".join(f"{c} int" for c in weight_columns)
    )
    return (
        exploded_df.selectExpr(
            *weight_columns, "label", f"({weighted_sum_sql}) / 100 AS score"
        ),
        candidates_df,
    )


def select_best_result(
    results_df: DataFrame, objective: Column | str, *tie_breakers: str
) -> Row:
    """Return the row with the highest objective, breaking ties by ascending ``tie_breakers``, then threshold."""
    return results_df.orderBy(F.desc(objective), *tie_breakers, "threshold").first()


def sweep_tree_blend(validation_df: DataFrame) -> DataFrame:
    """Evaluate every combination of tree blend weights, in steps of 5 percent, at every threshold."""
    blended_df, candidates_df = score_weight_grid(
        validation_df, BLEND_MEMBERS, build_weight_grid(len(BLEND_MEMBERS), 5)
    )
    return sweep_thresholds(
        blended_df, candidates_df, BLEND_THRESHOLDS, BLEND_TOLERANCE
    )


def choose_tree_blend(results_df: DataFrame, beta: float = 2.0) -> dict[str, float]:
    """Return the weights and threshold with the best F-score, or equal weights and 0.5 if there are no true positives."""
    best_result = select_best_result(
        results_df, f_score(beta), *(f"w_{member}_pct" for member in BLEND_MEMBERS)
    )
    if best_result.tp == 0:
        equal_weights = {
            f"w_{member}": 1 / len(BLEND_MEMBERS) for member in BLEND_MEMBERS
        }
        return equal_weights | {"threshold": DEFAULT_THRESHOLD}
    weights = {
        f"w_{member}": best_result[f"w_{member}_pct"] / 100 for member in BLEND_MEMBERS
    }
    return weights | {"threshold": best_result.threshold}


def search_for_recall(validation_df: DataFrame, beta: float = 2.0) -> DataFrame:
    """Grid search thresholds and the ``p_main``, ``p_net`` and ``p_blend`` weights on the recall-weighted objective.

    Candidate 0 is the baseline: the main model alone at its best threshold. It is flagged as ``chosen``
    unless a blend that gives the main model at least half of the weight outperforms it.
    """
    grid = [weights for weights in build_weight_grid(3, 10) if weights[0] >= 50]
    blended_df, candidates_df = score_weight_grid(
        validation_df, EnsembleWeights._fields, grid
    )
    results_df = sweep_thresholds(
        blended_df, candidates_df, MODEL_THRESHOLDS, BLEND_TOLERANCE
    )
    results_df = checkpointed(results_df.withColumn("objective", recall_first(beta)))
    baseline_df = (
        results_df.filter("w_main_pct = 100")
        .orderBy(F.desc("objective"), "threshold")
        .limit(1)
    )
    blend_results_df = results_df.filter("threshold BETWEEN 0.2D AND 0.65D")
    max_candidates = len(grid) * len(MODEL_THRESHOLDS)
    numbered_df = baseline_df.withColumn("candidate", F.lit(0)).union(
        top_n(
            blend_results_df,
            max_candidates,
            "candidate",
            *candidates_df.columns,
            "threshold",
        )
    )
    is_chosen = (
        F.col("candidate")
        == select_best_result(numbered_df, "objective", "candidate").candidate
    )
    return numbered_df.select(
        "candidate",
        *candidates_df.columns,
        threshold_pct(),
        "recall",
        "f2",
        "objective",
        is_chosen.alias("chosen"),
    )


def threshold_pct() -> Column:
    """Return a sweep's ``threshold`` as an integer percentage."""
    return F.expr("int(round(threshold * 100)) AS threshold_pct")


def tune_pair(validation_df: DataFrame) -> tuple[float, float]:
    """Return the main model weight and the threshold that maximise F2 for the main/net blend."""
    blended_df, candidates_df = score_weight_grid(
        validation_df, ["main", "net"], build_weight_grid(2, 10)
    )
    results_df = sweep_thresholds(
        blended_df.withColumn("score", round_score("score")),
        candidates_df,
        MODEL_THRESHOLDS,
    )
    best_result = select_best_result(results_df, "f2", "w_main_pct")
    return (
        (best_result.w_main_pct / 100, best_result.threshold)
        if best_result.f2 > 0
        else (0.5, DEFAULT_THRESHOLD)
    )


def sweep_volume_thresholds(
    scores_df: DataFrame, score_column: str, target_share: float
) -> DataFrame:
    """For each volume threshold, compute the gap between the flagged row count and ``target_share`` of all rows."""
    if not 0 <= target_share <= 1:
        raise ValueError(
            f"the target share must lie between 0 and 1, not at {target_share}"
        )
    all_positive_df = scores_df.selectExpr(
        "'all' AS model", "1 AS label", f"{score_column} AS score"
    )
    return sweep_models(all_positive_df, ["all"], VOLUME_THRESHOLDS).selectExpr(
        "threshold",
        "tp AS flagged_rows",
        f"bigint(floor((tp + fn) * {target_share:.12f}BD)) AS target_rows",
        "abs(flagged_rows - target_rows) AS gap_rows",
    )


def choose_volume_threshold(results_df: DataFrame) -> float:
    """Return the threshold from ``sweep_volume_thresholds`` with the smallest ``gap_rows``."""
    return select_best_result(results_df, -F.col("gap_rows")).threshold
