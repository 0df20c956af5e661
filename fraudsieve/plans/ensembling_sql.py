"""DuckDB reference queries for the ensembling jobs."""

from fraudsieve.plans.inputs_sql import (
    F2,
    PRECISION,
    RECALL,
    SCORES,
    EVALUATION_METRICS,
    confusion_counts_sql,
    roc_auc_sql,
    stored_recall,
)

BLEND_SCORES = f"""
WITH {SCORES}
SELECT txn_id, (p_a + p_b + p_c) / 3 AS p_blend, p_net IS NOT NULL AS net_used,
    if(net_used, 0.33 * p_main + 0.33 * p_net, 0.66 * p_main) + 0.34 * p_blend AS fraud_probability,
    (fraud_probability >= 0.5 - 1e-9)::INT AS prediction
FROM scores"""

MAJORITY_VOTE = f"""
WITH {SCORES}
SELECT txn_id, len([p FOR p IN [p_main, p_net, p_blend] IF p >= 0.5 - 1e-9]) AS votes, (votes > 1)::INT AS prediction,
    (greatest(p_main, p_net) >= 0.5 - 1e-9)::INT AS pair_prediction
FROM members"""

THRESHOLD_SWEEP = f"""
WITH {SCORES},
counts AS (
    SELECT model, threshold_pct, {confusion_counts_sql("score >= threshold_pct / 100")}
    FROM (SELECT * FROM models, range(10, 90, 5) cutoffs(threshold_pct))
    LEFT JOIN (SELECT * FROM model_scores WHERE holdout = 'val') USING (model) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY f2 DESC, threshold_pct) = 1 AS best_f2,
    row_number() OVER (PARTITION BY model ORDER BY composite DESC, threshold_pct) = 1 AS best_composite
FROM (SELECT *, {PRECISION}, {RECALL}, {F2}, 0.7 * recall + 0.3 * f2 AS composite FROM counts)"""

SEARCH_BLEND_WEIGHTS = f"""
WITH {SCORES},
grid AS (
    SELECT a AS w_a_pct, b AS w_b_pct, 100 - a - b AS w_c_pct, t AS threshold_pct
    FROM range(0, 101, 5) x(a), range(0, 101, 5) y(b), range(20, 81, 2) z(t) WHERE a + b <= 100),
counts AS (
    SELECT grid.*, {confusion_counts_sql("(w_a_pct * p_a + w_b_pct * p_b + w_c_pct * p_c) / 100 >= threshold_pct / 100 - 1e-9")}
    FROM grid LEFT JOIN scores ON holdout = 'val' GROUP BY ALL)
SELECT *, f2 > 0 AND row_number() OVER (ORDER BY f2 DESC, w_a_pct, w_b_pct, threshold_pct) = 1 AS chosen
FROM (SELECT *, {F2} FROM counts)"""

_WEIGHTED_SCORE = (
    "(w_main_pct * p_main + w_net_pct * p_net + w_blend_pct * p_blend) / 100"
)
SEARCH_RECALL_WEIGHTS = f"""
WITH {SCORES},
grid AS (
    SELECT row_number() OVER (ORDER BY m, n, t) AS candidate,
        m AS w_main_pct, n AS w_net_pct, 100 - m - n AS w_blend_pct, t AS threshold_pct
    FROM range(50, 101, 10) x(m), range(0, 101, 10) y(n), range(20, 66, 5) z(t) WHERE m + n <= 100
    UNION ALL SELECT 0, 100, 0, 0, t FROM range(10, 86, 5) z(t)),
counts AS (
    SELECT grid.*, {confusion_counts_sql(f"{_WEIGHTED_SCORE} >= threshold_pct / 100 - 1e-9")}
    FROM grid LEFT JOIN members ON holdout = 'val' GROUP BY ALL),
candidates AS (
    SELECT * EXCLUDE (tp, fp, fn, tn), {RECALL}, {F2}, 0.7 * recall + 0.3 * f2 AS objective FROM counts
    QUALIFY row_number() OVER (PARTITION BY candidate ORDER BY objective DESC, threshold_pct) = 1)
SELECT *, row_number() OVER (ORDER BY objective DESC, candidate) = 1 AS chosen FROM candidates"""

VOLUME_TARGET_THRESHOLD = f"""
WITH {SCORES}
SELECT *, row_number() OVER (ORDER BY gap_rows, threshold_permille) = 1 AS chosen FROM (
    SELECT threshold_permille, count(*) FILTER (p_main >= threshold_permille / 1000) AS flagged_rows,
        96 * count(p_main) // 100 AS target_rows, abs(flagged_rows - target_rows) AS gap_rows
    FROM range(1, 50) cutoffs(threshold_permille) LEFT JOIN scores ON holdout = 'val' GROUP BY threshold_permille)"""

TRIAL_FIXED_WEIGHTS = f"""
WITH {SCORES},
trials AS (
    SELECT trial, (11 - trial) / 10 AS w_main, (trial - 1) / 20 AS w_net, w_net AS w_blend FROM range(1, 6) t(trial)),
counts AS (
    SELECT trials.*, {confusion_counts_sql("w_main * p_main + w_net * p_net + w_blend * p_blend >= 0.5 - 1e-9")}
    FROM trials LEFT JOIN members ON holdout = 'test' GROUP BY ALL)
SELECT results.*, recall > 0 AND row_number() OVER (ORDER BY recall DESC, trial) = 1 AS is_best,
    stored_recall, coalesce(recall >= 0.95 * stored_recall, false) AS passes
FROM (SELECT * EXCLUDE (tp, fp, fn, tn), {RECALL}, {F2}, {PRECISION} FROM counts) results,
    (SELECT {stored_recall("main")} AS stored_recall)"""


def _main_test_ctes(best_flag_column: str) -> str:
    return f"""{SCORES},
choice AS (
    SELECT model, 'test' AS holdout, threshold_pct / 100 AS threshold, composite AS val_objective
    FROM ({THRESHOLD_SWEEP}) WHERE model = 'main' AND {best_flag_column}),
tested AS (
    SELECT choice.*, roc_auc, {confusion_counts_sql("score >= threshold")}
    FROM choice LEFT JOIN model_scores USING (model, holdout)
        LEFT JOIN {roc_auc_sql("model_scores", "model, holdout")} USING (model, holdout)
    GROUP BY ALL)"""


FINALIZE_ENSEMBLE = f"""
WITH {_main_test_ctes("best_composite")}
SELECT 1e0 AS w_main, 0e0 AS w_net, 0e0 AS w_blend, threshold, val_objective, tp, fp, fn, tn, {EVALUATION_METRICS}
FROM tested"""

GATE_RECALL_REGRESSION = f"""
WITH {_main_test_ctes("best_f2")}
SELECT threshold, {EVALUATION_METRICS}, stored_recall, coalesce(abs(recall - stored_recall) < 0.01, false) AS accepted
FROM tested, (SELECT {stored_recall("main")} AS stored_recall)"""

TUNE_AND_COMPARE_PAIR = f"""
WITH {SCORES},
blends AS (
    SELECT holdout, label, step / 10 AS w_main, round(w_main * p_main + (1 - w_main) * p_net, 9) AS score
    FROM scores, range(11) steps(step) WHERE label IN (0, 1) AND p_main + p_net IS NOT NULL),
tuned AS (
    SELECT w_main, threshold, {F2} FROM (
        SELECT w_main, pct / 100 AS threshold, {confusion_counts_sql("score >= pct / 100")}
        FROM blends, range(10, 90, 5) cutoffs(pct) WHERE holdout = 'val' GROUP BY ALL)
    WHERE f2 > 0 UNION ALL SELECT 0.5, 0.5, 0 ORDER BY f2 DESC, w_main, threshold LIMIT 1),
contenders AS (
    SELECT 'pair' AS model, w_main, threshold FROM tuned UNION ALL VALUES ('main', 1, 0.5), ('net', 0, 0.5)),
tested AS (SELECT * FROM blends WHERE holdout = 'test')
SELECT counts.*, {EVALUATION_METRICS}
FROM (
    SELECT contenders.*, {confusion_counts_sql("score >= threshold")}
    FROM contenders LEFT JOIN tested USING (w_main) GROUP BY ALL) counts
LEFT JOIN {roc_auc_sql("tested", "w_main")} USING (w_main)"""
