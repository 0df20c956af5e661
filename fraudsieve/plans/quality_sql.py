"""DuckDB reference queries for the evaluation jobs that produce exact results."""

from fraudsieve.plans.ensembling_sql import TUNE_AND_COMPARE_PAIR
from fraudsieve.plans.inputs_sql import (
    RATES,
    REACHED_LEAVES,
    SCORES,
    EVALUATION_METRICS,
    confusion_counts_sql,
    format_each,
    safe_divide_sql,
    roc_auc_sql,
    stored_recall,
)

EVALUATE_MODELS = f"""
WITH {SCORES}
SELECT counts.*, {EVALUATION_METRICS}, (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM (SELECT model, holdout, {confusion_counts_sql("score >= 0.5")} FROM model_scores GROUP BY ALL) counts
LEFT JOIN {roc_auc_sql("model_scores", "model, holdout")} USING (model, holdout)"""

PER_CLASS_REPORT = f"""
WITH {SCORES},
counts AS (
    SELECT model, name, count(*) FILTER (label = class) AS size, count(*) FILTER (guess = class) AS guessed,
        count(*) FILTER (label = class AND guess = class) AS hits
    FROM (SELECT * FROM models, (VALUES (0, 'clean'), (1, 'fraud')) classes(class, name))
    LEFT JOIN (SELECT *, (score >= 0.5)::INT AS guess FROM model_scores WHERE holdout = 'test') USING (model)
    GROUP BY ALL),
lines AS (
    SELECT *, {safe_divide_sql("hits", "guessed")} AS p, {safe_divide_sql("hits", "size")} AS r, {safe_divide_sql("2 * p * r", "p + r")} AS f
    FROM counts)
SELECT model, name AS report_line, p AS precision, r AS recall, f AS f1, size AS support FROM lines
UNION ALL SELECT model, 'macro_avg', avg(p), avg(r), avg(f), sum(size)::BIGINT FROM lines GROUP BY model
UNION ALL SELECT model, 'weighted_avg', {format_each(safe_divide_sql("sum({0} * size)", "sum(size)"), "prf")}, sum(size)::BIGINT
    FROM lines GROUP BY model
UNION ALL SELECT model, 'accuracy', {format_each(safe_divide_sql("sum(hits)", "sum(size)"), "prf")}, sum(size)::BIGINT
    FROM lines GROUP BY model"""

ROC_POINTS = f"""
WITH {SCORES}
SELECT DISTINCT model, score, sum(label) OVER above::BIGINT AS tp, sum(1 - label) OVER above::BIGINT AS fp,
    {safe_divide_sql("tp", "sum(label) OVER whole")} AS true_positive_rate,
    {safe_divide_sql("fp", "sum(1 - label) OVER whole")} AS false_positive_rate, tp / (tp + fp) AS precision
FROM model_scores WHERE holdout = 'test'
WINDOW whole AS (PARTITION BY model), above AS (PARTITION BY model ORDER BY score DESC)"""

_METRIC_IF_BEST = "if(round({0}, 9) = max(round({0}, 9)) OVER (), '{0}', NULL)"
METRIC_WINNERS = f"""
SELECT model, list_count(won) AS wins, coalesce(list_aggregate(won, 'string_agg', ','), '') AS won_metrics
FROM (
    SELECT model, [{format_each(_METRIC_IF_BEST, ["f1", "f2", "precision", "recall", "roc_auc"])}] AS won
    FROM ({TUNE_AND_COMPARE_PAIR}))"""

ESTIMATE_FRAUD_CATCH = f"""
WITH {SCORES}
SELECT tp, fp, fn, tn, {RATES}, tp + fn AS test_fraud, total_fraud,
    if(test_fraud = 0, 0, tp * total_fraud // test_fraud) AS estimated_caught,
    {safe_divide_sql("estimated_caught", "total_fraud")} AS estimated_share, stored_recall,
    floor(stored_recall * test_fraud)::BIGINT * total_fraud // greatest(test_fraud, 1) AS stored_estimate
FROM (
    SELECT {confusion_counts_sql("0.33 * p_main + 0.33 * p_net + 0.34 * p_blend >= 0.5 - 1e-9")}
    FROM members WHERE holdout = 'test'),
    (SELECT count(*) AS total_fraud, {stored_recall("final")} AS stored_recall FROM transfers WHERE target = 1)"""

REPLAY_BOOSTING_ROUNDS = f"""
WITH {REACHED_LEAVES},
margins AS (
    SELECT round_no, target AS label, holdout,
        sum(leaf_value) OVER (PARTITION BY txn_id, profile_id ORDER BY round_no) AS margin,
        ln(1 + exp(if(target = 1, -margin, margin))) AS loss
    FROM reached LEFT JOIN (SELECT DISTINCT txn_id, holdout FROM holdout_scores) USING (txn_id)
    WHERE model = 'main' AND target IN (0, 1)),
validation AS MATERIALIZED (SELECT round_no, label, round(margin, 9) AS score FROM margins WHERE holdout = 'val'),
history AS (
    SELECT round_no, avg(loss) FILTER (holdout IS NULL) AS train_logloss,
        avg(loss) FILTER (holdout = 'val') AS val_logloss, roc_auc AS val_auc
    FROM (SELECT DISTINCT round_no FROM saved_trees WHERE model = 'main')
    LEFT JOIN margins USING (round_no) LEFT JOIN {roc_auc_sql("validation", "round_no")} USING (round_no)
    GROUP BY ALL),
choice AS (
    SELECT coalesce(min(round_no) FILTER (val_auc = (SELECT max(val_auc) FROM history)), max(round_no)) AS best
    FROM history)
SELECT history.*, round_no = best AS is_best, round_no <= best AS kept FROM history, choice"""
