"""DuckDB reference queries for the review jobs."""

from fraudsieve.plans.inputs_sql import (
    CLEAN_TRANSFERS,
    FEATURE_ROWS,
    REACHED_LEAVES,
    SCORES,
    format_each,
)

RISK_BAND = (
    "if(fraud_probability > 0.7, 'high', if(fraud_probability > 0.5, 'medium', 'low'))"
)

_FLAGGED = """
flagged AS (
    SELECT DISTINCT txn_id, p_main AS fraud_probability FROM holdout_scores
    WHERE holdout = 'test' AND p_main BETWEEN 0.5 AND 1 AND NOT isnan(p_main))"""

_PROBABILITY = (
    "1 / (1 + exp(-coalesce(sum(leaf_value) FILTER (model = '{0}'), 0))) AS p_{0}"
)
SCORE_WITH_SAVED_MODELS = f"""
WITH {REACHED_LEAVES}
SELECT txn_id, profile_id, {format_each(_PROBABILITY, ["main", "a", "b", "c"])}, (p_a + p_b + p_c) / 3 AS p_blend,
    0.66 * p_main + 0.34 * p_blend AS fraud_probability, (fraud_probability >= 0.5 - 1e-9)::INT AS prediction
FROM (SELECT txn_id, profile_id FROM features UNION ALL BY NAME SELECT * FROM reached)
GROUP BY txn_id, profile_id"""

EXPORT_FLAGGED_TRANSACTIONS = f"""
WITH {FEATURE_ROWS}, {_FLAGGED} SELECT *, 1 AS prediction FROM features JOIN flagged USING (txn_id)"""

FLAGGED_REVIEW_PAGE = f"""
WITH {CLEAN_TRANSFERS}, {_FLAGGED}
SELECT txn_id, row_number() OVER (ORDER BY txn_id) AS row_no, {RISK_BAND} AS risk_band,
    fraud_probability::TEXT::DECIMAL(38, 4)::TEXT AS probability_text,
    coalesce(amount::TEXT::DECIMAL(38, 2)::TEXT, 'N/A') AS amount_text,
    coalesce(cst_dim_id::TEXT, 'N/A') AS client_text, coalesce(direction[:30], 'N/A') AS recipient_text
FROM clean_transfers JOIN flagged USING (txn_id) QUALIFY row_no <= 100"""

LOOKUP_FLAGGED_CASES = f"""
WITH {CLEAN_TRANSFERS}, {_FLAGGED}
SELECT lookup_id,
    CASE WHEN txn_id IS NOT NULL THEN 'found' WHEN is_id THEN 'not_found'
        WHEN len(typed_text) > 0 THEN 'invalid' ELSE 'empty' END AS outcome,
    txn_id, fraud_probability, amount, cst_dim_id, direction
FROM (SELECT *, regexp_full_match(typed_text, ' *[+-]?[0-9]+ *') AS is_id FROM case_lookups)
LEFT JOIN (SELECT * FROM clean_transfers JOIN flagged USING (txn_id))
    ON txn_id = if(is_id, try_cast(typed_text AS BIGINT), NULL)"""

FLAGGED_RUN_SUMMARY = f"""
WITH {SCORES},
tested AS (
    SELECT label, p_main AS fraud_probability, p_main >= 0.5 AS flagged, {RISK_BAND} AS band
    FROM scores WHERE holdout = 'test' AND p_main IS NOT NULL)
SELECT risk_band, count(band) AS n_rows, count(*) FILTER (flagged) AS flagged_rows,
    count(*) FILTER (label = 1) AS actual_fraud, count(*) FILTER (flagged AND label = 1) AS caught_fraud,
    count(*) FILTER (flagged AND label = 0) AS false_alarms,
    flagged_rows - caught_fraud - false_alarms AS flagged_unlabelled
FROM (SELECT unnest(['high', 'medium', 'low', 'all']) AS risk_band) LEFT JOIN tested ON risk_band IN (band, 'all')
GROUP BY risk_band"""
