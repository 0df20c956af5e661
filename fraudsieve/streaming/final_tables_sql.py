"""DuckDB reference queries for the streaming jobs' final tables once all input has been processed."""

from fraudsieve.columns import PATTERN_VALUE_COLUMNS
from fraudsieve.plans.features_sql import MERGE_TRANSACTIONS_PATTERNS
from fraudsieve.plans.ingest_sql import INGEST_PATTERN_FILES, INGEST_TRANSACTION_FILES
from fraudsieve.plans.inputs_sql import (
    CLEAN_PATTERNS,
    CLEAN_TRANSFERS,
    F2,
    PRECISION,
    RARITY,
    RATES,
    SCORES,
    confusion_counts_sql,
    format_each,
    party_statistics_ctes,
    parse_timestamp_sql,
)
from fraudsieve.plans.review_sql import RISK_BAND, SCORE_WITH_SAVED_MODELS

STREAM_INGEST_EXPORTS = f"""
SELECT files.*, {format_each("count(*) FILTER (status = '{0}') AS {0}_lines", ["ok", "bad_shape", "bad_time"])}
FROM (
    SELECT feed, file_name, max(file_id) AS file_id, count(*) AS deliveries
    FROM export_files WHERE feed IN ('transactions', 'patterns') GROUP BY ALL) files
LEFT JOIN (
    SELECT 'transactions' AS feed, file_name, status FROM ({INGEST_TRANSACTION_FILES})
    UNION ALL SELECT 'patterns', file_name, status FROM ({INGEST_PATTERN_FILES})) USING (feed, file_name)
GROUP BY ALL"""

STREAM_MERGE_PATTERNS = MERGE_TRANSACTIONS_PATTERNS

STREAM_UPSERT_PATTERNS = f"""
WITH {CLEAN_PATTERNS}
SELECT cst_dim_id, {parse_timestamp_sql("day_text")}::DATE AS pattern_date, profile_id, count(*) OVER day AS deliveries,
    {", ".join(PATTERN_VALUE_COLUMNS)}
FROM clean_patterns WHERE cst_dim_id IS NOT NULL AND pattern_date IS NOT NULL
WINDOW day AS (PARTITION BY cst_dim_id, pattern_date) QUALIFY profile_id = max(profile_id) OVER day"""

STREAM_CLIENT_STATISTICS = f"WITH {CLEAN_TRANSFERS}, {party_statistics_ctes('clean_transfers')} SELECT * FROM clients"

STREAM_DAILY_PROFILE = f"""
WITH {CLEAN_TRANSFERS}
SELECT trans_datetime::DATE AS event_date, count(*) AS n_rows, count(*) FILTER (target = 0) AS clean_rows,
    count(*) FILTER (target = 1) AS fraud_rows, fraud_rows / nullif(clean_rows + fraud_rows, 0) AS fraud_rate,
    avg(amount) FILTER (target = 0) AS clean_amount_mean, avg(amount) FILTER (target = 1) AS fraud_amount_mean,
    max(amount) AS amount_max
FROM clean_transfers WHERE trans_datetime IS NOT NULL GROUP BY event_date"""

STREAM_FRAUD_ALERTS = f"""
SELECT txn_id, profile_id, cst_dim_id, direction, fraud_probability, {RISK_BAND} AS risk_band
FROM ({SCORE_WITH_SAVED_MODELS}) JOIN transfers USING (txn_id) WHERE prediction = 1"""

STREAM_MODEL_QUALITY = f"""
WITH {SCORES}
SELECT *, {PRECISION}, {RATES}, {F2}
FROM (SELECT model, scored_at::DATE AS score_date, {confusion_counts_sql("score >= 0.5")} FROM model_scores GROUP BY ALL)"""

INCREMENTAL_RECIPIENT_STATISTICS = f"""
WITH {CLEAN_TRANSFERS}
SELECT direction, count(*) AS recipient_popularity, avg(amount) AS recipient_avg_amount, {RARITY},
    count(*) FILTER (target IN (0, 1)) AS labelled_rows, count(*) FILTER (target = 1) AS fraud_rows,
    avg(target) FILTER (target IN (0, 1)) AS recipient_fraud_rate
FROM clean_transfers WHERE direction IS NOT NULL GROUP BY direction"""
