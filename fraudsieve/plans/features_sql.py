"""DuckDB reference queries for the expected output of the feature jobs."""

from fraudsieve.columns import (
    CATEGORY_COLUMNS,
    DEVICE_COLUMNS,
    FEATURES,
    MEASURE_COLUMNS,
    PATTERN_VALUE_COLUMNS,
)
from fraudsieve.plans.inputs_sql import (
    AMOUNT_COLUMNS,
    BEHAVIOUR_COLUMNS,
    CLEAN_TRANSFERS,
    CLIENT_COLUMNS,
    DEVIATION,
    FEATURE_ROWS,
    IS_HELD_OUT,
    IS_TRAIN,
    MERGED,
    RARITY,
    TIME_COLUMNS,
    category_encoding_ctes,
    format_each,
    party_statistics_ctes,
)

MERGE_TRANSACTIONS_PATTERNS = f"WITH {MERGED} SELECT * FROM merged"

BUILD_FEATURE_TABLE = f"WITH {FEATURE_ROWS} SELECT * FROM features"

TEMPORAL_FEATURES = f"WITH {CLEAN_TRANSFERS} SELECT txn_id, trans_datetime, {TIME_COLUMNS} FROM clean_transfers"

AMOUNT_FEATURES = f"WITH {CLEAN_TRANSFERS} SELECT txn_id, amount, {AMOUNT_COLUMNS} FROM clean_transfers"

CLIENT_FEATURES = f"""
WITH {CLEAN_TRANSFERS}, {party_statistics_ctes("clean_transfers")}
SELECT txn_id, cst_dim_id, clients.* EXCLUDE (cst_dim_id), {CLIENT_COLUMNS}
FROM clean_transfers LEFT JOIN clients USING (cst_dim_id)"""

RECIPIENT_FEATURES = f"""
WITH {CLEAN_TRANSFERS}, {party_statistics_ctes("clean_transfers")}
SELECT txn_id, direction, recipient_popularity, recipient_avg_amount, {RARITY}
FROM clean_transfers LEFT JOIN recipients USING (direction)"""

BEHAVIOUR_FEATURES = f"""
WITH {MERGED}, {party_statistics_ctes("merged")}
SELECT txn_id, profile_id, {BEHAVIOUR_COLUMNS} FROM merged LEFT JOIN clients USING (cst_dim_id)"""

CATEGORY_CODES = f"WITH {MERGED}, {category_encoding_ctes('true')} SELECT * FROM codes"

RECIPIENT_TARGET_ENCODING = f"""
SELECT txn_id, is_train, count(evidence) OVER others AS evidence_rows, avg(evidence) OVER others AS recipient_fraud_rate
FROM (
    SELECT *, if(is_train AND direction IS NOT NULL, target, NULL) AS evidence
    FROM (SELECT *, {IS_TRAIN} AS is_train FROM transfers))
WINDOW others AS (
    PARTITION BY direction ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)"""

TRAIN_FITTED_FEATURES = f"""
WITH {CLEAN_TRANSFERS}, training AS (SELECT * FROM clean_transfers WHERE {IS_TRAIN}), {party_statistics_ctes("training")}
SELECT txn_id, client_amount_mean, client_amount_std, client_amount_min, client_amount_max,
    {format_each("coalesce({0}, 0) AS {0}", ["client_amount_count", "client_trans_count", "client_unique_recipients"])},
    {DEVIATION}, coalesce(recipient_popularity, 0) AS recipient_popularity, recipient_avg_amount
FROM clean_transfers LEFT JOIN clients USING (cst_dim_id) LEFT JOIN recipients USING (direction)
WHERE {IS_HELD_OUT}"""

ENCODE_WITH_TRAIN_CODES = f"""
WITH {MERGED}, {category_encoding_ctes(IS_TRAIN)}
SELECT txn_id, profile_id, {format_each("{0}_encoded", CATEGORY_COLUMNS)} FROM encoded WHERE {IS_HELD_OUT}"""

_IMPUTED_COLUMNS = ("amount", *PATTERN_VALUE_COLUMNS)
_MODE = "(SELECT {0} FROM training WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1) AS {0}"
IMPUTE_WITH_TRAIN_MEDIANS = f"""
WITH {MERGED}, training AS (SELECT * FROM merged WHERE {IS_TRAIN}),
fills AS (SELECT {format_each("median({0}) AS {0}", ["amount", *MEASURE_COLUMNS])}, {format_each(_MODE, DEVICE_COLUMNS)} FROM training)
SELECT txn_id, profile_id, {IS_TRAIN} AS is_train, {format_each("coalesce(merged.{0}, fills.{0}) AS {0}", _IMPUTED_COLUMNS)},
    {format_each("(merged.{0} IS NULL AND fills.{0} IS NOT NULL)::INT", _IMPUTED_COLUMNS, " + ")} AS filled_cells
FROM merged, fills"""

POINT_IN_TIME_FEATURES = f"""
WITH {CLEAN_TRANSFERS}
SELECT txn_id, count(*) OVER client AS client_trans_count,
    count(DISTINCT direction) OVER client AS client_unique_recipients,
    avg(amount) OVER client AS client_amount_mean, stddev_samp(amount) OVER client AS client_amount_std, {DEVIATION},
    count(*) OVER recipient AS recipient_popularity, avg(amount) OVER recipient AS recipient_avg_amount
FROM clean_transfers WHERE trans_datetime IS NOT NULL
WINDOW client AS (
        PARTITION BY cst_dim_id, if(cst_dim_id IS NULL, txn_id, 0) ORDER BY epoch_ms(trans_datetime)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    recipient AS (
        PARTITION BY direction, if(direction IS NULL, txn_id, 0) ORDER BY epoch_ms(trans_datetime)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

PROJECT_FEATURE_LIST = rf"""
WITH {FEATURE_ROWS},
kept AS (
    SELECT coalesce(list(feature_no ORDER BY line_no), []) AS places FROM (
        SELECT feature_no, min(line_no) AS line_no
        FROM feature_lines JOIN feature_list ON feature = regexp_replace(line_text, '^\s+|\s+$', '', 'g')
        GROUP BY ALL))
SELECT txn_id, profile_id, len(places) AS n_features, list_select([{", ".join(FEATURES)}], places) AS feature_values
FROM features, kept"""
