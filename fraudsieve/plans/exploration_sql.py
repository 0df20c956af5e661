"""DuckDB reference queries for the exploration jobs."""

from fraudsieve.columns import DEVICE_COLUMNS, MEASURE_COLUMNS, PATTERN_VALUE_COLUMNS
from fraudsieve.plans.inputs_sql import (
    CLEAN_TRANSFERS,
    F2,
    MERGED,
    PRECISION,
    RECALL,
    confusion_counts_sql,
    format_each,
    safe_divide_sql,
)

_TEXT_COLUMNS = (
    "transdate",
    "transdatetime",
    "direction",
    *DEVICE_COLUMNS,
    *(m for m in MEASURE_COLUMNS if "monthly" in m),
)
_TRANSFER_COLUMNS = (
    "cst_dim_id",
    "transdate",
    "transdatetime",
    "amount",
    "direction",
    "target",
)
_PATTERN_COLUMNS = ("cst_dim_id", "transdate", *PATTERN_VALUE_COLUMNS)


def _missing_count_sql(column: str) -> str:
    return f"count(*) FILTER ({column} IS NULL{'' if column in _TEXT_COLUMNS else f' OR NOT isfinite({column})'})"


def _summary_stats_sql(column: str) -> str:
    return f"""
    avg({column}) AS {column}_mean, stddev_samp({column}) AS {column}_std, min({column}) AS {column}_min,
    quantile_cont({column}, 0.25) AS {column}_q1, quantile_cont({column}, 0.5) AS {column}_median,
    quantile_cont({column}, 0.75) AS {column}_q3, max({column}) AS {column}_max"""


def _histogram_ctes(column: str, bins: int, group_expr: str) -> str:
    return f"""{MERGED},
used AS (SELECT {group_expr} AS part, target, {column} AS x FROM merged WHERE target IN (0, 1) AND x IS NOT NULL),
bins AS (
    SELECT part, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
        unnest(range({bins})) AS bin_no
    FROM used GROUP BY part),
binned AS (
    SELECT bins.part, bin_no, lo + bin_no * (hi - lo) / {bins} AS lower_edge,
        lo + (bin_no + 1) * (hi - lo) / {bins} AS upper_edge, target
    FROM bins LEFT JOIN used
        ON used.part = bins.part AND bin_no = if(x = hi, {bins - 1}, floor((x - lo) * {bins} / (hi - lo))))"""


PROFILE_TRANSACTIONS = f"""
WITH {CLEAN_TRANSFERS}
SELECT count(*) AS n_rows, count(*) FILTER (target = 0) AS clean_rows, count(*) FILTER (target = 1) AS fraud_rows,
    avg(target) FILTER (target IN (0, 1)) AS fraud_rate,
    (clean_rows + fraud_rows) // nullif(fraud_rows, 0) AS imbalance,
    count(amount) AS amount_count, {_summary_stats_sql("amount")},
    min(trans_date) AS first_day, max(trans_date) AS last_day, last_day - first_day AS span_days,
    count(DISTINCT cst_dim_id) AS n_clients, n_rows / nullif(n_clients, 0) AS rows_per_client,
    count(DISTINCT cst_dim_id) FILTER (target = 1) AS fraud_clients, count(DISTINCT direction) AS n_recipients
FROM clean_transfers"""

PROFILE_LOGIN_PATTERNS = f"""
SELECT count(*) AS n_rows, 15 AS n_columns, 10 AS numeric_columns,
    {" + ".join(map(_missing_count_sql, _PATTERN_COLUMNS))} AS missing_cells,
    count(DISTINCT last_phone_model_categorical) AS phone_models, count(DISTINCT last_os_categorical) AS os_versions,
    avg(logins_last_7_days) AS logins_7d_avg, avg(logins_last_30_days) AS logins_30d_avg,
    max(logins_last_30_days) AS logins_30d_max
FROM login_patterns"""

_MISSING_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', {_missing_count_sql(column)}, count(*) FROM {table}"
    for table, columns in (
        ("transfers", _TRANSFER_COLUMNS),
        ("login_patterns", _PATTERN_COLUMNS),
    )
    for column in columns
)
MISSING_VALUES_BY_COLUMN = f"""
SELECT *, sum(missing_rows) OVER (PARTITION BY table_name)::BIGINT AS table_missing
FROM ({_MISSING_COUNTS}) gaps(table_name, column_name, missing_rows, table_rows) WHERE missing_rows > 0"""

ACCURACY_BASELINE = f"""
SELECT always_predict, tp + tn AS class_rows, tp + fp + fn + tn AS labelled_rows,
    {safe_divide_sql("class_rows", "labelled_rows")} AS accuracy, {PRECISION}, {RECALL}, {F2}
FROM (
    SELECT always_predict, {confusion_counts_sql("always_predict = 1")}
    FROM (VALUES (0), (1)) constant(always_predict) LEFT JOIN (SELECT target AS label FROM transfers) ON true
    GROUP BY ALL)"""

AMOUNT_STATS_BY_CLASS = f"""
WITH {CLEAN_TRANSFERS}
SELECT target, count(*) AS n_rows, count(amount) AS amount_count, avg(amount) AS amount_mean,
    median(amount) AS amount_median, stddev_samp(amount) AS amount_std,
    min(amount) AS amount_min, max(amount) AS amount_max
FROM clean_transfers WHERE target IN (0, 1) GROUP BY target"""

TOP_PHONE_MODELS_AND_SYSTEMS = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS frequency_rank,
    category, count(*) AS n_rows
FROM (UNPIVOT login_patterns ON {", ".join(DEVICE_COLUMNS)} INTO NAME column_name VALUE category)
GROUP BY column_name, category QUALIFY frequency_rank <= 5"""

PATTERN_JOIN_COVERAGE = f"""
WITH {MERGED}, matches AS (SELECT txn_id, count(profile_id) AS found, count(*) AS made FROM merged GROUP BY ALL)
SELECT if(target = 0, 'clean', if(target = 1, 'fraud', 'unlabelled')) AS class_name, count(*) AS n_transfers,
    count(*) FILTER (found > 0) AS with_pattern, count(*) FILTER (found = 0) AS without_pattern,
    count(*) FILTER (cst_dim_id IS NULL OR transdate IS NULL) AS null_key,
    count(*) FILTER (found > 1) AS several_patterns, sum(made)::BIGINT AS merged_rows
FROM transfers JOIN matches USING (txn_id) GROUP BY ALL"""

REPEATED_PATTERN_KEYS = f"""
WITH {MERGED}
SELECT *, n_transfers * (pattern_rows - 1) AS extra_rows FROM (
    SELECT cst_dim_id, day_text, count(DISTINCT profile_id) AS pattern_rows,
        count(DISTINCT ({", ".join(PATTERN_VALUE_COLUMNS)})) AS versions,
        min(profile_id) AS first_profile_id, max(profile_id) AS last_profile_id,
        count(DISTINCT txn_id) AS n_transfers
    FROM clean_patterns LEFT JOIN clean_transfers USING (cst_dim_id, day_text)
    WHERE cst_dim_id IS NOT NULL AND day_text IS NOT NULL GROUP BY ALL HAVING pattern_rows > 1)"""

AMOUNT_HISTOGRAM_BY_CLASS = f"""
WITH {_histogram_ctes("amount", 50, "target")}
SELECT part AS target, bin_no, lower_edge, upper_edge, count(binned.target) AS n_rows FROM binned GROUP BY ALL"""

PHONE_CHANGE_HISTOGRAM = f"""
WITH {_histogram_ctes("monthly_phone_model_changes", 10, "0")}
SELECT bin_no, lower_edge, upper_edge,
    count(*) FILTER (target = 0) AS clean_rows, count(*) FILTER (target = 1) AS fraud_rows
FROM binned GROUP BY ALL"""

LOGIN_BOXPLOTS_BY_CLASS = f"""
WITH {MERGED},
used AS (UNPIVOT merged ON logins_last_7_days, logins_last_30_days INTO NAME column_name VALUE x),
boxes AS (
    SELECT column_name, target, count(*) AS n_values, quantile_cont(x, 0.25) AS q1, median(x) AS median,
        quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM used WHERE target IN (0, 1) GROUP BY column_name, target)
SELECT column_name, target, n_values, q1, median, q3,
    least(min(x) FILTER (x >= low), q1) AS whisker_low, greatest(max(x) FILTER (x <= high), q3) AS whisker_high,
    count(*) FILTER (x < low) AS outliers_low, count(*) FILTER (x > high) AS outliers_high
FROM boxes JOIN used USING (column_name, target) GROUP BY column_name, target, n_values, q1, median, q3"""

_CORRELATION_INPUTS = format_each(
    "SELECT '{0}' AS column_name, {0}::DOUBLE AS x, target FROM merged",
    ["cst_dim_id", "amount", *MEASURE_COLUMNS, "target"],
    " UNION ALL ",
)
TOP_LABEL_CORRELATIONS = f"""
WITH {MERGED}
SELECT column_name, row_number() OVER (ORDER BY round(abs(corr(x, target)), 9) DESC, column_name) AS correlation_rank,
    count(*) AS n_rows, corr(x, target) AS correlation, abs(correlation) AS abs_correlation
FROM ({_CORRELATION_INPUTS}) WHERE target IN (0, 1) AND x IS NOT NULL
GROUP BY column_name HAVING count(DISTINCT x) > 1 AND count(DISTINCT target) > 1 QUALIFY correlation_rank <= 10"""

AUDIT_TARGET_LEAKAGE = f"""
SELECT count(*) AS n_rows, count(DISTINCT direction) AS n_recipients, count(*) FILTER (target = 1) AS fraud_rows,
    {_summary_stats_sql("rate")},
    count(*) FILTER (rate = 0) AS rows_zero, count(*) FILTER (rate > 0) AS rows_positive,
    count(*) FILTER (rate = 1) AS rows_one, count(DISTINCT direction) FILTER (rate = 0) AS recipients_zero,
    count(DISTINCT direction) FILTER (rate > 0) AS recipients_positive,
    count(DISTINCT direction) FILTER (rate = 1) AS recipients_one,
    if(rate_min < rate_max, corr(rate, target), NULL) AS label_correlation
FROM (
    SELECT *, avg(target) OVER (PARTITION BY direction) AS rate
    FROM transfers WHERE target IN (0, 1) AND direction IS NOT NULL)"""

FRAUD_RECIPIENT_DRILLDOWN = """
SELECT direction, row_number() OVER (ORDER BY min(txn_id) FILTER (target = 1)) AS encounter_rank,
    min(txn_id) FILTER (target = 1) AS first_fraud_txn_id, count(*) AS n_rows,
    count(*) FILTER (target IN (0, 1)) AS labelled_rows, count(*) FILTER (target = 1) AS fraud_rows,
    fraud_rows / labelled_rows AS fraud_rate
FROM transfers WHERE direction IS NOT NULL GROUP BY direction HAVING fraud_rows > 0"""
