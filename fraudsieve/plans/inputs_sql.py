"""DuckDB common table expressions (CTEs) for the derived input tables shared across jobs.

The SQL shares only column names with the Spark code. It uses the simplest formulation, such as
whole-table windows and all-pairs joins, to independently validate the distributed implementation.
"""

from fraudsieve.columns import CATEGORY_COLUMNS, FEATURES, MEASURE_COLUMNS, MODELS


def format_each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def strip_quotes_sql(text: str) -> str:
    """Return SQL that removes single quotes from a string."""
    return f"replace({text}, '''', '')"


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses a string as a timestamp, yielding null if it is invalid."""
    timestamp_regex = r"'\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d\d\d'"
    unquoted = strip_quotes_sql(text)
    return f"if(regexp_full_match({unquoted}, {timestamp_regex}) AND {unquoted} >= '0001', try_cast({unquoted} AS TIMESTAMP), NULL)"


def finite(number: str) -> str:
    """Return SQL that casts a number to double, yielding null if it is not finite."""
    return f"if(isfinite({number}::DOUBLE), {number}::DOUBLE, NULL)"


def number_of(text: str) -> str:
    """Return SQL that parses a string as a double, yielding null if it is invalid or not finite."""
    number_regex = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    return f"if(regexp_full_match({text}, {number_regex}), {finite(f'try_cast({text} AS DOUBLE)')}, NULL)"


def safe_divide_sql(dividend: str, divisor: str) -> str:
    """Return SQL for a division that yields 0 if the divisor is zero or either operand is null."""
    return f"coalesce(({dividend})::DOUBLE / nullif({divisor}, 0), 0)"


MEASURE_VALUES = ", ".join(
    f"{(number_of if name.startswith('monthly_') else finite)(name)} AS {name}"
    for name in MEASURE_COLUMNS
)
IS_LABELLED = "coalesce(target IN (0, 1), false)"
IS_HELD_OUT = "txn_id IN (SELECT txn_id FROM holdout_scores)"
IS_TRAIN = f"({IS_LABELLED} AND NOT {IS_HELD_OUT})"

CLEAN_TRANSFERS = f"""
clean_transfers AS (
    SELECT txn_id, cst_dim_id, {strip_quotes_sql("transdate")} AS day_text,
        {parse_timestamp_sql("transdate")}::DATE AS trans_date, {parse_timestamp_sql("transdatetime")} AS trans_datetime,
        {finite("amount")} AS amount, direction, target
    FROM transfers)"""

CLEAN_PATTERNS = f"""
clean_patterns AS (
    SELECT profile_id, cst_dim_id, {strip_quotes_sql("transdate")} AS day_text,
        last_phone_model_categorical, last_os_categorical, {MEASURE_VALUES}
    FROM login_patterns)"""

MERGED = f"""{CLEAN_TRANSFERS}, {CLEAN_PATTERNS},
merged AS MATERIALIZED (
    SELECT txn_id, profile_id, * EXCLUDE (txn_id, profile_id, day_text)
    FROM clean_transfers LEFT JOIN clean_patterns USING (cst_dim_id, day_text))"""

TIME_COLUMNS = """
    hour(trans_datetime) AS hour, isodow(trans_datetime) - 1 AS day_of_week,
    day(trans_datetime) AS day_of_month, month(trans_datetime) AS month,
    if(isodow(trans_datetime) IN (6, 7), 1, 0) AS is_weekend,
    ['night', 'morning', 'afternoon', 'evening'][(hour(trans_datetime) - 1) // 6 + 1] AS time_of_day,
    if(hour(trans_datetime) < 6, 1, 0) AS is_suspicious_hour"""

AMOUNT_COLUMNS = """
    if(amount > -1, ln(1 + amount), NULL) AS amount_log,
    CASE WHEN amount > 50000 THEN 'very_large' WHEN amount > 20000 THEN 'large'
        WHEN amount > 5000 THEN 'medium' WHEN amount > 1000 THEN 'small'
        WHEN amount > 0 THEN 'very_small' END AS amount_category,
    if(amount % 10000 = 0, 1, 0) AS is_round_amount, if(amount % 1000 = 0, 1, 0) AS is_round_1000"""

DEVIATION = "(amount - client_amount_mean) / (client_amount_std + 1) AS amount_deviation_from_mean"

CLIENT_COLUMNS = f"""
    1 / (client_unique_recipients + 1) AS recipient_frequency_ratio, {DEVIATION},
    if(amount > client_amount_mean + 2 * client_amount_std + 1e-6, 1, 0) AS is_unusual_amount"""

RARITY = "if(recipient_popularity < 3, 1, 0) AS is_rare_recipient"

BEHAVIOUR_COLUMNS = """
    if(freq_change_7d_vs_mean > 2, 1, 0) AS login_spike,
    if(freq_change_7d_vs_mean < -0.5, 1, 0) AS login_drop,
    if(monthly_phone_model_changes > 1, 1, 0) AS device_changed_recently,
    if(monthly_os_changes > 1, 1, 0) AS os_changed_recently,
    if(burstiness_login_interval > 0.5, 1, 0) AS high_burstiness,
    if(logins_last_7_days = 0, 1, if(logins_last_30_days <= 5, 1, 0)) AS low_activity,
    logins_last_7_days / (client_trans_count + 1) AS login_to_trans_ratio"""


def party_statistics_ctes(source_table: str) -> str:
    """Return the ``clients`` and ``recipients`` CTEs, which aggregate statistics over ``source_table``."""
    return f"""
clients AS (
    SELECT cst_dim_id, avg(amount) AS client_amount_mean, stddev_samp(amount) AS client_amount_std,
        min(amount) AS client_amount_min, max(amount) AS client_amount_max,
        count(amount) AS client_amount_count, count(*) AS client_trans_count,
        count(DISTINCT direction) AS client_unique_recipients
    FROM {source_table} WHERE cst_dim_id IS NOT NULL GROUP BY cst_dim_id),
recipients AS (
    SELECT direction, count(*) AS recipient_popularity, avg(amount) AS recipient_avg_amount
    FROM {source_table} WHERE direction IS NOT NULL GROUP BY direction)"""


def category_encoding_ctes(condition: str) -> str:
    """Return the ``described``, ``codes`` and ``encoded`` CTEs, fitting the codes on rows that match ``condition``."""
    category_query_template = "SELECT '{0}' AS column_name, coalesce({0}, 'nan') AS category FROM described WHERE "
    code_lookup_template = """coalesce((SELECT code FROM codes
        WHERE column_name = '{0}' AND category = coalesce({0}, 'nan')), -1) AS {0}_encoded"""
    return f"""
described AS MATERIALIZED (SELECT *, {TIME_COLUMNS}, {AMOUNT_COLUMNS} FROM merged),
codes AS MATERIALIZED (
    SELECT column_name, category,
        row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code, count(*) AS n_rows
    FROM ({format_each(category_query_template + condition, CATEGORY_COLUMNS, " UNION ALL ")})
    GROUP BY column_name, category),
encoded AS (SELECT *, {format_each(code_lookup_template, CATEGORY_COLUMNS)} FROM described)"""


FEATURE_ROWS = f"""{MERGED}, {party_statistics_ctes("merged")}, {category_encoding_ctes("true")},
unfilled AS MATERIALIZED (
    SELECT *, {CLIENT_COLUMNS}, {RARITY}, {BEHAVIOUR_COLUMNS}
    FROM encoded LEFT JOIN clients USING (cst_dim_id) LEFT JOIN recipients USING (direction)),
middle AS (SELECT {format_each("median({0}::DOUBLE) AS {0}", FEATURES)} FROM unfilled),
features AS MATERIALIZED (
    SELECT txn_id, profile_id, cst_dim_id, direction, target,
        {format_each("coalesce(unfilled.{0}::DOUBLE, middle.{0}, 0) AS {0}", FEATURES)}
    FROM unfilled, middle),
feature_list AS (
    SELECT unnest({list(FEATURES)}) AS feature, unnest(range(1, {len(FEATURES) + 1})) AS feature_no),
feature_values AS (UNPIVOT features ON {", ".join(FEATURES)} INTO NAME feature VALUE feature_value)"""

REACHED_LEAVES = f"""{FEATURE_ROWS},
levels AS (
    SELECT tree_id, unnest(range(len(splits))) AS level, unnest(splits, recursive := true) FROM saved_trees),
leaves AS (
    SELECT tree_id, model, round_no, unnest(range(len(leaf_values))) AS leaf,
        unnest(leaf_values) AS leaf_value, unnest(leaf_weights) AS weight
    FROM saved_trees),
reached AS MATERIALIZED (
    SELECT * FROM (
        SELECT txn_id, profile_id, target, tree_id,
            sum(if(feature_value > border, 1 << level, 0))::BIGINT AS leaf
        FROM feature_values JOIN levels USING (feature) GROUP BY ALL)
    JOIN leaves USING (tree_id, leaf))"""

# Check for NaN explicitly: Parquet statistics omit NaN, and DuckDB skips a range predicate that they satisfy.
SCORES = f"""
scores AS (
    SELECT DISTINCT txn_id, holdout, label, scored_at,
        {format_each("if(p_{0} BETWEEN 0 AND 1 AND NOT isnan(p_{0}), p_{0}, NULL) AS p_{0}", MODELS)}
    FROM holdout_scores),
members AS (
    SELECT txn_id, holdout, label, p_main, coalesce(p_net, p_main) AS p_net, (p_a + p_b + p_c) / 3 AS p_blend
    FROM scores WHERE p_main + p_a + p_b + p_c IS NOT NULL),
models AS (SELECT unnest(['main', 'net', 'a', 'b', 'c']) AS model),
model_scores AS (
    SELECT name[3:] AS model, holdout, label, scored_at, score
    FROM (UNPIVOT scores ON p_main, p_net, p_a, p_b, p_c INTO NAME name VALUE score)
    WHERE label IN (0, 1))"""


def confusion_counts_sql(prediction_expr: str) -> str:
    """Return SQL aggregates for the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    return f"""
    count(*) FILTER (label = 1 AND {prediction_expr}) AS tp, count(*) FILTER (label = 0 AND {prediction_expr}) AS fp,
    count(*) FILTER (label = 1 AND NOT {prediction_expr}) AS fn, count(*) FILTER (label = 0 AND NOT {prediction_expr}) AS tn"""


def roc_auc_sql(source_table: str, group_keys: str) -> str:
    """Return a subquery that computes ``roc_auc`` over all positive-negative pairs in each group with both classes."""
    return f"""(
    SELECT {group_keys}, avg((sign(fraud.score - clean.score) + 1) / 2) AS roc_auc
    FROM {source_table} fraud JOIN {source_table} clean USING ({group_keys})
    WHERE fraud.label = 1 AND clean.label = 0 GROUP BY ALL)"""


def stored_recall(model: str) -> str:
    """Return a subquery for a model's latest valid stored recall."""
    return f"""(
    SELECT recall FROM stored_metrics WHERE model = '{model}' AND recall BETWEEN 0 AND 1
    ORDER BY saved_at DESC, metric_id DESC LIMIT 1)"""


F1 = f"{safe_divide_sql('2 * tp', '2 * tp + fn + fp')} AS f1"
F2 = f"{safe_divide_sql('5 * tp', '5 * tp + 4 * fn + fp')} AS f2"
PRECISION = f"{safe_divide_sql('tp', 'tp + fp')} AS precision"
RECALL = f"{safe_divide_sql('tp', 'tp + fn')} AS recall"
RATES = f"{safe_divide_sql('tp', 'tp + fn')} AS fraud_catch_rate, {safe_divide_sql('fp', 'fp + tn')} AS false_positive_rate"
EVALUATION_METRICS = f"roc_auc, {F1}, {F2}, {PRECISION}, {RECALL}, {RATES}"
