"""Column names shared across jobs."""

# Key of a merged row: one transfer joined to one login pattern. profile_id is null if no pattern matches.
ROW_KEY = ("txn_id", "profile_id")

# Equivalent key for rows merged directly from export files.
EXPORT_KEY = ("txn_file", "txn_line", "pattern_file", "pattern_line")

# Columns passed through with the features when present, but never used as model input.
NON_FEATURE_COLUMNS = (*ROW_KEY, *EXPORT_KEY, "cst_dim_id", "direction", "target")

# Login pattern value columns, in the order of the bank's export.
DEVICE_COLUMNS = ("last_phone_model_categorical", "last_os_categorical")
MEASURE_COLUMNS = (
    "logins_last_7_days",
    "logins_last_30_days",
    "login_frequency_7d",
    "login_frequency_30d",
    "freq_change_7d_vs_mean",
    "logins_7d_over_30d_ratio",
    "avg_login_interval_30d",
    "std_login_interval_30d",
    "monthly_phone_model_changes",
    "monthly_os_changes",
    "burstiness_login_interval",
)
PATTERN_VALUE_COLUMNS = (*DEVICE_COLUMNS, *MEASURE_COLUMNS)

# Categorical string columns that are encoded for model input.
CATEGORY_COLUMNS = (*DEVICE_COLUMNS, "time_of_day", "amount_category")

# The 45 model features, in model input order.
FEATURES = (
    "amount",
    "amount_log",
    "hour",
    "day_of_week",
    "day_of_month",
    "month",
    "is_weekend",
    "is_suspicious_hour",
    "is_round_amount",
    "is_round_1000",
    "client_amount_mean",
    "client_amount_std",
    "client_amount_min",
    "client_amount_max",
    "client_amount_count",
    "amount_deviation_from_mean",
    "is_unusual_amount",
    "client_trans_count",
    "client_unique_recipients",
    "recipient_frequency_ratio",
    "recipient_popularity",
    "recipient_avg_amount",
    "is_rare_recipient",
    *MEASURE_COLUMNS,
    "login_spike",
    "login_drop",
    "device_changed_recently",
    "os_changed_recently",
    "high_burstiness",
    "low_activity",
    "login_to_trans_ratio",
    *(f"{column}_encoded" for column in CATEGORY_COLUMNS),
)

# Model "m" logs its score in the column "p_m". The last three make up the tree blend.
BLEND_MEMBERS = ("a", "b", "c")
MODELS = ("main", "net", *BLEND_MEMBERS)
