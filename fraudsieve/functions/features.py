"""SQL definitions of the derived features. A flag is 0 when its condition evaluates to null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions.parsing import read_time

# Derived from trans_datetime. The week starts on Monday (day 0).
TEMPORAL_FEATURES = {
    "hour": "hour(trans_datetime)",
    "day_of_week": "weekday(trans_datetime)",
    "day_of_month": "day(trans_datetime)",
    "month": "month(trans_datetime)",
    "is_weekend": "if(weekday(trans_datetime) >= 5, 1, 0)",
    "time_of_day": """CASE
        WHEN hour(trans_datetime) <= 6 THEN 'night'
        WHEN hour(trans_datetime) <= 12 THEN 'morning'
        WHEN hour(trans_datetime) <= 18 THEN 'afternoon'
        WHEN hour(trans_datetime) <= 23 THEN 'evening' END""",
    "is_suspicious_hour": "if(hour(trans_datetime) <= 5, 1, 0)",
}

# Derived from amount, which must be finite or null. Bucket upper bounds are inclusive.
AMOUNT = {
    "amount_log": "log1p(amount)",
    "amount_category": """CASE
        WHEN amount <= 0 THEN NULL
        WHEN amount <= 1000 THEN 'very_small'
        WHEN amount <= 5000 THEN 'small'
        WHEN amount <= 20000 THEN 'medium'
        WHEN amount <= 50000 THEN 'large'
        WHEN amount > 50000 THEN 'very_large' END""",
    "is_round_amount": "if(amount % 10000 = 0, 1, 0)",
    "is_round_1000": "if(amount % 1000 = 0, 1, 0)",
}

# Derived from client statistics only.
RECIPIENT_DIVERSITY_FEATURES = {
    "recipient_frequency_ratio": "1D / (client_unique_recipients + 1)"
}

# Derived from the amount and client statistics. The 1e-6 tolerance prevents floating-point error from
# flagging a client who always pays the same amount.
AMOUNT_DEVIATION = "(amount - client_amount_mean) / (client_amount_std + 1)"
CLIENT_FEATURES = {
    **RECIPIENT_DIVERSITY_FEATURES,
    "amount_deviation_from_mean": AMOUNT_DEVIATION,
    "is_unusual_amount": "if(amount - (client_amount_mean + 2 * client_amount_std) > 1e-6, 1, 0)",
}

# Derived from recipient statistics.
RECIPIENT_FEATURES = {"is_rare_recipient": "if(recipient_popularity <= 2, 1, 0)"}

# Derived from the same-day login pattern and the client's activity.
BEHAVIOUR_FEATURES = {
    "login_spike": "if(freq_change_7d_vs_mean > 2, 1, 0)",
    "login_drop": "if(freq_change_7d_vs_mean < -0.5, 1, 0)",
    "device_changed_recently": "if(monthly_phone_model_changes > 1, 1, 0)",
    "os_changed_recently": "if(monthly_os_changes > 1, 1, 0)",
    "high_burstiness": "if(burstiness_login_interval > 0.5, 1, 0)",
    "low_activity": "if(logins_last_7_days = 0 OR logins_last_30_days <= 5, 1, 0)",
    "login_to_trans_ratio": "logins_last_7_days / (client_trans_count + 1)",
}

# Candidate transaction timestamp columns in priority order: typed, cleaned string, raw string.
TIMESTAMP_SOURCE_COLUMNS = ("trans_datetime", "transdatetime_clean", "transdatetime")


def add_derived_columns(df: DataFrame, definitions: Mapping[str, str]) -> DataFrame:
    """Add columns from a mapping of column names to SQL expressions, such as those above."""
    return df.withColumns({name: F.expr(sql) for name, sql in definitions.items()})


def transaction_time(df: DataFrame) -> Column:
    """Return the transaction timestamp from the highest-priority column, preferring timestamps to strings."""
    dtypes = dict(df.dtypes)
    for column in TIMESTAMP_SOURCE_COLUMNS:
        if dtypes.get(column) in ("timestamp", "timestamp_ntz"):
            return F.col(column).cast("timestamp_ntz")
    for column in TIMESTAMP_SOURCE_COLUMNS:
        if dtypes.get(column) == "string":
            return read_time(column)
    raise ValueError(
        f"no transaction time: expected one of the columns {', '.join(TIMESTAMP_SOURCE_COLUMNS)}"
    )
