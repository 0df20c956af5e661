"""Schemas and readers for the input tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "transfers": """
        txn_id bigint, cst_dim_id bigint, transdate string, transdatetime string, amount double,
        direction string, target int""",
    "login_patterns": """
        profile_id bigint, cst_dim_id bigint, transdate string,
        last_phone_model_categorical string, last_os_categorical string,
        logins_last_7_days bigint, logins_last_30_days bigint,
        login_frequency_7d double, login_frequency_30d double,
        freq_change_7d_vs_mean double, logins_7d_over_30d_ratio double,
        avg_login_interval_30d double, std_login_interval_30d double,
        monthly_phone_model_changes string, monthly_os_changes string,
        burstiness_login_interval double""",
    "export_files": """
        file_id bigint, file_name string, feed string, delivered_at timestamp_ntz,
        content binary""",
    "holdout_scores": """
        txn_id bigint, holdout string, label int, p_main double, p_net double,
        p_a double, p_b double, p_c double, scored_at timestamp_ntz""",
    "case_lookups": "lookup_id bigint, typed_text string",
    "saved_trees": """
        tree_id bigint, model string, round_no int,
        splits array<struct<feature: string, border: double>>,
        leaf_values array<double>, leaf_weights array<double>""",
    "saved_net_inputs": "input_id bigint, input_no int, feature string, mean double, deviation double",
    "saved_net_units": """
        unit_id bigint, layer_no int, unit_no int, weights array<double>, bias double, gain double,
        shift double""",
    "stored_metrics": """
        metric_id bigint, model string, saved_at timestamp_ntz, roc_auc double, f1 double,
        f2 double, precision double, recall double, fraud_catch_rate double,
        false_positive_rate double""",
    "feature_lines": "line_no bigint, line_text string",
}

# Approximate input size, in bytes, of each streaming micro-batch.
MICRO_BATCH_SETTING = "spark.fraudsieve.microBatchBytes"
MICRO_BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_validated(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the declared columns of ``table_name`` from ``path``. Raise ``ValueError`` if any are missing."""
    df = spark.read.parquet(path)
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    require_columns(df, columns, f"{table_name} at {path}")
    return df.selectExpr(*columns)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    batch_bytes = spark.conf.get(MICRO_BATCH_SETTING, str(MICRO_BATCH_BYTES))
    # The file source treats a plain path as a directory, so use a glob to also match a single file.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(table_path(escaped_dir, f"{{{table_name}}}"))


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    actual_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"{description} lacks required columns: {', '.join(missing_columns)}"
        )
