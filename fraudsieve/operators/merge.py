"""Join each client's daily login pattern to their transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.columns import MEASURE_COLUMNS, PATTERN_VALUE_COLUMNS, ROW_KEY
from fraudsieve.functions.features import transaction_time
from fraudsieve.functions.parsing import (
    finite_or_null,
    read_date,
    read_time,
    cast_numeric_columns,
    remove_quotes,
)
from fraudsieve.operators.joins import (
    BucketLayout,
    has_small_input_files,
    salted_left_join,
)
from fraudsieve.storage.scratch import materialize

# The join key is the client id and the raw date string with quotes removed. Null keys never match.
DAY_KEY = ("cst_dim_id", "day_text")


def add_day_key(rows: DataFrame) -> DataFrame:
    """Replace ``transdate`` in raw transfers or patterns with the join key ``day_text``."""
    return rows.withColumn("day_text", remove_quotes("transdate")).drop("transdate")


def join_patterns(
    transfers: DataFrame, patterns: DataFrame, buckets: BucketLayout | None = None
) -> DataFrame:
    """Left-join raw transfers with patterns on ``DAY_KEY``. Both inputs must have ``day_text``."""
    return salted_left_join(
        transfers, patterns, DAY_KEY, ["txn_id"], ["profile_id"], buckets
    )


def cast_merged_columns(joined: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast joined raw rows to the merged table's schema, followed by ``extra_columns``."""
    return cast_numeric_columns(joined, MEASURE_COLUMNS).select(
        *ROW_KEY,
        "cst_dim_id",
        read_date("day_text").alias("trans_date"),
        transaction_time(joined.select("transdatetime")).alias("trans_datetime"),
        finite_or_null("amount").alias("amount"),
        "direction",
        "target",
        *PATTERN_VALUE_COLUMNS,
        *extra_columns,
    )


def merge(
    transfers: DataFrame,
    patterns: DataFrame,
    *extra_columns: str,
    buckets: BucketLayout | None = None,
) -> DataFrame:
    """Build the merged table: one row per transfer and matching pattern, plus one per unmatched transfer.

    With ``buckets``, the result is partitioned and ready to be stored in that layout.
    """
    if not (has_small_input_files(transfers) and has_small_input_files(patterns)):
        # Parse before joining: timestamps and numbers take less space than strings in the shuffle and sort.
        transfers = transfers.withColumn("transdatetime", read_time("transdatetime"))
        string_columns = [
            name
            for name, dtype in patterns.dtypes
            if name in MEASURE_COLUMNS and dtype == "string"
        ]
        patterns = cast_numeric_columns(patterns, string_columns)
    salt_columns = [] if buckets is None else [buckets.salt]
    return cast_merged_columns(
        join_patterns(add_day_key(transfers), add_day_key(patterns), buckets),
        *extra_columns,
        *salt_columns,
    )


def merge_and_store(
    transfers: DataFrame,
    patterns: DataFrame,
    *extra_columns: str,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Materialize the merged columns needed to build features, plus ``extra_columns``.

    A large table is bucketed by client, so joining client statistics doesn't shuffle it. If
    ``transfers`` is expensive to compute, pass its source as ``raw`` to plan the layout from that instead.
    """
    raw = transfers if raw is None else raw
    # Equal ids of different types hash differently, so they would land in different buckets.
    key_types_differ = (
        raw.schema["cst_dim_id"].dataType != patterns.schema["cst_dim_id"].dataType
    )
    if key_types_differ or (
        has_small_input_files(raw) and has_small_input_files(patterns)
    ):
        return materialize(
            merge(transfers, patterns, *extra_columns).drop("trans_date")
        )
    buckets = BucketLayout.for_join(
        raw, patterns, ["cst_dim_id"], ["txn_id"], ["profile_id"]
    )
    return buckets.store(
        merge(transfers, patterns, *extra_columns, buckets=buckets).drop("trans_date")
    )


def match_counts(pattern_id_column: str) -> list[Column]:
    """Return aggregates that count merged rows with and without a pattern."""
    return [
        F.count("*").alias("merged_rows"),
        F.count(pattern_id_column).alias("matched_rows"),
        F.count_if(F.isnull(pattern_id_column)).alias("unmatched_rows"),
    ]


def compute_coverage_by_class(transfers: DataFrame, patterns: DataFrame) -> DataFrame:
    """Compute join coverage per class from per-key counts, without running the join."""
    class_expr = (
        "CASE target WHEN 0 THEN 'clean' WHEN 1 THEN 'fraud' ELSE 'unlabelled' END"
    )
    classes = ["clean", "fraud", "unlabelled"]
    tagged_keys = add_day_key(transfers).selectExpr(*DAY_KEY, f"{class_expr} AS kind")
    tagged_keys = tagged_keys.union(
        add_day_key(patterns).selectExpr(*DAY_KEY, "'pattern'").dropna()
    )
    key_counts = tagged_keys.groupBy(*DAY_KEY).agg(
        *(
            F.expr(f"count_if(kind = '{kind}') AS {kind}")
            for kind in [*classes, "pattern"]
        )
    )
    metric_exprs = {
        "n_transfers": "n",
        "with_pattern": "if(pattern > 0, n, 0)",
        "without_pattern": "if(pattern = 0, n, 0)",
        "null_key": "if(cst_dim_id IS NULL OR day_text IS NULL, n, 0)",
        "several_patterns": "if(pattern > 1, n, 0)",
        "merged_rows": "n * greatest(pattern, 1)",
    }
    return (
        key_counts.unpivot([*DAY_KEY, "pattern"], classes, "class_name", "n")
        .filter("n > 0")
        .groupBy("class_name")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()))
    )


def find_duplicate_keys(transfers: DataFrame, patterns: DataFrame) -> DataFrame:
    """Find client-day keys with multiple patterns and count the extra rows each adds to the merged table."""
    duplicate_keys = (
        cast_numeric_columns(
            add_day_key(patterns).dropna(subset=DAY_KEY), MEASURE_COLUMNS
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("pattern_rows"),
            F.count_distinct(F.struct(*PATTERN_VALUE_COLUMNS)).alias("versions"),
            F.min("profile_id").alias("first_profile_id"),
            F.max("profile_id").alias("last_profile_id"),
        )
        .filter("pattern_rows > 1")
    )
    transfer_counts = (
        add_day_key(transfers).groupBy(*DAY_KEY).agg(F.count("*").alias("n_transfers"))
    )
    return (
        duplicate_keys.join(transfer_counts, list(DAY_KEY), "left")
        .fillna({"n_transfers": 0})
        .withColumn("extra_rows", F.expr("n_transfers * (pattern_rows - 1)"))
    )
