"""Exploratory analysis of the raw tables: row counts, missing values, class balance and fraud indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.columns import DEVICE_COLUMNS, MEASURE_COLUMNS
from fraudsieve.functions.metrics import metrics
from fraudsieve.functions.parsing import finite_or_null, read_date, cast_numeric_columns
from fraudsieve.functions.scores import is_labelled
from fraudsieve.operators import profiling
from fraudsieve.operators.merge import compute_coverage_by_class, find_duplicate_keys
from fraudsieve.operators.ordering import add_row_numbers, top_n
from fraudsieve.operators.parties import aggregate_by_recipient, label_count_aggregates
from fraudsieve.operators.quantiles import medians, quantiles
from fraudsieve.plans.inputs import merged_rows, read_transfers
from fraudsieve.session import create_small_dataframe
from fraudsieve.sources.tables import read_table
from fraudsieve.storage.scratch import checkpointed

# 2**14 HyperLogLog registers give a standard error of 0.8%, a sixth of the documented 5% tolerance.
SKETCH_REGISTER_BITS = 14


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the transfers in one row: size, class imbalance, amounts, date range, clients and recipients."""
    return build_transfer_profile(read_table(spark, data_dir, "transfers"))


def build_transfer_profile(transfers: DataFrame) -> DataFrame:
    """Build a single-row profile of the raw transfers."""
    parsed_df = transfers.withColumns(
        {"amount": finite_or_null("amount"), "day": read_date("transdate")}
    )
    clean_count_sql = "count_if(target = 0)"
    fraud_count_sql = "count_if(target = 1)"
    return parsed_df.agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"{clean_count_sql} AS clean_rows"),
        F.expr(f"{fraud_count_sql} AS fraud_rows"),
        F.expr(
            f"try_divide({fraud_count_sql}, {clean_count_sql} + {fraud_count_sql}) AS fraud_rate"
        ),
        F.expr(
            f"({clean_count_sql} + {fraud_count_sql}) DIV nullif({fraud_count_sql}, 0) AS imbalance"
        ),
        *profiling.describe(parsed_df, "amount"),
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
        F.expr("datediff(max(day), min(day)) AS span_days"),
        F.expr("count(DISTINCT cst_dim_id) AS n_clients"),
        F.expr("try_divide(count(*), count(DISTINCT cst_dim_id)) AS rows_per_client"),
        F.expr("count(DISTINCT cst_dim_id) FILTER (WHERE target = 1) AS fraud_clients"),
        F.expr("count(DISTINCT direction) AS n_recipients"),
    )


def profile_login_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the login patterns in one row: size, missing values, device cardinality and login activity."""
    return build_pattern_profile(read_table(spark, data_dir, "login_patterns"))


def build_pattern_profile(patterns_df: DataFrame) -> DataFrame:
    """Build a single-row profile of the raw login patterns."""
    values_df = patterns_df.drop("profile_id")
    phone_column, os_column = DEVICE_COLUMNS
    return values_df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(values_df.columns)).alias("n_columns"),
        F.lit(len(profiling.numeric_columns(values_df))).alias("numeric_columns"),
        sum(profiling.missing_counts(values_df).values()).alias("missing_cells"),
        F.count_distinct(phone_column).alias("phone_models"),
        F.count_distinct(os_column).alias("os_versions"),
        F.avg("logins_last_7_days").alias("logins_7d_avg"),
        F.avg("logins_last_30_days").alias("logins_30d_avg"),
        F.max("logins_last_30_days").alias("logins_30d_max"),
    )


def missing_values_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values per column in both raw tables, omitting columns with none."""
    transfers_missing_df, patterns_missing_df = (
        profiling.missing_by_column(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("transfers", "login_patterns")
    )
    return transfers_missing_df.union(patterns_missing_df)


def accuracy_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline metrics for constant classifiers that always predict clean or always predict fraud."""
    counts_df = read_transfers(spark, data_dir).selectExpr(
        "count_if(target = 0) AS clean", "count_if(target = 1) AS fraud"
    )
    confusion_df = counts_df.selectExpr(
        "stack(2, 0, 0L, 0L, fraud, clean, 1, fraud, clean, 0L, 0L) AS (always_predict, tp, fp, fn, tn)"
    )
    return confusion_df.select(
        "always_predict",
        F.expr("tp + tn AS class_rows"),
        F.expr("tp + fp + fn + tn AS labelled_rows"),
        *metrics("accuracy", "precision", "recall", "f2"),
    )


def amount_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics for clean and fraudulent transfers."""
    labelled_df = read_transfers(spark, data_dir).filter(is_labelled())
    clean_median, fraud_median = medians(
        labelled_df, [f"if(target = {t}, amount, NULL)" for t in (0, 1)]
    ).values()
    return labelled_df.groupBy("target").agg(
        F.count("*").alias("n_rows"),
        F.count("amount").alias("amount_count"),
        F.avg("amount").alias("amount_mean"),
        F.when(F.col("target") == 1, fraud_median)
        .otherwise(clean_median)
        .cast("double")
        .alias("amount_median"),
        F.stddev_samp("amount").alias("amount_std"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
    )


def top_phone_models_and_systems(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List the most frequent phone models and operating systems."""
    return profiling.most_frequent(
        read_table(spark, data_dir, "login_patterns"), DEVICE_COLUMNS, count
    )


def pattern_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per class, the transfers that match a login pattern and the rows the join produces."""
    patterns_df = read_table(spark, data_dir, "login_patterns")
    return compute_coverage_by_class(read_transfers(spark, data_dir), patterns_df)


def repeated_pattern_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (client, day) keys in login patterns; ``versions`` distinguishes exact duplicates from updates."""
    return find_duplicate_keys(
        read_transfers(spark, data_dir), read_table(spark, data_dir, "login_patterns")
    )


def amount_histogram_by_class(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Build a histogram of amounts for each class, with bin edges spanning that class's range."""
    labelled_df = merged_rows(spark, data_dir).filter(is_labelled())
    return profiling.class_histogram(labelled_df, "amount", bins, shared_edges=False)


def phone_change_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Build a histogram of monthly phone model changes, with bin edges shared by both classes."""
    labelled_df = merged_rows(spark, data_dir).filter(is_labelled())
    return (
        profiling.class_histogram(
            labelled_df, "monthly_phone_model_changes", bins, shared_edges=True
        )
        .groupBy("bin_no", "lower_edge", "upper_edge")
        .agg(
            F.expr("sum(if(target = 0, n_rows, 0)) AS clean_rows"),
            F.expr("sum(if(target = 1, n_rows, 0)) AS fraud_rows"),
        )
    )


def login_boxplots_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of weekly and monthly login counts for each class."""
    labelled_df = merged_rows(spark, data_dir).filter(is_labelled())
    return profiling.class_boxplots(
        labelled_df, ["logins_last_7_days", "logins_last_30_days"]
    )


def top_label_correlations(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the numeric source columns by absolute correlation with the label; the label itself ranks first."""
    labelled_df = merged_rows(spark, data_dir).filter(is_labelled())
    correlations_df = profiling.label_correlations(
        labelled_df, ["cst_dim_id", "amount", *MEASURE_COLUMNS, "target"]
    )
    correlations_df = correlations_df.withColumn(
        "abs_correlation", F.abs("correlation")
    )
    ranked_df = top_n(
        correlations_df,
        count,
        "correlation_rank",
        F.round("abs_correlation", 9).desc(),
        "column_name",
    )
    return ranked_df.select(
        "column_name", "correlation_rank", "n_rows", "correlation", "abs_correlation"
    )


def audit_target_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the target leakage from a recipient fraud rate that includes the row's own label.

    All rows of a recipient share the same rate, so row-level statistics are computed from
    per-recipient aggregates, weighted by row count.
    """
    counts_df = aggregate_by_recipient(
        read_transfers(spark, data_dir).filter(is_labelled()), *label_count_aggregates()
    )
    rates_df = checkpointed(
        counts_df.selectExpr(
            "labelled_rows AS n", "fraud_rows", "fraud_rows / labelled_rows AS rate"
        )
    )
    mean_rate = rates_df.selectExpr("nvl(sum(fraud_rows) / sum(n), 0D)").collect()[0][0]
    rate_sum_squares = (
        f"if(min(rate) = max(rate), 0, sum(n * pow(rate - {mean_rate!r}D, 2)))"
    )
    # The covariance between the per-group label mean and the label equals the variance of that mean.
    label_sum_squares = f"sum(fraud_rows) * (1 - {mean_rate!r}D)"
    rate_predicates = {"zero": "rate = 0", "positive": "rate > 0", "one": "rate = 1"}
    return rates_df.agg(
        F.expr("nvl(sum(n), 0) AS n_rows"),
        F.expr("count(*) AS n_recipients"),
        F.expr("nvl(sum(fraud_rows), 0) AS fraud_rows"),
        F.expr("sum(fraud_rows) / sum(n) AS rate_mean"),
        F.expr(f"sqrt(try_divide({rate_sum_squares}, sum(n) - 1)) AS rate_std"),
        F.expr("min(rate) AS rate_min"),
        *profiling.quartile_columns(
            quantiles(rates_df, ["rate"], weight="n")["rate"], "rate_"
        ),
        F.expr("max(rate) AS rate_max"),
        *(
            F.expr(f"nvl(sum(if({predicate}, n, 0)), 0) AS rows_{name}")
            for name, predicate in rate_predicates.items()
        ),
        *(
            F.expr(f"count_if({predicate}) AS recipients_{name}")
            for name, predicate in rate_predicates.items()
        ),
        F.expr(
            f"sqrt(try_divide(nullif({rate_sum_squares}, 0), {label_sum_squares})) AS label_correlation"
        ),
    )


def fraud_recipient_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every fraud recipient with its transfer count and fraud rate, ranked by first fraudulent ``txn_id``."""
    recipients_df = aggregate_by_recipient(
        read_transfers(spark, data_dir),
        F.expr("min(if(target = 1, txn_id, NULL)) AS first_fraud_txn_id"),
        F.count("*").alias("n_rows"),
        *label_count_aggregates(),
    )
    return add_row_numbers(
        recipients_df.filter("fraud_rows > 0"), "encounter_rank", ["first_fraud_txn_id"]
    ).select(
        *(
            "direction",
            "encounter_rank",
            "first_fraud_txn_id",
            "n_rows",
            "labelled_rows",
            "fraud_rows",
        ),
        F.expr("fraud_rows / labelled_rows AS fraud_rate"),
    )


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the amount and all login measures in one pass, within 0.001 relative rank error."""
    patterns_df = cast_numeric_columns(
        read_table(spark, data_dir, "login_patterns"), MEASURE_COLUMNS
    )
    amount_quartiles_df = profiling.sketch_quartiles(
        read_transfers(spark, data_dir), ["amount"]
    )
    return amount_quartiles_df.union(
        profiling.sketch_quartiles(patterns_df, MEASURE_COLUMNS)
    )


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients, fraud clients and recipients per month and overall, within 5%.

    The monthly HyperLogLog sketches are merged for the overall row, so the transfers are scanned only once.
    """
    sketch_inputs = {
        "n_clients": "cst_dim_id",
        "fraud_clients": "if(target = 1, cst_dim_id, NULL)",
        # Hash the value because the sketch ignores empty strings, which are valid recipients.
        "n_recipients": "nvl2(direction, xxhash64(direction), NULL)",
    }
    month = F.coalesce(
        read_date("transdate").cast("string").substr(1, 7), F.lit("unknown")
    )
    monthly_df = (
        read_transfers(spark, data_dir)
        .groupBy(month.alias("period"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(F.expr(v), SKETCH_REGISTER_BITS).alias(k)
                for k, v in sketch_inputs.items()
            ),
        )
        .withColumn("period", F.expr("explode(array(period, 'all'))"))
    )
    # The estimate of an unmerged sketch depends on input order. Union each sketch with itself
    # so that every estimate depends only on the set of values.
    merged_sketches = {
        name: F.hll_union_agg(F.hll_union(name, name)) for name in sketch_inputs
    }
    return (
        monthly_df.unionByName(
            create_small_dataframe(spark, [("all",)], "period string"),
            allowMissingColumns=True,
        )
        .groupBy("period")
        .agg(
            F.expr("nvl(sum(n_rows), 0) AS n_rows"),
            *(
                F.hll_sketch_estimate(sketch).alias(name)
                for name, sketch in merged_sketches.items()
            ),
        )
    )
