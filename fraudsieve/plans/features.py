"""Jobs that join the raw tables and derive features from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.columns import (
    CATEGORY_COLUMNS,
    DEVICE_COLUMNS,
    FEATURES,
    MEASURE_COLUMNS,
    PATTERN_VALUE_COLUMNS,
    ROW_KEY,
)
from fraudsieve.functions.features import (
    AMOUNT,
    AMOUNT_DEVIATION,
    BEHAVIOUR_FEATURES,
    CLIENT_FEATURES,
    RECIPIENT_FEATURES,
    TEMPORAL_FEATURES,
    add_derived_columns,
    transaction_time,
)
from fraudsieve.functions.vectors import vector
from fraudsieve.operators import parties
from fraudsieve.operators.encoding import CategoryCodes, leave_one_out_fraud_rate
from fraudsieve.operators.feature_table import FEATURE_LIST_FILE, add_row_features
from fraudsieve.operators.history import point_in_time_statistics
from fraudsieve.operators.imputation import impute_nulls, fit_fill_values
from fraudsieve.operators.joins import Lookup, join_lookups
from fraudsieve.operators.parties import (
    CLIENT_KEY,
    CLIENT_STATISTICS,
    RECIPIENT_KEY,
    RECIPIENT_STATISTICS,
)
from fraudsieve.operators.splitting import with_logged_holdout
from fraudsieve.plans.inputs import (
    feature_rows,
    merged_rows,
    read_score_log,
    read_transfers,
)
from fraudsieve.plans.stages import Stages
from fraudsieve.session import collect_at_most, run_concurrently, log
from fraudsieve.sources.tables import read_table
from fraudsieve.storage.scratch import checkpointed, output_folder, materialize

MAX_LIST_LINES = 100_000


def merge_transactions_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Left-join transfers to login patterns on client and date, then save the result and export it as CSV.

    A transfer produces one row per matching pattern, or a single row if there is no match.
    """
    stages = Stages.over(spark, data_dir, output)
    merged_df = stages.merged.read_table("table")
    with stages.output.publish("merged_csv") as folder:
        folder.write_csv("csv", merged_df)
    return merged_df


def build_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the feature table: 45 features per merged row, with nulls imputed using exact medians."""
    return Stages.over(spark, data_dir, output).features.read_table("table")


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hour, calendar, weekend and night-time features from each transfer's timestamp string."""
    transfers_df = read_transfers(spark, data_dir)
    timestamps_df = transfers_df.select(
        "txn_id", transaction_time(transfers_df).alias("trans_datetime")
    )
    log.info(
        "%d transfers have an unreadable time",
        timestamps_df.filter("trans_datetime IS NULL").count(),
    )
    return add_derived_columns(timestamps_df, TEMPORAL_FEATURES)


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the log amount, amount bucket and round-amount flags for each transfer."""
    return add_derived_columns(
        read_transfers(spark, data_dir).select("txn_id", "amount"), AMOUNT
    )


def client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join client statistics to each transfer and flag amounts that are unusual for that client."""
    transfers_df = read_transfers(spark, data_dir)
    client_lookup = Lookup.measure(
        checkpointed(parties.client_statistics(transfers_df)), CLIENT_KEY
    )
    return add_derived_columns(
        join_lookups(transfers_df, client_lookup), CLIENT_FEATURES
    ).select("txn_id", CLIENT_KEY, *CLIENT_STATISTICS, *CLIENT_FEATURES)


def recipient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the recipient's popularity, mean amount and rarity flag to each transfer."""
    transfers_df = read_transfers(spark, data_dir)
    recipient_lookup = Lookup.measure(
        checkpointed(parties.recipient_statistics(transfers_df)), RECIPIENT_KEY
    )
    features_df = add_derived_columns(
        join_lookups(transfers_df, recipient_lookup), RECIPIENT_FEATURES
    )
    return features_df.select(
        "txn_id", RECIPIENT_KEY, *RECIPIENT_STATISTICS, *RECIPIENT_FEATURES
    )


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag login spikes and drops, device changes, burstiness and low activity on the transfer date."""
    unused_columns = (
        "trans_date",
        "trans_datetime",
        "amount",
        "direction",
        "target",
        *DEVICE_COLUMNS,
    )
    merged_df = checkpointed(merged_rows(spark, data_dir).drop(*unused_columns))
    client_counts_df = checkpointed(
        merged_df.groupBy(CLIENT_KEY).agg(F.count("*").alias("client_trans_count"))
    )
    joined_df = join_lookups(
        merged_df, Lookup.measure(client_counts_df, CLIENT_KEY), row_id=ROW_KEY
    )
    return add_derived_columns(joined_df, BEHAVIOUR_FEATURES).select(
        *ROW_KEY, *BEHAVIOUR_FEATURES
    )


def category_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save label encodings for phone model, OS, time of day and amount bucket."""
    df = add_row_features(merged_rows(spark, data_dir))
    with output_folder(spark, output).publish("category_codes") as folder:
        return CategoryCodes.fit(df, CATEGORY_COLUMNS, folder).table


def recipient_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode recipients by leave-one-out fraud rate, excluding holdout labels to avoid leakage."""
    df = with_logged_holdout(
        read_transfers(spark, data_dir), read_score_log(spark, data_dir)
    )
    df = checkpointed(df.select("txn_id", "is_train", "direction", "target"))
    return leave_one_out_fraud_rate(df).drop("direction", "target")


def train_fitted_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit client and recipient statistics on the training set and apply them to the holdout transfers."""
    df = with_logged_holdout(
        read_transfers(spark, data_dir), read_score_log(spark, data_dir)
    )
    df = checkpointed(
        df.select("txn_id", CLIENT_KEY, RECIPIENT_KEY, "amount", "holdout", "is_train")
    )
    with output_folder(spark, output).publish("train_statistics") as folder:
        lookups = run_concurrently(
            spark,
            lambda: parties.fit_client_statistics(df.filter("is_train"), folder),
            lambda: parties.fit_recipient_statistics(df.filter("is_train"), folder),
        )
    holdout_df = join_lookups(df.filter("holdout IS NOT NULL"), *lookups)
    return holdout_df.fillna(
        0, [*parties.CLIENT_COUNTS, "recipient_popularity"]
    ).selectExpr(
        "txn_id",
        *CLIENT_STATISTICS,
        f"{AMOUNT_DEVIATION} AS amount_deviation_from_mean",
        *RECIPIENT_STATISTICS,
    )


def encode_with_train_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save label encodings on the training set, then encode holdout rows. Unseen categories map to -1."""
    df = with_logged_holdout(
        add_row_features(merged_rows(spark, data_dir)), read_score_log(spark, data_dir)
    )
    df = checkpointed(df.select(*ROW_KEY, *CATEGORY_COLUMNS, "holdout", "is_train"))
    with output_folder(spark, output).publish("train_codes") as folder:
        encoder = CategoryCodes.fit(df.filter("is_train"), CATEGORY_COLUMNS, folder)
    encoded_df = encoder.encode(df.filter("holdout IS NOT NULL"), ROW_KEY)
    return encoded_df.select(
        *ROW_KEY, *(f"{column}_encoded" for column in CATEGORY_COLUMNS)
    )


def impute_with_train_medians(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute nulls in the merged table with training-set medians (numeric) and modes (categorical)."""
    df = with_logged_holdout(
        merged_rows(spark, data_dir), read_score_log(spark, data_dir)
    )
    df = materialize(df.select(*ROW_KEY, "is_train", "amount", *PATTERN_VALUE_COLUMNS))
    fill_values = fit_fill_values(
        df.filter("is_train"), ["amount", *MEASURE_COLUMNS], DEVICE_COLUMNS
    )
    with output_folder(spark, output).publish("fill_values") as folder:
        folder.write_json("fill_values.json", fill_values)
    return impute_nulls(df, fill_values)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time client and recipient statistics for each transfer, using only earlier transfers."""
    transfers_df = read_transfers(spark, data_dir)
    return point_in_time_statistics(
        transfers_df.withColumn("trans_datetime", transaction_time(transfers_df))
    )


def project_feature_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble each row's feature vector in the order of a hand-edited feature list, skipping unknown names."""
    features_df = feature_rows(spark, data_dir, output)
    lines = sorted(
        collect_at_most(
            read_table(spark, data_dir, "feature_lines").dropna(),
            MAX_LIST_LINES,
            "lines",
        )
    )
    requested_features = dict.fromkeys(
        name for _, text in lines if (name := text.strip())
    )
    valid_features = [name for name in requested_features if name in FEATURES]
    with output_folder(spark, output).publish("feature_list") as folder:
        folder.write_lines(FEATURE_LIST_FILE, valid_features)
        folder.report(
            "unknown_names",
            [name for name in requested_features if name not in FEATURES],
        )
    return features_df.select(
        *ROW_KEY,
        F.lit(len(valid_features)).alias("n_features"),
        vector(valid_features).alias("feature_values"),
    )
