"""Statistics for the two parties to a transfer: the paying client and the recipient.

They are aggregated and joined back rather than computed over a window, so the rows of a hot
key never all end up in one task. ``amount`` must be finite or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.columns import EXPORT_KEY, ROW_KEY
from fraudsieve.functions.parsing import finite_or_null
from fraudsieve.operators.joins import (
    HotKeys,
    Lookup,
    get_salt_column_name,
    has_small_input_files,
)
from fraudsieve.storage.folder import Folder

CLIENT_KEY = "cst_dim_id"
RECIPIENT_KEY = "direction"

CLIENT_COUNTS = (
    "client_amount_count",
    "client_trans_count",
    "client_unique_recipients",
)
CLIENT_STATISTICS = (
    "client_amount_mean",
    "client_amount_std",
    "client_amount_min",
    "client_amount_max",
    *CLIENT_COUNTS,
)
RECIPIENT_STATISTICS = ("recipient_popularity", "recipient_avg_amount")


def client_aggregates() -> list[Column]:
    """Return aggregates for all client statistics except the distinct recipient count."""
    return [
        finite_or_null(F.avg("amount")).alias("client_amount_mean"),
        finite_or_null(F.stddev_samp("amount")).alias("client_amount_std"),
        F.min("amount").alias("client_amount_min"),
        F.max("amount").alias("client_amount_max"),
        F.count("amount").alias("client_amount_count"),
        F.count("*").alias("client_trans_count"),
    ]


def client_statistics(rows: DataFrame) -> DataFrame:
    """Compute one row of statistics per client.

    Spark counts distinct recipients by shuffling on client and recipient, with all partial aggregates, and
    then on client. In a large table, only hot clients use that plan. All other rows are shuffled once,
    without aggregation buffers, or not at all if the table is bucketed by client.
    """

    def aggregate_by_client(df: DataFrame, *salt_columns: str) -> DataFrame:
        recipient_count = F.count_distinct(RECIPIENT_KEY).alias(
            "client_unique_recipients"
        )
        return (
            df.groupBy(CLIENT_KEY, *salt_columns)
            .agg(*client_aggregates(), recipient_count)
            .drop(*salt_columns)
        )

    rows, salt_column = rows.filter(F.isnotnull(CLIENT_KEY)), get_salt_column_name(
        [CLIENT_KEY]
    )
    if salt_column in rows.columns:
        return aggregate_by_client(
            rows.filter(f"{salt_column} = 0"), salt_column
        ).union(aggregate_by_client(rows.filter(f"{salt_column} > 0")))
    row_id = [name for name in (*ROW_KEY, *EXPORT_KEY) if name in rows.columns]
    if not row_id or has_small_input_files(rows):
        return aggregate_by_client(rows)
    salted = HotKeys.find(rows, [CLIENT_KEY], row_id).spread(rows, row_id, "_salt")
    non_hot_rows = (
        salted.filter("_salt = 0")
        .select(CLIENT_KEY, RECIPIENT_KEY, "amount")
        .repartition(CLIENT_KEY)
    )
    return aggregate_by_client(non_hot_rows).union(
        aggregate_by_client(salted.filter("_salt > 0"))
    )


def recipient_statistics(rows: DataFrame) -> DataFrame:
    """Compute the row count and mean amount for each recipient."""
    return aggregate_by_recipient(
        rows,
        F.count("*").alias("recipient_popularity"),
        finite_or_null(F.avg("amount")).alias("recipient_avg_amount"),
    )


def aggregate_by_recipient(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by recipient, excluding null recipients. An empty string is a valid recipient."""
    return (
        rows.filter(F.isnotnull(RECIPIENT_KEY)).groupBy(RECIPIENT_KEY).agg(*aggregates)
    )


def label_count_aggregates() -> list[Column]:
    """Return aggregates that count labelled rows and fraud rows."""
    return [
        F.expr("count_if(target IN (0, 1)) AS labelled_rows"),
        F.expr("count_if(target = 1) AS fraud_rows"),
    ]


def fit_client_statistics(rows: DataFrame, folder: Folder) -> Lookup:
    """Compute and save client statistics, and return a lookup backed by the saved table."""
    table = folder.write_table("clients", client_statistics(rows))
    return Lookup.measure(table, CLIENT_KEY, frequency="client_trans_count")


def fit_recipient_statistics(rows: DataFrame, folder: Folder) -> Lookup:
    """Compute and save recipient statistics, and return a lookup backed by the saved table."""
    table = folder.write_table("recipients", recipient_statistics(rows))
    return Lookup.measure(table, RECIPIENT_KEY, frequency="recipient_popularity")


def load_client_statistics(folder: Folder) -> Lookup:
    """Load the statistics saved by ``fit_client_statistics``."""
    return Lookup.measure(
        folder.read_table("clients"), CLIENT_KEY, frequency="client_trans_count"
    )


def load_recipient_statistics(folder: Folder) -> Lookup:
    """Load the statistics saved by ``fit_recipient_statistics``."""
    return Lookup.measure(
        folder.read_table("recipients"), RECIPIENT_KEY, frequency="recipient_popularity"
    )


def fill_unseen_party_counts(rows: DataFrame) -> DataFrame:
    """Fill counts with 0 for unseen clients and recipients. Counts stay null where the party key is null."""
    key_by_count_column = dict.fromkeys(CLIENT_COUNTS, CLIENT_KEY) | {
        "recipient_popularity": RECIPIENT_KEY
    }
    return rows.withColumns(
        {
            name: F.expr(f"if({key} IS NULL, NULL, nvl({name}, 0))")
            for name, key in key_by_count_column.items()
        }
    )
