"""Recipient statistics maintained through incremental loads of transfers."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudsieve.functions.features import RECIPIENT_FEATURES, add_derived_columns
from fraudsieve.functions.metrics import sum_counts
from fraudsieve.functions.parsing import finite_or_null
from fraudsieve.operators.parties import (
    RECIPIENT_KEY,
    aggregate_by_recipient,
    label_count_aggregates,
)
from fraudsieve.sources.tables import stream_table
from fraudsieve.storage.changelog import ChangeLog
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import output_folder
from fraudsieve.streaming.batches import process_available

# Split each micro-batch into this many loads to limit reprocessing after a failure.
LOADS_PER_BATCH = 3

TOTALS = """
    direction string, recipient_popularity bigint, amount_sum double, amount_count bigint,
    labelled_rows bigint, fraud_rows bigint"""


class RecipientTable:
    """Running totals per recipient, updated incrementally without rereading earlier loads."""

    def __init__(self, folder: Folder):
        schema = StructType.fromDDL(TOTALS)
        self._totals = ChangeLog(
            folder,
            schema,
            lambda df: aggregate_by_recipient(df, *sum_counts(*schema.names[1:])),
        )

    def applied_loads(self) -> list[str]:
        """Return the names of the loads already applied to the table."""
        return self._totals.applied()

    def apply_load(self, name: str, transfers: DataFrame) -> None:
        """Atomically add a load to the totals. Reapplying a load with the same name is a no-op."""
        totals_df = aggregate_by_recipient(
            transfers,
            F.count("*").alias("recipient_popularity"),
            F.sum(finite_or_null("amount")).alias("amount_sum"),
            F.count(finite_or_null("amount")).alias("amount_count"),
            *label_count_aggregates(),
        )
        self._totals.apply(name, totals_df)

    def read(self) -> DataFrame:
        """Return each recipient's popularity, mean amount, rarity and fraud rate across all committed loads."""
        return add_derived_columns(self._totals.read(), RECIPIENT_FEATURES).selectExpr(
            RECIPIENT_KEY,
            "recipient_popularity",
            "try_divide(amount_sum, amount_count) AS recipient_avg_amount",
            "is_rare_recipient",
            "labelled_rows",
            "fraud_rows",
            "try_divide(fraud_rows, labelled_rows) AS recipient_fraud_rate",
        )


def incremental_recipient_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the recipient table from transfer files that have not been processed yet.

    The streaming checkpoint tracks processed files, so they need not arrive in ID order.
    """
    folder = output_folder(spark, output) / "recipient_statistics"
    table = RecipientTable(folder)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        min_id, max_id = batch_df.agg(F.min("txn_id"), F.max("txn_id")).first()
        if min_id is None:
            return
        bounds = [
            min_id - 1 + (max_id - min_id + 1) * i // LOADS_PER_BATCH
            for i in range(LOADS_PER_BATCH + 1)
        ]
        for load_no, (lower, upper) in enumerate(itertools.pairwise(bounds)):
            table.apply_load(
                f"{batch_no}.{load_no}",
                batch_df.filter(F.col("txn_id").between(lower + 1, upper)),
            )

    transfers_df = stream_table(spark, data_dir, "transfers").select(
        "txn_id", RECIPIENT_KEY, "amount", "target"
    )
    process_available(transfers_df, folder, process_batch)
    return table.read()
