"""Point-in-time party statistics, computed as of just before each transaction.

A window partitioned only by party would put a high-volume party's entire history in one task. To avoid
this skew, time is split into slices with similar row counts. The window runs within each party and
slice, and its results are combined with the totals of the party's earlier slices.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.functions.features import AMOUNT_DEVIATION
from fraudsieve.functions.metrics import sum_counts
from fraudsieve.operators.parties import CLIENT_KEY, RECIPIENT_KEY
from fraudsieve.session import shuffle_partitions
from fraudsieve.storage.scratch import checkpointed

EVENT_TIME_MS = (
    "timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', trans_datetime)"
)
PARTITION_KEY = ["party", "slice", "salt"]


@dataclass(frozen=True)
class TimeSlices:
    """Slice boundaries at event-time quantiles, each mapped to the number of quantiles with that value."""

    cuts: dict[int, int]

    @classmethod
    def fit(cls, rows: DataFrame, count: int) -> TimeSlices:
        """Compute boundaries that split ``rows`` into about ``count`` slices by event time (``moment``)."""
        probabilities = ", ".join(f"{i / (count + 1)!r}D" for i in range(1, count + 1))
        quantiles = rows.agg(
            F.expr(f"approx_percentile(moment, array({probabilities}), {10 * count})")
        )
        return cls(dict(Counter(quantiles.collect()[0][0] or [0])))

    def assign(self, events: DataFrame) -> DataFrame:
        """Add the ``slice`` and ``salt`` columns.

        Each boundary timestamp gets its own slice. Simultaneous events are excluded from each other's
        history, so these slices can be salted to avoid skew when many events share a timestamp.
        """
        splits = [
            -math.inf,
            *(edge for boundary in self.cuts for edge in (boundary, boundary + 0.5)),
            math.inf,
        ]
        salt_counts = ", ".join(["1", *(f"{count}, 1" for count in self.cuts.values())])
        sliced_df = Bucketizer(
            splits=splits, inputCol="moment", outputCol="slice"
        ).transform(events)
        salt = F.expr(f"pmod(xxhash64(txn_id), array({salt_counts})[int(slice)])")
        return sliced_df.withColumns({"slice": F.expr("int(slice)"), "salt": salt})


def point_in_time_statistics(transactions: DataFrame) -> DataFrame:
    """Compute client and recipient statistics for each transaction from strictly earlier transactions.

    Expects ``txn_id``, both party keys, a finite or null ``amount`` and ``trans_datetime``. Rows without
    a timestamp are dropped.
    """
    rows = transactions.selectExpr(
        "txn_id", CLIENT_KEY, RECIPIENT_KEY, "amount", f"{EVENT_TIME_MS} AS moment"
    )
    rows = checkpointed(rows).filter("moment IS NOT NULL")
    slices = TimeSlices.fit(rows, shuffle_partitions(rows.sparkSession))

    def get_transfer_events(party_key: str) -> DataFrame:
        return rows.selectExpr(
            "txn_id", f"{party_key} AS party", "moment", "amount", "1 AS transfers"
        )

    # Emit one event per client's first payment to a recipient, so the distinct count becomes a running sum.
    first_payments = (
        rows.filter(F.isnotnull(RECIPIENT_KEY))
        .groupBy(F.col(CLIENT_KEY).alias("party"), RECIPIENT_KEY)
        .agg(F.min("txn_id").alias("txn_id"), F.min("moment").alias("moment"))
        .selectExpr("txn_id", "party", "moment", "1 AS recipients")
    )
    client_events = get_transfer_events(CLIENT_KEY).unionByName(
        first_payments, allowMissingColumns=True
    )
    client_stats = _add_prior_statistics(
        client_events, ["transfers", "recipients"], slices
    )
    client_stats = client_stats.filter("transfers = 1").selectExpr(
        "txn_id",
        "earlier_transfers AS client_trans_count",
        "earlier_recipients AS client_unique_recipients",
        "earlier_mean AS client_amount_mean",
        "earlier_std AS client_amount_std",
        f"{AMOUNT_DEVIATION} AS amount_deviation_from_mean",
    )
    recipient_stats = _add_prior_statistics(
        get_transfer_events(RECIPIENT_KEY), ["transfers"], slices
    ).selectExpr(
        "txn_id",
        "earlier_transfers AS recipient_popularity",
        "earlier_mean AS recipient_avg_amount",
    )
    count_columns = [
        "client_trans_count",
        "client_unique_recipients",
        "recipient_popularity",
    ]
    joined_df = (
        rows.select("txn_id")
        .join(client_stats, "txn_id", "left")
        .join(recipient_stats, "txn_id", "left")
    )
    return joined_df.fillna(0, count_columns)


def _add_prior_statistics(
    events: DataFrame, count_columns: Sequence[str], slices: TimeSlices
) -> DataFrame:
    """Add ``earlier_<count_column>``, ``earlier_mean`` and ``earlier_std`` over each party's prior events."""
    events = slices.assign(events.filter("party IS NOT NULL"))
    prior_events_window = (
        Window.partitionBy(*PARTITION_KEY)
        .orderBy("moment")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    joined_df = events.join(
        _compute_prior_slice_totals(events, count_columns).hint("merge"), PARTITION_KEY
    ).withColumns(
        {
            "n": F.count("amount").over(prior_events_window),
            "mean": F.avg("amount").over(prior_events_window),
            "variance": F.var_pop("amount").over(prior_events_window),
            **{
                f"local_{name}": F.sum(name).over(prior_events_window)
                for name in count_columns
            },
        }
    )
    # Pool the two samples' means and variances to avoid catastrophic cancellation in raw sums of squares.
    pooled_mean = "carried_mean + (mean - carried_mean) * n / (n + carried_n)"
    between_sum_squares = (
        "pow(mean - carried_mean, 2) * n * carried_n / (n + carried_n)"
    )
    total_sum_squares = f"nvl(carried_squares, 0) + nvl(n * variance, 0) + nvl({between_sum_squares}, 0)"
    amount_count = "(n + nvl(carried_n, 0))"
    return joined_df.selectExpr(
        *events.columns,
        *(
            f"nvl(carried_{name}, 0) + nvl(local_{name}, 0) AS earlier_{name}"
            for name in count_columns
        ),
        f"coalesce({pooled_mean}, mean, carried_mean) AS earlier_mean",
        f"if({amount_count} > 1, sqrt(({total_sum_squares}) / ({amount_count} - 1)), NULL) AS earlier_std",
    )


def _compute_prior_slice_totals(
    events: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Total the party's earlier slices for each (party, slice, salt). A party has only a few salts per slice."""
    partition_stats = events.groupBy(*PARTITION_KEY).agg(
        *sum_counts(*count_columns),
        F.expr("nullif(count(amount), 0) AS n"),
        F.expr("avg(amount) AS mean"),
        F.expr("var_pop(amount) AS variance"),
    )
    party_window = Window.partitionBy("party").orderBy("slice")
    prior_slices_window = party_window.rangeBetween(Window.unboundedPreceding, -1)
    # Centre the sums on the party's first mean to keep them small and numerically stable.
    sum_exprs = {name: name for name in [*count_columns, "n"]} | {
        "shift": "n * (mean - anchor)",
        "spread": "n * (variance + pow(mean - anchor, 2))",
    }
    return (
        partition_stats.withColumn(
            "anchor", F.first("mean", ignorenulls=True).over(party_window)
        )
        .withColumns(
            {
                f"carried_{name}": F.sum(F.expr(expr)).over(prior_slices_window)
                for name, expr in sum_exprs.items()
            }
        )
        .selectExpr(
            *PARTITION_KEY,
            *(f"carried_{name}" for name in [*count_columns, "n"]),
            "anchor + carried_shift / carried_n AS carried_mean",
            "greatest(carried_spread - pow(carried_shift, 2) / carried_n, 0) AS carried_squares",
        )
    )
