"""Micro-batch helpers for streaming queries that use the ``availableNow`` trigger."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.storage.changelog import ChangeLog
from fraudsieve.storage.folder import Folder

# Late data is never dropped, so state never expires. Keep it on disk and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def process_available(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` with each available micro-batch and its number, checkpointing to ``folder``.

    On restart, the uncommitted batch is replayed with the same rows and batch number.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", (folder / "progress").path
    )
    with _state_store_defaults(stream_df.sparkSession):
        query = writer.trigger(availableNow=True).foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    aggregated_df: DataFrame,
    folder: Folder,
    build_change: Callable[[DataFrame, int], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert each batch's updated groups from a streaming aggregation and return the resulting table."""
    table = ChangeLog(folder / "table", build_change(aggregated_df, 0).schema, combine)

    def upsert_batch(updates: DataFrame, batch_no: int) -> None:
        if str(batch_no) in table.applied():
            # Spark commits aggregation state only if the output is consumed, even for a replayed batch.
            updates.write.format("noop").mode("append").save()
        else:
            table.apply(batch_no, build_change(updates, batch_no))

    process_available(aggregated_df, folder, upsert_batch, mode="update")
    return table.read()


def aggregate_with_new_flag(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream and add ``is_new``, true only in the batch in which a group first occurs.

    This deduplicates like ``dropDuplicates``, but partial aggregation before the shuffle avoids skew from
    heavily duplicated keys. It relies on the timestamp being constant within a batch and stable on replay.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        *aggregates, F.expr("min(batch_time) = max(batch_time) AS is_new")
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them when it starts."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
