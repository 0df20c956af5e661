"""Incremental ingestion of export files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.operators.joins import Lookup, join_lookups
from fraudsieve.session import cached, run_concurrently, create_small_dataframe
from fraudsieve.sources.exports import FEEDS, STATUSES, ExportFiles, Feed
from fraudsieve.sources.tables import stream_table
from fraudsieve.storage.changelog import ChangeLog, latest_by
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import checkpointed, output_folder
from fraudsieve.streaming.batches import process_available

_latest_delivery = latest_by("file_id", ["feed", "file_name"], totals=["deliveries"])


class IngestedExports:
    """A manifest of delivered files, plus a typed table and a quarantine table for each feed."""

    def __init__(self, folder: Folder, deliveries_df: DataFrame):
        self.files = ChangeLog(
            folder / "files",
            _build_file_manifest(deliveries_df).schema,
            _latest_delivery,
        )
        self.accepted, self.quarantine = {}, {}
        empty_df = create_small_dataframe(
            folder.spark,
            [],
            "file_id bigint, file_name string, line_no bigint, raw_text string",
        )
        for feed in FEEDS:
            accepted_df, rejected_df = _split_accepted_rejected(feed.parse(empty_df))
            feed_folder = folder / feed.name
            self.accepted[feed.name] = ChangeLog(
                feed_folder / "table", accepted_df.schema, self._current
            )
            self.quarantine[feed.name] = ChangeLog(
                feed_folder / "quarantine", rejected_df.schema, self._current
            )

    def _current(self, rows: DataFrame, row_id: str = "line_no") -> DataFrame:
        """Filter out rows from superseded file versions."""
        lookup = Lookup.measure(
            checkpointed(self.files.read().selectExpr("file_id", "true AS is_current")),
            "file_id",
        )
        return (
            join_lookups(rows, lookup, row_id=[row_id])
            .filter("is_current")
            .select(*rows.columns)
        )

    def load(self, deliveries_df: DataFrame, batch_no: int) -> None:
        """Ingest one batch of deliveries, skipping superseded files and reading large files in blocks."""

        def load_feed(feed: Feed) -> None:
            with cached(
                feed.parse(ExportFiles.unpack(current_files_df, feed).lines())
            ) as parsed_df:
                accepted_df, rejected_df = _split_accepted_rejected(parsed_df)
                self.accepted[feed.name].apply(batch_no, accepted_df)
                self.quarantine[feed.name].apply(batch_no, rejected_df)

        self.files.apply(batch_no, _build_file_manifest(deliveries_df))
        current_files_df = self._current(deliveries_df, row_id="file_id")
        run_concurrently(
            deliveries_df.sparkSession, *(partial(load_feed, feed) for feed in FEEDS)
        )

    def overview(self) -> DataFrame:
        """Return one row per file with its current version and line counts by status."""
        status_dfs = [
            table.read().selectExpr("file_id", "'ok' AS status")
            for table in self.accepted.values()
        ]
        status_dfs += [
            table.read().select("file_id", "status")
            for table in self.quarantine.values()
        ]
        count_exprs = (
            F.expr(f"count_if(status = '{status}') AS {status}_lines")
            for status in STATUSES
        )
        counts_df = (
            reduce(DataFrame.union, status_dfs).groupBy("file_id").agg(*count_exprs)
        )
        files_df = self.files.read()
        return (
            files_df.join(counts_df, "file_id", "left")
            .fillna(0)
            .select(*files_df.columns, *counts_df.columns[1:])
        )


def stream_ingest_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new export files; a redelivered file replaces all lines of its previous version.

    Returns one row per file with its line counts by status.
    """
    folder = output_folder(spark, output) / "streamed_exports"
    deliveries_df = stream_table(spark, data_dir, "export_files")
    deliveries_df = deliveries_df.filter(
        F.col("feed").isin([feed.name for feed in FEEDS])
    )
    exports = IngestedExports(folder, deliveries_df)
    process_available(deliveries_df, folder, exports.load)
    return exports.overview()


def _build_file_manifest(deliveries_df: DataFrame) -> DataFrame:
    return _latest_delivery(
        deliveries_df.selectExpr("feed", "file_name", "file_id", "1L AS deliveries")
    )


def _split_accepted_rejected(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    rejected_df = parsed_df.filter("status != 'ok'").select(
        "file_id", "file_name", "line_no", "raw_text", "status"
    )
    return parsed_df.filter("status = 'ok'").drop("status", "raw_text"), rejected_df
