"""Tests that streaming results match batch results regardless of arrival order or failure point."""

import itertools
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from fraudsieve.plans.ingest_sql import INGEST_TRANSACTION_FILES
from fraudsieve.session import create_small_dataframe
from fraudsieve.sources.tables import MICRO_BATCH_SETTING, read_table
from fraudsieve.storage.changelog import ChangeLog, latest_by
from fraudsieve.storage.folder import COMPLETION_MARKER, Folder
from fraudsieve.streaming import (
    alerts,
    deliveries,
    final_tables_sql,
    merging,
    monitoring,
    recipients,
)
from fraudsieve.streaming.batches import STATE_SETTINGS
from tests.comparing import assert_matches_sql, physical_plan
from tests.made_up import make_edge_case_tables, append_input_file, write_tables

STREAMS = {
    deliveries.stream_ingest_exports: ["export_files"],
    merging.stream_merge_patterns: ["transfers", "login_patterns"],
    merging.stream_upsert_patterns: ["login_patterns"],
    monitoring.stream_client_statistics: ["transfers"],
    monitoring.stream_daily_profile: ["transfers"],
    monitoring.stream_model_quality: ["holdout_scores"],
    alerts.stream_fraud_alerts: ["transfers"],
}


def fail_on_next_commit(patch, after_publishing):
    """Inject a failure immediately before or after the completion marker is written."""
    original_write_text = Folder.write_text

    def write_text_with_failure(folder, name, text):
        if name != COMPLETION_MARKER or after_publishing:
            original_write_text(folder, name, text)
        if name == COMPLETION_MARKER:
            raise RuntimeError("stopped for the test")

    patch.setattr(Folder, "write_text", write_text_with_failure)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, awkward_data, tmp_path, output, monkeypatch, job
):
    tables = make_edge_case_tables()
    rng = np.random.default_rng(0)
    batches = {
        name: np.array_split(rng.permutation(tables.pop(name)), 3)
        for name in STREAMS[job]
    }
    data_dir = write_tables(tmp_path / "data", tables)
    if job is alerts.stream_fraud_alerts:
        alerts.load_or_fit_statistics(output / "alerts", awkward_data)
    for step in range(3):
        for name in batches:
            append_input_file(data_dir, name, list(batches[name][step]))
        if step:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped for the test"
            ):
                fail_on_next_commit(patch, after_publishing=step == 1)
                job(spark, data_dir, output.path)
        result_df = job(spark, data_dir, output.path)
    expected_sql = getattr(final_tables_sql, job.__name__.upper())
    assert_matches_sql(result_df, expected_sql, awkward_data)
    assert_matches_sql(job(spark, data_dir, output.path), expected_sql, awkward_data)


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, awkward_data, tmp_path, output, configure
):
    configure({MICRO_BATCH_SETTING: "1"})
    for rows in itertools.batched(make_edge_case_tables()["transfers"], 80):
        append_input_file(tmp_path, "transfers", rows)
    result_df = monitoring.stream_client_statistics(spark, tmp_path, output.path)
    assert len((output / "client_statistics/table").versions("changes")) == 4
    assert_matches_sql(
        result_df, final_tables_sql.STREAM_CLIENT_STATISTICS, awkward_data
    )
    # The RocksDB state store checkpoints to .changelog files; the on-heap store writes .delta files.
    assert list(Path(output.path).rglob("*.changelog")) and not list(
        Path(output.path).rglob("*.delta")
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_stored_rows_are_pruned_to_batch_keys_without_shuffle(spark):
    transdate_expr = (
        "if(id % 2 = 0, '2024-03-10 00:00:00.000', 'unreadable') AS transdate"
    )
    stored_df = merging.with_day_number(
        spark.range(50_000).selectExpr("id AS cst_dim_id", transdate_expr)
    )
    pruned_df = merging.prune_to_batch(
        stored_df, stored_df.where("cst_dim_id IN (6, 7)")
    )
    assert sorted(row.cst_dim_id for row in pruned_df.collect()) == [6, 7]
    assert "hashpartitioning" not in physical_plan(pruned_df)


def test_late_pattern_file_is_appended_to_alert_pattern_table(spark, tmp_path, output):
    *earlier_rows, late_row = make_edge_case_tables()["login_patterns"]
    initial_rows = [row | {"profile_id": i} for i, row in enumerate(earlier_rows * 400)]
    for rows in (initial_rows, [late_row]):
        append_input_file(tmp_path, "login_patterns", rows)
        patterns_df = alerts._update_pattern_table(output, tmp_path)
    assert patterns_df.count() == len(initial_rows) + 1 and not (
        output / "patterns"
    ).versions("snapshots")
    assert (output / "patterns").latest("changes").read_table("rows").count() == 1


def test_shorter_redelivered_file_removes_stale_rows(spark, tmp_path, output):
    shorter_file, *earlier_files = make_edge_case_tables()["export_files"]
    for files in (earlier_files, [shorter_file]):
        append_input_file(tmp_path, "export_files", files)
        deliveries.stream_ingest_exports(spark, tmp_path, output.path)
    exports = deliveries.IngestedExports(
        output / "streamed_exports", read_table(spark, tmp_path, "export_files")
    )
    accepted_sql = f"SELECT * EXCLUDE (status) FROM ({INGEST_TRANSACTION_FILES}) WHERE status = 'ok'"
    assert_matches_sql(
        exports.accepted["transactions"].read().drop("file_id"), accepted_sql, tmp_path
    )
    assert (
        exports.quarantine["transactions"].read().where("file_name = 'b.csv'").isEmpty()
    )


def test_rows_with_invalid_keys_are_quarantined(spark, awkward_data, output):
    valid_count = (
        merging.stream_upsert_patterns(spark, awkward_data, output.path)
        .toPandas()
        .deliveries.sum()
    )
    quarantined_count = (
        (output / "current_patterns/quarantine")
        .latest("changes")
        .read_table("rows")
        .count()
    )
    assert quarantined_count > 0 and valid_count + quarantined_count == len(
        make_edge_case_tables()["login_patterns"]
    )

    valid_count = (
        monitoring.stream_daily_profile(spark, awkward_data, output.path)
        .toPandas()
        .n_rows.sum()
    )
    quarantined_count = (
        (output / "daily_profile/quarantine")
        .latest("changes")
        .read_table("rows")
        .count()
    )
    assert quarantined_count > 0 and valid_count + quarantined_count == len(
        make_edge_case_tables()["transfers"]
    )


def test_loads_apply_exactly_once_in_reverse_id_order_and_after_restart(
    spark, awkward_data, tmp_path, output, monkeypatch
):
    transfers = make_edge_case_tables()["transfers"][::-1]
    append_input_file(tmp_path, "transfers", transfers[:100])
    rows_before_failure = recipients.incremental_recipient_statistics(
        spark, tmp_path, output.path
    ).collect()
    append_input_file(tmp_path, "transfers", transfers[100:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        fail_on_next_commit(patch, after_publishing=False)
        recipients.incremental_recipient_statistics(spark, tmp_path, output.path)
    assert sorted(
        recipients.RecipientTable(output / "recipient_statistics").read().collect()
    ) == sorted(rows_before_failure)

    recipients.incremental_recipient_statistics(spark, tmp_path, output.path)
    table = recipients.RecipientTable(output / "recipient_statistics")
    assert len(table.applied_loads()) == 6
    table.apply_load(table.applied_loads()[0], read_table(spark, tmp_path, "transfers"))
    assert_matches_sql(
        table.read(), final_tables_sql.INCREMENTAL_RECIPIENT_STATISTICS, awkward_data
    )


def test_small_upserts_do_not_rewrite_large_table(spark, output):
    large_df = spark.range(20_000).selectExpr("id AS key", "0L AS version")
    table = ChangeLog(output, large_df.schema, latest_by("version", ["key"]))
    table.apply("first", large_df)
    for key, version in itertools.product([1, -1], [2, 1]):
        table.apply(
            f"{key}_{version}",
            create_small_dataframe(spark, [(key, version)], large_df.schema),
        )
    assert output.versions("snapshots") == []
    table.compact()
    snapshot_df = output.latest("snapshots").read_table("rows")
    assert snapshot_df.count() == 20_001 and dict(
        snapshot_df.where("version > 0").collect()
    ) == {1: 2, -1: 2}
    with pytest.raises(ValueError, match="is named with"):
        table.apply("../elsewhere", large_df)
