"""Tests for export file ingestion. All input lines, including the malformed ones, are synthetic."""

import csv
import io
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudsieve.plans.ingest import (
    ingest_transaction_files,
    merge_export_folders,
    tables_from_exports,
)
from fraudsieve.plans.stages import Stages
from fraudsieve.session import create_small_dataframe
from fraudsieve.sources.exports import TRANSACTIONS, ExportFiles
from fraudsieve.storage.folder import Folder
from fraudsieve.streaming.deliveries import stream_ingest_exports
from tests.made_up import append_input_file, export

DAY = "'2024-03-10 00:00:00.000'"


def write_export(path, lines, line_ending="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(export(0, path.name, "", lines, line_ending)["content"])


def test_preserves_line_numbers_when_file_spans_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [
        "" if line_no % 7 == 0 else f"строка {line_no}" for line_no in range(3, 2000)
    ]
    write_export(tmp_path / "large 100%+.csv", lines, "\r\n")
    lines_df = ExportFiles(Folder(spark, str(tmp_path))).lines().drop("file_id")
    assert spark.read.text(str(tmp_path), lineSep="\n").rdd.getNumPartitions() > 10
    expected = [
        ("large 100%+.csv", line_no, line)
        for line_no, line in enumerate(lines, start=3)
        if line
    ]
    assert sorted(map(tuple, lines_df.collect())) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab;\"\\' #Ё\t", max_size=8), min_size=40, max_size=40))
def test_recipient_round_trips_through_csv_quoting(spark, recipients):
    def make_row(recipient):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";", lineterminator="").writerow(
            [1, DAY, DAY, 5, recipient, 0]
        )
        return recipient or None, buffer.getvalue()

    parsed_df = TRANSACTIONS.parse(
        create_small_dataframe(
            spark, map(make_row, recipients), "sent string, raw_text string"
        )
    )
    assert parsed_df.filter("status != 'ok' OR NOT sent <=> direction").collect() == []


def test_ingest_quarantines_malformed_lines_and_is_idempotent(
    spark, awkward_data, output
):
    for _ in range(2):
        lines_df = ingest_transaction_files(spark, awkward_data, output.path)
    result_dir = output.latest("transactions")
    assert (
        result_dir.read_table("lines/status=ok").count()
        == lines_df.filter("status = 'ok'").count()
        == 11
    )
    quarantine_df = result_dir.read_table("lines").filter("status != 'ok'")
    assert quarantine_df.count() == lines_df.filter("status != 'ok'").count()
    assert [
        (row.line_no, row.status)
        for row in quarantine_df.filter("raw_text = 'Итого'").sort("line_no").collect()
    ] == [
        (13, "bad_shape"),
        (25, "bad_shape"),
    ]


def test_merges_export_folders_and_writes_reports(spark, tmp_path, output):
    write_export(
        tmp_path / "paid" / "t.csv",
        [f"1;{DAY};{DAY};5;Ёлка;1", f"2;{DAY};{DAY};;x;0", "1;2"],
    )
    write_export(tmp_path / "seen" / "p.csv", [f"1;{DAY};Зарница" + ";" * 12] * 2)
    merged_df = merge_export_folders(
        spark, str(tmp_path / "paid"), str(tmp_path / "seen" / "p.csv"), output.path
    )
    assert {
        tuple(row) for row in merged_df.select("txn_line", "pattern_line").collect()
    } == {(3, 3), (3, 4), (4, None)}
    result_dir = output.latest("merged_exports")
    assert result_dir.read_json("matches.json") == {
        "merged_rows": 3,
        "matched_rows": 2,
        "unmatched_rows": 1,
    }
    profile = result_dir.read_json("transactions/transactions_profile.json")
    assert {
        "ok_lines": 2,
        "bad_shape_lines": 1,
        "missing_amount": 1,
        "fraud_rows": 1,
    }.items() <= profile.items()


def test_pipeline_runs_from_export_files(spark, tmp_path, output):
    write_export(
        tmp_path / "t.csv",
        [f"1;{DAY};'2024-03-10 02:30:00.250';5;Ёлка;1", "1;2", f"2;{DAY};{DAY};;x;0"],
    )
    write_export(tmp_path / "p.csv", [f"1;{DAY};Зарница;;3;12.0;0.5;;;;;;+2;нет;-0.25"])
    paths = (str(tmp_path / "t.csv"), str(tmp_path / "p.csv"), output.path)
    staged_rows = (
        Stages.at(spark, *paths, from_exports=True)
        .merged.read_table("table")
        .sort("txn_id")
        .collect()
    )
    direct_rows = merge_export_folders(spark, *paths).sort("txn_line").collect()
    assert [row[:2] for row in staged_rows] == [
        (2**32 + 3, 2**32 + 3),
        (2**32 + 5, None),
    ]
    assert [row[2:] for row in staged_rows] == [row[4:] for row in direct_rows]


def test_late_and_redelivered_files_leave_other_ids_unchanged(spark, tmp_path):
    def ingest_files(*files):
        lines = {
            name: [f"{client};{DAY};{DAY};5;x;0" for client in clients]
            for _, name, clients in files
        }
        append_input_file(
            tmp_path,
            "export_files",
            [export(n, name, "transactions", lines[name]) for n, name, _ in files],
        )
        return dict(
            tables_from_exports(spark, tmp_path)
            .select("cst_dim_id", "txn_id")
            .collect()
        )

    ids_before = ingest_files((1, "m.csv", [1]), (2, "z.csv", [2]))
    ids_after = ingest_files((3, "a.csv", [3]), (4, "m.csv", [1, 4]))
    assert ids_before[2] == ids_after[2] < ids_after[3] < ids_after[1] < ids_after[4]


def test_file_ids_follow_arrival_order(spark, tmp_path, output):
    def write_and_get_file_ids(name, mtime):
        write_export(tmp_path / "landing" / name, ["line"])
        os.utime(tmp_path / "landing" / name, (mtime, mtime))
        files = ExportFiles(Folder(spark, str(tmp_path / "landing"))).in_arrival_order(
            output
        )
        return dict(files.lines().select("file_name", "file_id").collect())

    assert write_and_get_file_ids("m (1).csv", 2000) == {"m (1).csv": 1}
    assert write_and_get_file_ids("a.csv", 1000) == {"m (1).csv": 1, "a.csv": 2}
    assert write_and_get_file_ids("m (1).csv", 3000) == {"m (1).csv": 3, "a.csv": 2}


def test_excess_delimiters_are_malformed_unless_quoted(spark, tmp_path):
    delimiters = ";" * 100_000
    lines = [
        delimiters,
        f'a"{delimiters}"b',
        f'"{delimiters}',
        f'1;{DAY};{DAY};5;"{delimiters}";0',
    ]
    append_input_file(
        tmp_path,
        "export_files",
        [export(1, "t", "transactions", lines), export(2, "p", "patterns", lines)],
    )
    parsed_rows = ingest_transaction_files(spark, tmp_path).sort("line_no").collect()
    assert [row.status for row in parsed_rows] == ["bad_shape"] * 3 + [
        "ok"
    ] and parsed_rows[-1].direction == delimiters
    streamed_df = (
        stream_ingest_exports(spark, tmp_path)
        .sort("file_id")
        .select("ok_lines", "bad_shape_lines")
    )
    assert streamed_df.collect() == [(1, 3), (0, 4)]


def test_missing_input_path_raises(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="login-pattern exports"):
        merge_export_folders(
            spark, str(tmp_path), str(tmp_path / "nowhere"), output.path
        )
