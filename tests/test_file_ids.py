"""Tests for row IDs derived from export files with arbitrary file IDs, using synthetic data."""

from fraudsieve.plans.ingest import tables_from_exports
from fraudsieve.plans.ingest_sql import TABLES_FROM_EXPORTS
from tests.comparing import assert_matches_sql
from tests.made_up import append_input_file, export

DAY = "'2024-03-10 00:00:00.000'"


def test_row_ids_are_ordered_and_stable_across_loads_for_any_file_id(spark, tmp_path):
    def ingest_files(*files):
        rows = [
            export(1, file_name, "transactions", [f"{client_id};{DAY};{DAY};5;x;0"])
            | {"file_id": file_id}
            for file_id, file_name, client_id in files
        ]
        append_input_file(tmp_path, "export_files", rows)
        transfers = tables_from_exports(spark, tmp_path)
        assert_matches_sql(transfers, TABLES_FROM_EXPORTS, tmp_path)
        return dict(transfers.select("cst_dim_id", "txn_id").collect())

    before = ingest_files(
        (-(2**63), "a", 1), (7, "b", 2), (2**31, "c", 3), (10**12, "d", 4)
    )
    after = ingest_files((2**63 - 1, "c", 5))
    assert before[1] < before[2] == 7 * 2**32 + 3 < before[3] < before[4] < after[5]
    assert after == {1: before[1], 2: before[2], 4: before[4], 5: after[5]}
