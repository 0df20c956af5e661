"""Tests for exporting a large number of synthetic cases."""

from fraudsieve.operators import cases
from tests.comparing import assert_same_rows


def test_large_export_is_compressed_and_round_trips(spark, output, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "id AS txn_id", "elt(int(id % 3) + 1, '', NULL, 'a,\nb') AS direction"
    )
    cases.export_cases(df, output / "small")
    monkeypatch.setattr(cases, "PLAIN_EXPORT_BYTES", 1000)
    large_dir = output / "large"
    cases.export_cases(df, large_dir)
    for file_format, reader in (
        ("csv", large_dir.read_csv),
        ("json", large_dir.read_records),
    ):
        assert (large_dir / file_format).size() < (
            output / "small" / file_format
        ).size() / 2
        assert_same_rows(reader(file_format, df.schema).toArrow(), df.toArrow())
