"""Assertion helpers and independent reference implementations for verifying results."""

import contextlib
import io
import threading
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudsieve.sources.tables import SCHEMAS

# Force the large-input code paths by disabling broadcast joins and partition coalescing.
LARGE_TABLE_SETTINGS = {
    "spark.fraudsieve.smallTableBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Redirecting stdout is process-wide, and plans are captured from multiple threads.
_redirect_lock = threading.Lock()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    approx_columns = [
        f.name
        for f in actual.schema
        if pa.types.is_floating(f.type) or pa.types.is_list(f.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in approx_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if name not in approx_columns:
            assert left.to_pylist() == right.to_pylist(), name
            continue
        if pa.types.is_list(left.type):
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.is_null().to_pylist() == right.is_null().to_pylist(), name
        np.testing.assert_allclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
        )


def physical_plan(df):
    with _redirect_lock, contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_task_share(df):
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    sizes = np.bincount(
        df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"].to_numpy()
    )
    return sizes.max() / sizes.sum()


def pairwise_roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def assert_matches_sql(result_df, sql, data_dir):
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))
