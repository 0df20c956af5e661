"""Shared helpers for corpus operators: id and text columns, Arrow UDF wrappers and joins by document id."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fraudsieve.operators.joins import Lookup
from fraudsieve.sources.tables import table_path
from fraudsieve.storage.scratch import materialize

# Words are delimited by ASCII whitespace only, matching ``bytes.split``.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_of(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return text_of().cast("binary")


def apply_batch_udf(
    func: Callable[..., Iterable], schema: str, *columns: Column | str
) -> Column:
    """Apply ``func`` once per batch as a UDF that takes Arrow arrays and returns one value per row."""
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def evaluate_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(func(*arrays)), arrow_type)

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in every filter on its result.
    return F.arrow_udf(evaluate_batch, result_type).asNondeterministic()(*columns)


def apply_row_udf(func: Callable, schema: str, *columns: Column | str) -> Column:
    """Apply ``func`` once per row through an Arrow UDF."""

    def evaluate_rows(*arrays: pa.Array) -> Iterable:
        return (func(*(scalar.as_py() for scalar in row)) for row in zip(*arrays))

    return apply_batch_udf(evaluate_rows, schema, *columns)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among rows with the same id, the one with the greatest text is kept,
    with ties broken by a hash of the full row.
    """
    docs = docs.where("doc_id IS NOT NULL")
    if not docs.groupBy("doc_id").count().where("count > 1").count():
        return docs
    row = F.struct("*")
    ranked = docs.select(
        "doc_id",
        row.alias("row"),
        F.struct(text_of(), F.md5(F.to_json(row))).alias("rank"),
    )
    return (
        ranked.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def build_lookup(df: DataFrame, key: str) -> Lookup:
    """Materialize ``df`` as a lookup table and measure its size. ``key`` must be unique."""
    return Lookup.measure(materialize(df), key)


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join two tables that are unique on ``doc_id``. A small ``lookup_df`` is broadcast to avoid shuffling text."""
    lookup = build_lookup(lookup_df, "doc_id")
    return docs.join(
        lookup.table.hint("broadcast" if lookup.is_small else "merge"), "doc_id", how
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id``, preserving all columns."""
    keyed_docs = docs.select(doc_id(), F.struct("*").alias("row"))
    return join_by_id(keyed_docs, excluded.select("doc_id"), "anti").select("row.*")
