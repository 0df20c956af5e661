"""Jobs that ingest the bank's export files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudsieve.columns import EXPORT_KEY, PATTERN_VALUE_COLUMNS, ROW_KEY
from fraudsieve.functions.parsing import format_timestamp
from fraudsieve.operators.joins import Lookup, join_lookups, salted_left_join
from fraudsieve.operators.merge import match_counts
from fraudsieve.operators.ordering import add_row_numbers
from fraudsieve.session import run_concurrently
from fraudsieve.sources.exports import (
    FEEDS,
    PATTERNS,
    STATUSES,
    TRANSACTIONS,
    ExportFiles,
    Feed,
)
from fraudsieve.sources.tables import SCHEMAS, read_table
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import output_folder

# Line IDs are computed as file_id * LINES_PER_FILE + line_no.
LINES_PER_FILE = 2**32

# This leaves 32 signed bits for the file ID. IDs within this distance of 0 use half the range; the rest is for remapped IDs.
KEPT_FILE_IDS = 2**30


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered transaction exports into a typed table, quarantining malformed lines.

    Returns every data line with its status. If a file is redelivered, only the latest delivery is used.
    """
    return _ingest_deliveries(spark, data_dir, TRANSACTIONS, output)


def ingest_pattern_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered login-pattern exports into a typed table, setting bad lines aside.

    Returns every data line with its status. Junk in a numeric field becomes null.
    """
    return _ingest_deliveries(spark, data_dir, PATTERNS, output)


def merge_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the deliveries of both feeds and left-join transactions to login patterns on client and date."""
    return merge_exports(
        *unpack_deliveries(read_table(spark, data_dir, "export_files")),
        output_folder(spark, output),
    )


def tables_from_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the ``transfers`` and ``login_patterns`` tables from the delivered exports and return the transfers.

    The published folder can be used as ``data_dir`` by any job that reads these two tables. Row IDs are derived
    from the file ID and line number, so later deliveries get higher IDs and existing IDs remain stable.
    File IDs that exceed 30 bits are remapped by ``short_file_ids``.
    """
    deliveries_df = read_table(spark, data_dir, "export_files")
    feed_files, short_ids_df = run_concurrently(
        spark,
        lambda: unpack_deliveries(deliveries_df),
        lambda: short_file_ids(deliveries_df),
    )

    def remap_file_ids(files: ExportFiles) -> ExportFiles:
        names_df = files.names.join(short_ids_df, "file_id", "left").withColumn(
            "file_id", F.nvl("short_id", "file_id")
        )
        return ExportFiles(files.location, names_df.drop("short_id"))

    with output_folder(spark, output).publish("delivered_tables") as folder:
        write_raw_tables(folder, *map(remap_file_ids, feed_files))
    return read_table(spark, folder.path, "transfers")


def short_file_ids(deliveries_df: DataFrame) -> DataFrame:
    """Map each ``file_id`` that is out of range for a line ID to an order-preserving ``short_id``.

    Superseded deliveries are included, so a short ID is stable as long as no earlier delivery is deleted.
    """
    out_of_range_df = deliveries_df.filter(
        f"file_id < -{KEPT_FILE_IDS} OR file_id >= {KEPT_FILE_IDS}"
    )
    offsets_df = out_of_range_df.selectExpr(
        "file_id",
        f"if(file_id < 0, {-2 * KEPT_FILE_IDS}L, {KEPT_FILE_IDS}L) AS first_id",
    )
    ranked_df = add_row_numbers(
        offsets_df.distinct(), "place", ["file_id"], by=["first_id"]
    )
    return ranked_df.selectExpr("file_id", "first_id + place - 1 AS short_id")


def merge_export_folders(
    spark: SparkSession, transactions: str, patterns: str, output: str | None = None
) -> DataFrame:
    """Ingest and join the export files at the ``transactions`` and ``patterns`` paths."""
    locations = resolve_export_locations(
        Folder(spark, transactions), Folder(spark, patterns)
    )
    return merge_exports(*map(ExportFiles, locations), output_folder(spark, output))


def resolve_export_locations(
    transactions: Folder, patterns: Folder
) -> tuple[Folder, Folder]:
    """Return both locations, or raise a ``FileNotFoundError`` naming the missing one."""
    return transactions.require("transaction exports"), patterns.require(
        "login-pattern exports"
    )


def merge_exports(
    transactions: ExportFiles, patterns: ExportFiles, output: Folder
) -> DataFrame:
    """Ingest both feeds, left-join their valid lines, then publish and return the result."""
    with output.publish("merged_exports") as folder:
        transactions_df, patterns_df = _accepted_lines(folder, transactions, patterns)
        joined_df = salted_left_join(
            transactions_df.withColumnsRenamed(
                {"file_name": "txn_file", "line_no": "txn_line"}
            ),
            patterns_df.withColumnsRenamed(
                {"file_name": "pattern_file", "line_no": "pattern_line"}
            ),
            keys=["cst_dim_id", "transdate"],
            left_id=["txn_file", "txn_line"],
            right_id=["pattern_file", "pattern_line"],
        )
        merged_df = folder.write_table(
            "table",
            joined_df.selectExpr(
                *EXPORT_KEY,
                "cst_dim_id",
                "transdate AS trans_date",
                "transdatetime AS trans_datetime",
                *("amount", "direction", "target", *PATTERN_VALUE_COLUMNS),
            ),
        )
        folder.report(
            "matches",
            merged_df.agg(*match_counts("pattern_line")).collect()[0].asDict(),
        )
    return merged_df


def write_raw_tables(
    folder: Folder,
    transactions: ExportFiles,
    patterns: ExportFiles,
    declared: bool = True,
) -> None:
    """Write the valid lines of both feeds as the two raw tables. The files must have IDs.

    If ``declared``, cast to the table schemas. Otherwise keep the ingested types, preserving fractional login counts.
    """

    def write_raw_table(
        table_name: str, feed: Feed, files: ExportFiles, lines_df: DataFrame
    ) -> None:
        id_field, *fields = StructType.fromDDL(SCHEMAS[table_name])
        line_id_expr = f"nvl(try_multiply(file_id, {LINES_PER_FILE}), raise_error('a file_id exceeds 31 bits')) + line_no"
        df = lines_df.withColumns(
            {column: format_timestamp(column) for column in feed.times}
        )
        if declared:
            df = df.withColumns(
                {
                    field.name: F.col(field.name).try_cast(field.dataType)
                    for field in fields
                }
            )
        folder.write_table(
            f"{table_name}.parquet",
            df.selectExpr(f"{line_id_expr} AS {id_field.name}", *feed.fields),
        )
        folder.write_table(
            f"{feed.name}/files", files.names.select("file_id", "file_name")
        )

    transactions_df, patterns_df = _accepted_lines(folder, transactions, patterns)
    run_concurrently(
        folder.spark,
        lambda: write_raw_table(
            "transfers", TRANSACTIONS, transactions, transactions_df
        ),
        lambda: write_raw_table("login_patterns", PATTERNS, patterns, patterns_df),
    )


def with_export_key(rows: DataFrame, raw_tables: Folder) -> DataFrame:
    """Add source file names and line numbers by decoding the IDs assigned by ``write_raw_tables``."""
    for id_column, feed, file_column, line_column in zip(
        ROW_KEY, FEEDS, EXPORT_KEY[::2], EXPORT_KEY[1::2]
    ):
        file_lookup = Lookup.measure(
            raw_tables.read_table(f"{feed.name}/files").toDF("file_id", file_column),
            "file_id",
        )
        rows = rows.withColumn(line_column, F.pmod(id_column, F.lit(LINES_PER_FILE)))
        rows = rows.withColumn(
            "file_id", F.expr(f"({id_column} - {line_column}) div {LINES_PER_FILE}")
        )
        rows = join_lookups(rows, file_lookup, row_id=ROW_KEY).drop("file_id")
    return rows


def ingest(files: ExportFiles, feed: Feed, folder: Folder) -> DataFrame:
    """Parse a feed's lines, write them once, report data quality metrics, and return the parsed lines.

    The ``lines/status=ok`` partition is the typed table. The others hold quarantined lines with their ``raw_text``.
    """
    metric_conditions = {
        f"{status}_lines": f"status = '{status}'" for status in STATUSES
    }
    metric_conditions |= {
        f"missing_{name}": f"status = 'ok' AND {name} IS NULL" for name in feed.fields
    }
    if "target" in feed.fields:
        metric_conditions["clean_rows"] = "status = 'ok' AND target = 0"
        metric_conditions["fraud_rows"] = "status = 'ok' AND target = 1"
    observation = Observation()
    path = (folder / "lines").path
    lines_df = feed.parse(files.lines()).withColumn(
        "raw_text", F.expr("if(status = 'ok', NULL, raw_text)")
    )
    observed_df = lines_df.observe(
        observation,
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in metric_conditions.items()
        ),
    )
    observed_df.write.partitionBy("status").parquet(path)
    folder.report(f"{feed.name}_profile", observation.get)
    return (
        folder.spark.read.schema(lines_df.schema)
        .parquet(path)
        .select(*lines_df.columns)
        .drop("raw_text")
    )


def unpack_deliveries(deliveries_df: DataFrame) -> list[ExportFiles]:
    """Unpack the delivered files of both feeds concurrently."""
    return run_concurrently(
        deliveries_df.sparkSession,
        *(partial(ExportFiles.unpack, deliveries_df, feed) for feed in FEEDS),
    )


def _accepted_lines(
    folder: Folder, transactions: ExportFiles, patterns: ExportFiles
) -> list[DataFrame]:
    parsed_dfs = run_concurrently(
        folder.spark,
        lambda: ingest(transactions, TRANSACTIONS, folder / TRANSACTIONS.name),
        lambda: ingest(patterns, PATTERNS, folder / PATTERNS.name),
    )
    return [df.filter("status = 'ok'").drop("status") for df in parsed_dfs]


def _ingest_deliveries(
    spark: SparkSession, data_dir: str, feed: Feed, output: str | None
) -> DataFrame:
    files = ExportFiles.unpack(read_table(spark, data_dir, "export_files"), feed)
    with output_folder(spark, output).publish(feed.name) as folder:
        return ingest(files, feed, folder).drop("file_id")
