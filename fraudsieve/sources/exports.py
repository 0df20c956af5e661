"""Read the bank's export files: semicolon-delimited Windows-1251 text with a title line and a header."""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.columns import DEVICE_COLUMNS, MEASURE_COLUMNS
from fraudsieve.functions.parsing import (
    as_column,
    decode_cp1251,
    read_date,
    read_number,
    read_time,
    read_whole_number,
)
from fraudsieve.operators.joins import Lookup, join_lookups
from fraudsieve.operators.ordering import add_row_numbers
from fraudsieve.session import shuffle_partitions, create_small_dataframe
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import checkpointed, scratch_folder

LEADING_LINES = 2
NAME_AS_WRITTEN = "url_decode(replace(stored_as, '+', '%2B'))"
STATUSES = ("ok", "bad_shape", "bad_time")

# Target partition size when coalescing. Spark packs only a few files into each partition, however small they are.
BYTES_PER_TASK = 32 * 2**20

# Fields containing ; or " are double-quoted, with embedded quotes escaped by doubling. Other quotes are literal.
QUOTED_FIELD = '"(?:[^"]++|"")*+"'


def _parse_label(text: Column) -> Column:
    number = read_whole_number(text)
    return F.when(number.isin(0, 1), number).cast("int")


def _split_fields(line: Column) -> Column:
    """Split a line into any number of fields. Spark's CSV parser would fail the job beyond its column limit."""

    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"^{QUOTED_FIELD}\z"), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(f"({QUOTED_FIELD}|[^;]*+);"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote_field)).otherwise(
        F.split(line, ";")
    )


@dataclass(frozen=True)
class Feed:
    """An export format: a parser for each field, in file order, and the required date/time fields."""

    name: str
    fields: dict[str, Callable[[Column], Column]]
    times: tuple[str, ...]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse ``raw_text`` into typed columns and add ``status``. Unparseable fields become null."""
        split_df = lines.withColumn("fields", _split_fields(F.col("raw_text")))
        split_df = split_df.withColumn(
            "fields", F.expr(f"if(size(fields) = {len(self.fields)}, fields, NULL)")
        )
        untyped_df = split_df.withColumns(
            {
                name: F.expr(f"nullif(fields[{index}], '')")
                for index, name in enumerate(self.fields)
            }
        )
        typed_df = untyped_df.withColumns(
            {name: parser(F.col(name)) for name, parser in self.fields.items()}
        )
        missing_time_sql = " OR ".join(f"{name} IS NULL" for name in self.times)
        status_sql = f"CASE WHEN fields IS NULL THEN 'bad_shape' WHEN {missing_time_sql} THEN 'bad_time' ELSE 'ok' END"
        return typed_df.selectExpr(
            *lines.columns, f"{status_sql} AS status", *self.fields
        )


TRANSACTIONS = Feed(
    "transactions",
    {
        "cst_dim_id": read_whole_number,
        "transdate": read_date,
        "transdatetime": read_time,
        "amount": read_number,
        "direction": as_column,
        "target": _parse_label,
    },
    times=("transdate", "transdatetime"),
)
PATTERNS = Feed(
    "patterns",
    {
        "cst_dim_id": read_whole_number,
        "transdate": read_date,
        **dict.fromkeys(DEVICE_COLUMNS, as_column),
        **dict.fromkeys(MEASURE_COLUMNS, read_number),
    },
    times=("transdate",),
)
FEEDS = (TRANSACTIONS, PATTERNS)


@dataclass(frozen=True)
class ExportFiles:
    """An export file or a folder of them. ``names`` maps ``stored_as`` to ``file_id`` and original ``file_name``."""

    location: Folder
    names: DataFrame | None = None

    @classmethod
    def unpack(cls, deliveries: DataFrame, feed: Feed) -> ExportFiles:
        """Extract the latest delivery of each file in a feed to the shared scratch folder.

        Files are named by ID, so externally supplied file names never become part of a path.
        """
        deliveries = deliveries.filter(F.col("feed") == feed.name)
        latest_files = checkpointed(
            deliveries.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
        )
        contents = deliveries.select("file_id", "content")
        joined_df = join_lookups(
            contents, Lookup.measure(latest_files, "file_id"), row_id=["file_id"]
        )
        stored_as_sql = "concat(file_id, '.csv') AS stored_as"
        location = scratch_folder(deliveries.sparkSession)
        write_files(
            joined_df.filter("file_name IS NOT NULL").selectExpr(
                stored_as_sql, "content"
            ),
            location,
        )
        return cls(
            location, latest_files.selectExpr(stored_as_sql, "file_id", "file_name")
        )

    def in_arrival_order(self, registry: Folder) -> ExportFiles:
        """Assign sequential file IDs, starting at 1, by delivery order or modification time.

        Assigned IDs are persisted in ``registry``, so new files never change existing IDs.
        """
        spark = self.location.spark
        key_columns = ["arrival", "file_name"]
        if self.names is None:
            file_listing = spark.read.format("binaryFile").load(
                self.location.require("export").path
            )
            file_listing = file_listing.selectExpr(
                "_metadata.file_name AS stored_as",
                "unix_micros(modificationTime) AS arrival",
            )
            files = file_listing.withColumn("file_name", F.expr(NAME_AS_WRITTEN))
        else:
            files = self.names.withColumnRenamed("file_id", "arrival")
        registered_files = create_small_dataframe(
            spark, [], "arrival long, file_name string, file_id long"
        )
        if registry.versions("files"):
            registered_files = registry.latest("files").read_table("table")
        new_files = add_row_numbers(
            files.select(*key_columns).join(registered_files, key_columns, "anti"),
            "file_id",
            key_columns,
        )
        with registry.publish("files") as folder:
            new_entries = new_files.withColumn(
                "file_id", F.col("file_id") + registered_files.count()
            )
            registered_files = folder.write_table(
                "table", registered_files.unionByName(new_entries)
            )
        return ExportFiles(
            self.location,
            files.join(registered_files, key_columns).select(
                "stored_as", "file_id", "file_name"
            ),
        )

    def lines(self) -> DataFrame:
        """Read the data lines as ``file_id`` (if assigned), ``file_name``, 1-based ``line_no`` and ``raw_text``.

        Large files are split into blocks and read in parallel. A line's number is its position within
        its block plus the line counts of the file's preceding blocks.
        """
        text_df = self.location.spark.read.text(
            self.location.require("export").path, lineSep="\n"
        )
        block_key = ["stored_as", "block"]
        num_partitions = max(
            shuffle_partitions(self.location.spark),
            self.location.size() // BYTES_PER_TASK,
        )
        raw_lines = text_df.selectExpr(
            "_metadata.file_name AS stored_as",
            "_metadata.file_block_start AS block",
            "binary(value) AS bytes",
        )
        lines = checkpointed(
            raw_lines.coalesce(num_partitions).withColumn(
                "line_id", F.monotonically_increasing_id()
            )
        )
        blocks = lines.groupBy(*block_key).agg(
            F.count("*").alias("n"), F.max("line_id").alias("last_id")
        )
        last_line_no = F.sum("n").over(Window.partitionBy("stored_as").orderBy("block"))
        blocks = blocks.select(
            *block_key, (last_line_no - F.col("last_id")).alias("shift")
        )
        if self.names is None:
            blocks = blocks.selectExpr(
                "*", "bigint(NULL) AS file_id", f"{NAME_AS_WRITTEN} AS file_name"
            )
        else:
            blocks = blocks.join(self.names, "stored_as")
        lines_with_offsets = join_lookups(
            lines, Lookup.measure(checkpointed(blocks), *block_key), row_id=["line_id"]
        )
        return _extract_data_lines(
            lines_with_offsets.selectExpr(
                "file_id", "file_name", "line_id + shift AS line_no", "bytes"
            )
        )


def _extract_data_lines(lines: DataFrame) -> DataFrame:
    """Drop title, header and empty lines, then decode the rest and strip the trailing carriage return."""
    data_lines = lines.filter(
        f"line_no > {LEADING_LINES} AND bytes NOT IN (X'', X'0D')"
    )
    # Parsing costs far more than shuffling, so repartition first to remove skew from uneven file sizes.
    data_lines = data_lines.repartition("file_name", "line_no").withColumn(
        "line", decode_cp1251("bytes")
    )
    text = F.expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    return data_lines.withColumn("raw_text", text).drop("bytes", "line")


def write_files(chunks: DataFrame, folder: Folder) -> None:
    """Write ``content`` to the file named by ``stored_as``, directly from the executors.

    A file may span multiple rows, which must be contiguous within a single partition.
    """
    # Convert Hadoop's file and S3 URI schemes to the forms Arrow expects.
    uri = re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", folder.qualified()))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = pyarrow.fs.FileSystem.from_uri(quote(uri, safe=":/@"))
        # Write to a hidden temp file that readers skip, so a failed task never exposes a partial file.
        temp_path = f"{path}/.draft-{TaskContext.get().taskAttemptId()}"
        rows = (
            row
            for batch in batches
            for row in zip(batch["stored_as"].to_pylist(), batch["content"])
        )
        for file_name, file_chunks in itertools.groupby(rows, key=lambda row: row[0]):
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                for _, content in file_chunks:
                    stream.write(content.as_buffer())
            file_system.move(temp_path, f"{path}/{file_name}")
            yield pa.record_batch({"stored_as": [file_name]})

    chunks.mapInArrow(write_partition, "stored_as string").write.format("noop").mode(
        "append"
    ).save()
