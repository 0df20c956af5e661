"""Versioned output folders on any Hadoop-compatible file system.

Nothing is overwritten in place. A job publishes all of its outputs as the next numbered version::

    <output>/features/v000002/table/...
    <output>/features/v000002/feature_list.txt
    <output>/features/v000002/_COMPLETE

Readers use the latest committed version, so a rerun replaces the previous outputs atomically and
a failed run leaves them untouched.
"""

from __future__ import annotations

import csv
import hashlib
import io
import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudsieve.session import collect_at_most, log, create_small_dataframe

COMPLETION_MARKER = "_COMPLETE"
MAX_SUMMARY_ROWS = 100_000

# RFC 4180 with strings preserved verbatim. Null is an empty field and an empty string is "".
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Folder:
    """A storage location for write-once tables, exports and small files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    def on_hadoop(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _glob(self, pattern: str) -> list[str]:
        file_system, path = (self / pattern).on_hadoop()
        return sorted(
            status.getPath().toString() for status in file_system.globStatus(path) or []
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self.on_hadoop()
        return file_system.exists(path)

    def require(self, description: str) -> Folder:
        """Return this location if it exists; otherwise raise ``FileNotFoundError`` with ``description``."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found at {self.path}")
        return self

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self.on_hadoop()
        return file_system.makeQualified(path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self.on_hadoop()
        return file_system.getContentSummary(path).getLength()

    def fingerprint(self) -> str:
        """Return a hash that changes when a file under this path is added, removed or rewritten.

        The hash covers each file's path, length and modification time. Published versions are
        immutable, so only their completion marker is checked.
        """
        file_system, marker = (self / COMPLETION_MARKER).on_hadoop()
        if file_system.exists(marker):
            metadata = file_system.getFileStatus(marker).getModificationTime()
        else:
            df = (
                self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(self.path)
            )
            metadata = tuple(
                df.selectExpr(
                    "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
                ).first()
            )
        return hashlib.sha256(repr((self.qualified(), metadata)).encode()).hexdigest()

    def versions(self, name: str) -> list[Folder]:
        """List the committed versions of ``name``, oldest first."""
        markers = (self / name)._glob(f"v*/{COMPLETION_MARKER}")
        versions = [self / name / marker.split("/")[-2] for marker in markers]
        return sorted(versions, key=lambda version: version_number(version.name))

    def latest(self, name: str) -> Folder:
        """Return the latest committed version of ``name``."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"no complete '{name}' under {self.path}")
        return versions[-1]

    @contextmanager
    def publish(self, name: str, label: str = "") -> Iterator[Folder]:
        """Yield a new folder and commit it as the latest version of ``name`` if the block succeeds."""
        existing_numbers = [
            version_number(path.rsplit("/", 1)[-1])
            for path in (self / name)._glob("v[0-9]*")
        ]
        prefix = f"v{max(existing_numbers, default=0) + 1:06d}"
        version = self / name / (f"{prefix}-{label}" if label else prefix)
        yield version
        version.write_text(COMPLETION_MARKER, "")
        log.info("published %s", version.path)

    def stage(
        self, name: str, build: Callable[..., None], *inputs: Folder, **settings
    ) -> Folder:
        """Publish and return a version of ``name`` written by ``build(folder, *inputs, **settings)``.

        The latest version is reused if it was built from the same inputs and settings.
        """
        cache_key = {
            "inputs": [source.fingerprint() for source in inputs],
            "settings": repr(settings),
        }
        versions = self.versions(name)
        if versions and versions[-1].read_json("origin.json") == cache_key:
            log.debug("reusing %s", versions[-1].path)
            return versions[-1]
        with self.publish(name) as folder:
            build(folder, *inputs, **settings)
            folder.write_json("origin.json", cache_key)
        return folder

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet((self / name).path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet((self / name).path)

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table with the schema it was written with."""
        return self.spark.read.parquet((self / name).path)

    def write_csv(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> None:
        """Export ``df`` as CSV files, each with a header."""
        df.write.options(**CSV_FORMAT).csv((self / name).path, compression=compression)

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a CSV export, distinguishing nulls from empty strings."""
        reader = self.spark.read.options(**CSV_FORMAT, multiLine=True, nullValue="\0")
        return reader.schema(schema).csv((self / name).path)

    def write_summary(self, name: str, df: DataFrame) -> DataFrame:
        """Collect ``df`` and write it to a single ``<name>.csv`` file. Its size must not grow with the input."""
        rows = collect_at_most(df, MAX_SUMMARY_ROWS, f"rows of {name}")
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([df.columns, *rows])
        self.write_text(f"{name}.csv", buffer.getvalue())
        return create_small_dataframe(self.spark, rows, df.schema)

    def write_records(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> None:
        """Export ``df`` as JSON Lines."""
        df.write.json(
            (self / name).path, compression=compression, ignoreNullFields=False
        )

    def read_records(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a JSON Lines export."""
        return self.spark.read.schema(schema).json((self / name).path)

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        file_system, path = (self / name).on_hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        file_system, path = (self / name).require(name).on_hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        """Write a short ordered list, one item per line."""
        self.write_text(name, "".join(f"{line}\n" for line in lines))

    def read_lines(self, name: str) -> list[str]:
        """Read lines in order, stripping whitespace and skipping blank lines."""
        return [
            line.strip() for line in self.read_text(name).splitlines() if line.strip()
        ]

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document, such as a configuration."""
        self.write_text(
            name, json.dumps(document, indent=2, ensure_ascii=False, default=str)
        )

    def read_json(self, name: str) -> Any:
        """Read a small JSON document."""
        return json.loads(self.read_text(name))

    def report(self, name: str, metrics: Any) -> None:
        """Log ``metrics`` and save them alongside the outputs as ``<name>.json``."""
        log.info("%s: %s", name, metrics)
        self.write_json(f"{name}.json", metrics)


def version_number(name: str) -> int:
    """Parse the version number from a folder name, such as 12 from ``v000012-label``."""
    return int(name[1:].partition("-")[0])
