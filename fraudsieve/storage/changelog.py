"""Persisted tables whose upsert cost scales with the size of the change rather than the table."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudsieve.session import create_small_dataframe
from fraudsieve.storage.folder import Folder, version_number

# Compact the table when pending changes reach this count or this fraction of the snapshot size.
MAX_PENDING_CHANGES = 500
MAX_PENDING_FRACTION = 0.5


class ChangeLog:
    """A single-writer, merge-on-read Parquet table stored as a snapshot plus subsequent changes.

    ``combine`` merges the rows of the snapshot and changes, preserving the schema; without it the
    table is append-only. Each change is named and committed atomically, so reapplying it after a
    failure neither loses nor duplicates rows.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = schema
        self.combine = combine
        self.cluster_by = cluster_by
        self._changes = {
            _version_label(change): change for change in folder.versions("changes")
        }
        self._snapshot = folder.versions("snapshots")[-1:]
        last_compacted_version = (
            int(_version_label(self._snapshot[0])) if self._snapshot else 0
        )
        self._pending = [
            c
            for c in self._changes.values()
            if version_number(c.name) > last_compacted_version
        ]

    def applied(self) -> list[str]:
        """Return the names of the applied changes in commit order."""
        return list(self._changes)

    def apply(self, name: str | int, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the change ``name``, unless that change has already been applied.

        The rows within ``df`` must already be combined. Returns the change as read from storage.
        """
        name = str(name)
        if not re.fullmatch(r"[\w.-]+", name, re.ASCII):
            raise ValueError(
                f"a change is named with letters, digits, '_', '.' and '-', not {name!r}"
            )
        if name not in self._changes:
            with self.folder.publish("changes", name) as change:
                change.write_table("rows", df.to(self.schema.toNullable()))
            self._changes[name] = change
            self._pending.append(change)
            if self._compaction_is_due():
                self.compact()
        return self._read([self._changes[name]])

    def read(self) -> DataFrame:
        """Read the table as of the last committed change."""
        parts = self._snapshot + self._pending
        return (
            self.combine(self._read(parts))
            if self.combine and len(parts) > 1
            else self._read(parts)
        )

    def compact(self) -> None:
        """Merge pending changes into a new snapshot that physically omits superseded rows."""
        if not self._pending:
            return
        df = self.read()
        if self.cluster_by:
            df = clustered(df, self.cluster_by)
        with self.folder.publish(
            "snapshots", str(version_number(self._pending[-1].name))
        ) as snapshot:
            snapshot.write_table("rows", df)
        self._snapshot, self._pending = [snapshot], []

    def _compaction_is_due(self) -> bool:
        base, *deltas = self._snapshot + self._pending
        if len(deltas) >= MAX_PENDING_CHANGES:
            return True
        return (
            bool(deltas)
            and sum(delta.size() for delta in deltas)
            >= MAX_PENDING_FRACTION * base.size()
        )

    def _read(self, parts: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        if not parts:
            return create_small_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(
            *((part / "rows").path for part in parts)
        )


def clustered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``columns`` to enable data skipping for filters on the first column."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def latest_by(
    version_col: str, keys: Sequence[str], totals: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``combine`` function that keeps the row with the highest ``version_col`` and sums ``totals`` per key."""

    def combine(df: DataFrame) -> DataFrame:
        value_columns = [
            column for column in df.columns if column not in (*keys, *totals)
        ]
        aggregated_df = df.groupBy(*keys).agg(
            F.expr(
                f"max_by(struct({', '.join(value_columns)}), {version_col}) AS latest"
            ),
            *(F.sum(column).alias(column) for column in totals),
        )
        return aggregated_df.select("*", "latest.*").selectExpr(*df.columns)

    return combine


def _version_label(version: Folder) -> str:
    return version.name.partition("-")[2]
