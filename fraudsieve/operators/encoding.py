"""Label encoding for categorical columns and target encoding for recipients."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.operators.joins import (
    Lookup,
    join_lookups,
    is_small,
    estimate_row_bytes,
)
from fraudsieve.operators.ordering import add_row_numbers
from fraudsieve.operators.parties import (
    RECIPIENT_KEY,
    aggregate_by_recipient,
    label_count_aggregates,
)
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import checkpointed

MISSING_CATEGORY = "nan"
UNSEEN_CODE = -1


def count_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null value counts for string columns as ``column_name``, ``category``, ``n_rows``."""
    return (
        rows.unpivot([], list(columns), "column_name", "category")
        .filter("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_rows"))
    )


def fill_missing_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with ``MISSING_CATEGORY``. Required before both fitting and encoding."""
    return rows.fillna(MISSING_CATEGORY, list(columns))


@dataclass(frozen=True)
class CategoryCodes:
    """A saved label encoding. Each code is the category's zero-based index in its column, in code-point order."""

    table: DataFrame
    size_bytes: dict[str, int]

    @property
    def columns(self) -> list[str]:
        """The categorical columns covered by this encoding."""
        return list(self.size_bytes)

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str], folder: Folder
    ) -> CategoryCodes:
        """Fit and save codes for the categories in ``rows``. Supports columns of any cardinality."""
        counts = checkpointed(
            count_categories(fill_missing_categories(rows, columns), columns)
        )
        sizes = dict.fromkeys(columns, 0) | dict(
            counts.groupBy("column_name")
            .agg(F.sum(estimate_row_bytes(counts)))
            .collect()
        )
        if is_small(folder.spark, max(sizes.values())):
            column_window = Window.partitionBy("column_name").orderBy("category")
            ranked_df = counts.withColumn("place", F.row_number().over(column_window))
        else:
            ranked_df = add_row_numbers(
                counts, "place", ["category"], by=["column_name"]
            )
        return cls(
            ranked_df.selectExpr(
                "column_name", "category", "int(place - 1) AS code", "n_rows"
            ),
            sizes,
        ).save(folder)

    def save(self, folder: Folder) -> CategoryCodes:
        """Write the codes to ``folder`` and return an instance backed by the saved table."""
        folder.write_json("code_sizes.json", self.size_bytes)
        return CategoryCodes(folder.write_table("codes", self.table), self.size_bytes)

    @classmethod
    def load(cls, folder: Folder) -> CategoryCodes:
        """Load the codes saved by ``fit``."""
        return cls(folder.read_table("codes"), folder.read_json("code_sizes.json"))

    def lookups(self) -> list[Lookup]:
        """Return one lookup per column, mapping each category to ``<column>_encoded``."""

        def get_column_codes(column: str) -> DataFrame:
            column_codes = self.table.filter(f"column_name = '{column}'")
            return column_codes.selectExpr(
                f"category AS {column}", f"code AS {column}_encoded"
            )

        return [
            Lookup(get_column_codes(column), (column,), size)
            for column, size in self.size_bytes.items()
        ]

    def unseen_codes(self) -> dict[str, int]:
        """Return the fill value for unseen categories in each encoded column."""
        return {f"{column}_encoded": UNSEEN_CODE for column in self.columns}

    def encode(self, rows: DataFrame, row_id: Sequence[str]) -> DataFrame:
        """Add ``<column>_encoded`` for every fitted column."""
        filled_df = fill_missing_categories(rows, self.columns)
        return join_lookups(filled_df, *self.lookups(), row_id=row_id).fillna(
            self.unseen_codes()
        )


def leave_one_out_fraud_rate(rows: DataFrame) -> DataFrame:
    """Compute the leave-one-out fraud rate of each row's recipient over the training rows (``is_train``).

    Adds ``evidence_rows`` and ``recipient_fraud_rate``. A row's own label is excluded to avoid target leakage.
    """
    label_counts = checkpointed(
        aggregate_by_recipient(rows.filter("is_train"), *label_count_aggregates())
    )
    other_row_count = "coalesce(labelled_rows - int(is_train), 0)"
    other_fraud_count = "fraud_rows - if(is_train, target, 0)"
    return join_lookups(rows, Lookup.measure(label_counts, RECIPIENT_KEY)).selectExpr(
        *rows.columns,
        f"{other_row_count} AS evidence_rows",
        f"try_divide({other_fraud_count}, {other_row_count}) AS recipient_fraud_rate",
    )
