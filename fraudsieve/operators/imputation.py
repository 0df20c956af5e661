"""Impute nulls with values fitted on a reference dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.operators.profiling import most_frequent
from fraudsieve.operators.quantiles import medians
from fraudsieve.session import run_concurrently


def fit_fill_values(
    df: DataFrame, numeric_columns: Sequence[str], string_columns: Sequence[str]
) -> dict[str, float | str]:
    """Return the median of each numeric column and the mode of each string column.

    Columns with no non-null values are omitted.
    """
    column_medians, column_modes = run_concurrently(
        df.sparkSession,
        lambda: medians(df, numeric_columns),
        lambda: dict(
            most_frequent(df, string_columns, 1)
            .select("column_name", "category")
            .collect()
        ),
    )
    return {
        column: value
        for column, value in (column_medians | column_modes).items()
        if value is not None
    }


def impute_nulls(df: DataFrame, fill_values: Mapping[str, float | str]) -> DataFrame:
    """Replace nulls with ``fill_values`` and record the number of imputed values per row in ``filled_cells``."""
    null_count_expr = " + ".join(
        ["0", *(f"int(`{column}` IS NULL)" for column in fill_values)]
    )
    counted_df = df.withColumn("filled_cells", F.expr(null_count_expr))
    return counted_df.fillna(dict(fill_values)) if fill_values else counted_df
