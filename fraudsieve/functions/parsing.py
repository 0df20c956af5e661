"""Parsers for dirty input. Malformed values become null instead of raising or producing NaN."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The only accepted timestamp format: 2024-01-31 23:05:09.000
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"

# Optional sign, digits with an optional decimal point, optional exponent. Surrounding spaces are allowed.
NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Bytes 128-255 and the characters they decode to in Windows-1251 and Latin-1.
_NON_ASCII_BYTES = bytes(range(128, 256))
_CP1251_CHARS = _NON_ASCII_BYTES.decode("cp1251", errors="replace")
_LATIN1_CHARS = _NON_ASCII_BYTES.decode("latin-1")


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def remove_quotes(text: Column | str) -> Column:
    """Remove all single quotes, which the exports use to wrap timestamps."""
    return F.replace(text, F.lit("'"))


def read_time(text: Column | str) -> Column:
    """Parse a string as ``timestamp_ntz``, which is independent of the session time zone."""
    unquoted = remove_quotes(text)
    return F.when(unquoted.rlike(TIMESTAMP_PATTERN), unquoted.try_cast("timestamp_ntz"))


def read_date(text: Column | str) -> Column:
    """Parse a timestamp string and return its date."""
    return read_time(text).cast("date")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a date or ``timestamp_ntz`` as a timestamp string.

    Avoids ``date_format``, which would convert through the session time zone.
    """
    text = as_column(timestamp).cast("timestamp_ntz").cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 23, "0"
    )


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    value = as_column(column)
    return F.when(F.abs(value) < math.inf, value)


def read_number(text: Column | str) -> Column:
    """Parse a string as a finite double. Stricter than a cast, which accepts ``inf`` and ``1d``."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def read_whole_number(text: Column | str) -> Column:
    """Parse a string as a 64-bit integer. Accepts ``12.0`` and ``1e3``, but not ``12.5``."""
    text = as_column(text)
    magnitude = F.abs(text.try_cast("double"))
    # Use a decimal because a double loses integer precision above 2**53.
    decimal_value = text.try_cast("decimal(38,19)")
    fallback = F.when(~text.rlike("^[^eE]*[1-9]"), 0).when(
        magnitude.between(1, 2.0**63) & (decimal_value == F.floor(decimal_value)),
        decimal_value.try_cast("bigint"),
    )
    return F.when(
        text.rlike(NUMBER_PATTERN), F.coalesce(text.try_cast("bigint"), fallback)
    )


def cast_numeric_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast string or numeric ``columns`` to double. Malformed and non-finite values become null."""
    dtypes = dict(df.dtypes)

    def to_double(column: str) -> Column:
        if dtypes[column] == "string":
            return read_number(column)
        value = F.expr(f"double(`{column}`)")
        return finite_or_null(value) if dtypes[column] in ("float", "double") else value

    return df.withColumns({column: to_double(column) for column in columns})


def decode_cp1251(content: Column | str) -> Column:
    """Decode bytes as Windows-1251, a charset that Spark's ``decode`` doesn't support."""
    latin1_text = F.decode(content, "ISO-8859-1")
    is_ascii = F.octet_length(latin1_text) == F.octet_length(content)
    return F.when(is_ascii, latin1_text).otherwise(
        F.translate(latin1_text, _LATIN1_CHARS, _CP1251_CHARS)
    )
