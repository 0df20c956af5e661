"""DuckDB reference queries for the expected output of the ingest jobs."""

from fraudsieve.columns import DEVICE_COLUMNS, MEASURE_COLUMNS, PATTERN_VALUE_COLUMNS
from fraudsieve.plans.inputs_sql import number_of, parse_timestamp_sql

_CP1251_HIGH_CODE_POINTS = [
    ord(char) for char in bytes(range(128, 256)).decode("cp1251", errors="replace")
]


def _parse_integer_sql(text: str) -> str:
    cast_expr = f"try_cast(try_cast({text} AS DECIMAL(38, 10)) AS BIGINT)"
    return f"if({number_of(text)} % 1 = 0, {cast_expr}, NULL)"


def _latest_deliveries_sql(feed_name: str) -> str:
    return f"""
    SELECT file_name, hex(content) AS digits FROM export_files WHERE feed = '{feed_name}'
    QUALIFY file_id = max(file_id) OVER (PARTITION BY file_name)"""


def _lines(
    files_query: str, column_exprs: dict[str, str], valid_time_condition: str
) -> str:
    quoted_field_regex = '"(?:[^"]|"")*"'
    return rf"""
WITH files AS (
    SELECT file_name, [('0x' || byte)::INT FOR byte IN regexp_extract_all(digits, '..')] AS bytes FROM ({files_query})),
texts AS (
    SELECT file_name, string_split(
        array_to_string([chr(if(b < 128, b, {_CP1251_HIGH_CODE_POINTS}[b - 127])) FOR b IN bytes], ''), chr(10)) AS lines
    FROM files),
lines AS (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no, regexp_replace(unnest(lines), '\r$', '') AS line
    FROM texts),
split AS (
    SELECT file_name, line_no,
        [nullif(if(regexp_full_match(field, '{quoted_field_regex}'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ';', '({quoted_field_regex}|[^;]*);', 1)] AS fields
    FROM lines WHERE line_no > 2 AND line != ''),
typed AS (
    SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())}
    FROM (SELECT file_name, line_no, if(len(fields) = {len(column_exprs)}, fields, NULL) AS f FROM split))
SELECT file_name, line_no, if(f IS NULL, 'bad_shape', if({valid_time_condition}, 'ok', 'bad_time')) AS status,
    {", ".join(column_exprs)}
FROM typed"""


def transaction_lines_sql(files_query: str) -> str:
    """Return SQL that parses transaction files from a query of ``file_name`` and ``digits`` (hex-encoded content)."""
    column_exprs = {
        "cst_dim_id": _parse_integer_sql("f[1]"),
        "transdate": f"{parse_timestamp_sql('f[2]')}::DATE",
        "transdatetime": parse_timestamp_sql("f[3]"),
        "amount": number_of("f[4]"),
        "direction": "f[5]",
        "target": f"if({_parse_integer_sql('f[6]')} IN (0, 1), {_parse_integer_sql('f[6]')}, NULL)::INT",
    }
    return _lines(
        files_query, column_exprs, "transdate IS NOT NULL AND transdatetime IS NOT NULL"
    )


def pattern_lines_sql(files_query: str) -> str:
    """Return SQL that parses login-pattern files. See ``transaction_lines_sql`` for the input columns."""
    column_exprs = {
        "cst_dim_id": _parse_integer_sql("f[1]"),
        "transdate": f"{parse_timestamp_sql('f[2]')}::DATE",
    }
    column_exprs |= {
        name: f"f[{index}]" for index, name in enumerate(DEVICE_COLUMNS, start=3)
    }
    column_exprs |= {
        name: number_of(f"f[{index}]")
        for index, name in enumerate(MEASURE_COLUMNS, start=5)
    }
    return _lines(files_query, column_exprs, "transdate IS NOT NULL")


def merged_lines_sql(transactions_query: str, patterns_query: str) -> str:
    """Return SQL that left-joins valid transaction lines to login-pattern lines on client and date."""
    return f"""
SELECT t.file_name AS txn_file, t.line_no AS txn_line, p.file_name AS pattern_file, p.line_no AS pattern_line,
    cst_dim_id, transdate AS trans_date, transdatetime AS trans_datetime, amount, direction, target,
    {", ".join(PATTERN_VALUE_COLUMNS)}
FROM ({transactions_query}) t LEFT JOIN ({patterns_query}) p USING (status, cst_dim_id, transdate)
WHERE status = 'ok'"""


INGEST_TRANSACTION_FILES = transaction_lines_sql(_latest_deliveries_sql("transactions"))
INGEST_PATTERN_FILES = pattern_lines_sql(_latest_deliveries_sql("patterns"))
MERGE_EXPORT_FILES = merged_lines_sql(INGEST_TRANSACTION_FILES, INGEST_PATTERN_FILES)

TABLES_FROM_EXPORTS = f"""
SELECT short_id * {2**32} + line_no AS txn_id, cst_dim_id,
    strftime(transdate, '%Y-%m-%d 00:00:00.000') AS transdate,
    strftime(transdatetime, '%Y-%m-%d %H:%M:%S.%g') AS transdatetime, amount, direction, target
FROM ({INGEST_TRANSACTION_FILES})
JOIN (SELECT file_name, max(file_id) AS file_id FROM export_files WHERE feed = 'transactions' GROUP BY file_name)
    USING (file_name)
JOIN (
    SELECT file_id, CASE
        WHEN file_id >= {2**30} THEN {2**30 - 1} + count(*) FILTER (file_id >= {2**30}) OVER (ORDER BY file_id)
        WHEN file_id < -{2**30} THEN -{2**31 + 1} + count(*) OVER (ORDER BY file_id)
        ELSE file_id END AS short_id
    FROM (SELECT DISTINCT file_id FROM export_files)) USING (file_id)
WHERE status = 'ok'"""
