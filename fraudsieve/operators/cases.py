"""Build, search and export investigation cases from flagged transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions.metrics import sum_counts
from fraudsieve.functions.parsing import finite_or_null
from fraudsieve.functions.scores import DEFAULT_THRESHOLD, apply_threshold, risk_band
from fraudsieve.operators.joins import Lookup, join_lookups
from fraudsieve.operators.ordering import top_n
from fraudsieve.session import run_concurrently, create_small_dataframe
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import checkpointed

PAGE_ROWS = 100
RECIPIENT_DISPLAY_LENGTH = 30
RISK_BANDS = ("high", "medium", "low")

# Text exports are about 20 times the size of the stored feature table, so they are gzipped above this table size.
PLAIN_EXPORT_BYTES = 16 * 2**20

# A valid search ID: digits with an optional sign and optional surrounding spaces.
TYPED_ID = r"^ *+[+-]?\d++ *+\z"


def get_flagged_scores(
    score_log: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``txn_id`` and ``fraud_probability`` for the test transfers flagged by the main model."""
    flagged_df = score_log.filter(
        (F.col("holdout") == "test") & F.col("p_main").between(threshold, 1)
    )
    return flagged_df.selectExpr("txn_id", "p_main AS fraud_probability").distinct()


def build_flagged_cases(transfers: DataFrame, flagged_scores: DataFrame) -> DataFrame:
    """Join transfers to their flagged scores and select the columns shown to investigators."""
    return transfers.join(flagged_scores, "txn_id").select(
        "txn_id",
        "fraud_probability",
        finite_or_null("amount").alias("amount"),
        "cst_dim_id",
        "direction",
    )


def format_review_page(cases: DataFrame, count: int = PAGE_ROWS) -> DataFrame:
    """Format the first ``count`` cases, ordered by ``txn_id``, for display."""
    return top_n(cases, count, "row_no", "txn_id").select(
        "txn_id",
        "row_no",
        risk_band("fraud_probability").alias("risk_band"),
        F.expr("format_string('%.4f', fraud_probability) AS probability_text"),
        F.expr("nvl2(amount, format_string('%.2f', amount), 'N/A') AS amount_text"),
        F.expr("nvl(string(cst_dim_id), 'N/A') AS client_text"),
        F.expr(
            f"nvl(left(direction, {RECIPIENT_DISPLAY_LENGTH}), 'N/A') AS recipient_text"
        ),
    )


def search_cases(searches: DataFrame, cases: DataFrame) -> DataFrame:
    """Look up each ``typed_text`` as a transaction ID and return the outcome with any matching case."""
    is_id = F.col("typed_text").rlike(TYPED_ID)
    parsed_searches = searches.select(
        "lookup_id",
        F.expr("nvl(typed_text, '') = '' AS is_empty"),
        is_id.alias("is_id"),
        F.when(is_id, F.col("typed_text").try_cast("bigint")).alias("asked_id"),
    )
    case_lookup = Lookup.measure(
        checkpointed(cases.selectExpr("txn_id AS asked_id", "*")), "asked_id"
    )
    outcome_expr = """CASE
        WHEN is_empty THEN 'empty' WHEN NOT is_id THEN 'invalid'
        WHEN txn_id IS NULL THEN 'not_found' ELSE 'found' END AS outcome"""
    return join_lookups(parsed_searches, case_lookup, row_id=["lookup_id"]).selectExpr(
        "lookup_id", outcome_expr, *cases.columns
    )


def summarise_run(
    scored_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count prediction outcomes per risk band and overall. Only flagged rows labelled as fraud count as caught."""
    count_conditions = {
        "n_rows": "true",
        "flagged_rows": "flagged",
        "actual_fraud": "label = 1",
        "caught_fraud": "flagged AND label = 1",
        "false_alarms": "flagged AND label = 0",
        "flagged_unlabelled": "flagged AND nvl(label, -1) NOT IN (0, 1)",
    }
    counts = (
        scored_df.withColumn("flagged", apply_threshold("score", threshold) == 1)
        .groupBy(risk_band("score").alias("band"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    bands = create_small_dataframe(
        scored_df.sparkSession, [(band,) for band in RISK_BANDS], "band string"
    )
    return (
        counts.unionByName(bands, allowMissingColumns=True)
        .withColumn("risk_band", F.expr("explode(array(band, 'all'))"))
        .groupBy("risk_band")
        .agg(*sum_counts(*count_conditions))
    )


def export_cases(flagged_rows: DataFrame, folder: Folder) -> DataFrame:
    """Write flagged feature rows as a table, CSV and JSON records. Large text exports are gzipped."""
    table = folder.write_table("table", flagged_rows)
    compression = "gzip" if (folder / "table").size() > PLAIN_EXPORT_BYTES else None
    run_concurrently(
        folder.spark,
        lambda: folder.write_csv("csv", table, compression),
        lambda: folder.write_records("json", table, compression),
    )
    return table
