"""Build the model-ready feature table from merged rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.columns import (
    CATEGORY_COLUMNS,
    DEVICE_COLUMNS,
    EXPORT_KEY,
    FEATURES,
    MEASURE_COLUMNS,
    ROW_KEY,
    NON_FEATURE_COLUMNS,
)
from fraudsieve.functions.features import (
    AMOUNT,
    BEHAVIOUR_FEATURES,
    CLIENT_FEATURES,
    RECIPIENT_FEATURES,
    RECIPIENT_DIVERSITY_FEATURES,
    TEMPORAL_FEATURES,
    add_derived_columns,
    transaction_time,
)
from fraudsieve.operators import parties
from fraudsieve.operators.encoding import CategoryCodes, fill_missing_categories
from fraudsieve.operators.joins import Lookup, join_lookups
from fraudsieve.operators.quantiles import medians
from fraudsieve.session import run_concurrently
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import materialize

FEATURE_LIST_FILE = "feature_list.txt"

# Nullable features, grouped by the level they are computed at. Flags and category codes are never null.
ROW_LEVEL_FEATURES = (
    "amount",
    "amount_log",
    "hour",
    "day_of_week",
    "day_of_month",
    "month",
    *MEASURE_COLUMNS,
)
CLIENT_LEVEL_FEATURES = (*parties.CLIENT_STATISTICS, "recipient_frequency_ratio")
RECIPIENT_LEVEL_FEATURES = parties.RECIPIENT_STATISTICS
ROW_CLIENT_FEATURES = ("amount_deviation_from_mean", "login_to_trans_ratio")


@dataclass(frozen=True)
class FeatureBuilder:
    """Builds features from saved party statistics, category codes and imputation medians.

    A fitted builder produces the same features for a row in any batch, so it is saved with the model.
    """

    features: list[str]
    clients: Lookup
    recipients: Lookup
    codes: CategoryCodes
    medians: dict[str, float]

    @classmethod
    def fit(cls, merged_df: DataFrame, folder: Folder) -> FeatureBuilder:
        """Fit on a materialized merged table and save to ``folder``.

        Behaviour features are omitted if ``merged_df`` has no pattern columns. Medians cover all rows
        without building the wide table: a party's statistic is constant across its rows, so it is
        enough to weight it by the party's row count.
        """
        spark = folder.spark
        df = add_row_features(merged_df)

        def fit_clients() -> tuple[Lookup, dict[str, float]]:
            clients = parties.fit_client_statistics(merged_df, folder)
            client_medians, row_client_medians = run_concurrently(
                spark,
                lambda: _compute_medians(
                    add_derived_columns(clients.table, RECIPIENT_DIVERSITY_FEATURES),
                    CLIENT_LEVEL_FEATURES,
                    weight="client_trans_count",
                ),
                lambda: _compute_row_client_medians(merged_df, clients),
            )
            return clients, client_medians | row_client_medians

        def fit_recipients() -> tuple[Lookup, dict[str, float]]:
            recipients = parties.fit_recipient_statistics(merged_df, folder)
            return recipients, _compute_medians(
                recipients.table,
                RECIPIENT_LEVEL_FEATURES,
                weight="recipient_popularity",
            )

        (
            (clients, client_medians),
            (recipients, recipient_medians),
            codes,
            row_medians,
        ) = run_concurrently(
            spark,
            fit_clients,
            fit_recipients,
            lambda: CategoryCodes.fit(
                df, _get_existing_columns(df, CATEGORY_COLUMNS), folder
            ),
            lambda: _compute_medians(df, _get_existing_columns(df, ROW_LEVEL_FEATURES)),
        )
        feature_medians = row_medians | client_medians | recipient_medians
        available_columns = {
            *df.columns,
            *feature_medians,
            *RECIPIENT_FEATURES,
            *_get_client_feature_definitions(merged_df),
            *codes.unseen_codes(),
        }
        features = [name for name in FEATURES if name in available_columns]
        folder.write_json("medians.json", feature_medians)
        folder.write_lines(FEATURE_LIST_FILE, features)
        return cls(features, clients, recipients, codes, feature_medians)

    def save(self, folder: Folder) -> None:
        """Save a copy of the builder to another folder."""
        folder.write_json("medians.json", self.medians)
        folder.write_lines(FEATURE_LIST_FILE, self.features)
        run_concurrently(
            folder.spark,
            lambda: folder.write_table("clients", self.clients.table),
            lambda: folder.write_table("recipients", self.recipients.table),
            lambda: self.codes.save(folder),
        )

    @classmethod
    def load(cls, folder: Folder) -> FeatureBuilder:
        """Load a builder written by ``fit`` or ``save``."""
        features = folder.read_lines(FEATURE_LIST_FILE)
        tables = run_concurrently(
            folder.spark,
            lambda: parties.load_client_statistics(folder),
            lambda: parties.load_recipient_statistics(folder),
            lambda: CategoryCodes.load(folder),
        )
        return cls(features, *tables, folder.read_json("medians.json"))

    def narrowed_to(self, transfers: DataFrame) -> FeatureBuilder:
        """Return a builder filtered to the parties in ``transfers``. Cheaper for small batches with large lookups."""
        return replace(
            self,
            clients=self.clients.narrowed_to(transfers),
            recipients=self.recipients.narrowed_to(transfers),
        )

    def transform(self, merged_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Build the feature table for merged rows, including unseen clients, recipients and categories.

        Lookups are joined before deriving features, while rows are narrow. Nulls are imputed last, so that
        no flag or ratio uses an imputed value. ``passthrough_columns`` are included unchanged.
        """
        code_lookups = dict(zip(self.codes.columns, self.codes.lookups()))
        device_lookups = {
            name: code_lookups.pop(name)
            for name in DEVICE_COLUMNS
            if name in code_lookups
        }
        df = (
            fill_missing_categories(merged_df, list(device_lookups))
            if device_lookups
            else merged_df
        )
        df = join_lookups(
            df,
            self.recipients,
            self.clients,
            *device_lookups.values(),
            row_id=_get_row_id_columns(merged_df),
        )
        df = fill_missing_categories(add_row_features(df), list(code_lookups))
        # Time of day and amount band have a small, fixed set of values, so their lookups are safe to broadcast.
        for name, lookup in code_lookups.items():
            df = df.join(F.broadcast(lookup.table), name, "left")
        df = add_derived_columns(
            parties.fill_unseen_party_counts(df),
            _get_client_feature_definitions(merged_df) | RECIPIENT_FEATURES,
        )
        fill_values = self.medians | self.codes.unseen_codes()
        return df.selectExpr(
            *_get_existing_columns(merged_df, NON_FEATURE_COLUMNS),
            *(
                f"nvl(double({name}), {fill_values.get(name, 0)!r}D) AS {name}"
                for name in self.features
            ),
            *passthrough_columns,
        )


def add_row_features(merged_df: DataFrame) -> DataFrame:
    """Add the time and amount features, which depend only on the row itself."""
    timestamped_df = merged_df.withColumn("trans_datetime", transaction_time(merged_df))
    return add_derived_columns(timestamped_df, TEMPORAL_FEATURES | AMOUNT)


def _get_client_feature_definitions(merged_df: DataFrame) -> dict[str, str]:
    return (
        CLIENT_FEATURES | BEHAVIOUR_FEATURES
        if set(MEASURE_COLUMNS) <= set(merged_df.columns)
        else CLIENT_FEATURES
    )


def _compute_medians(
    df: DataFrame, features: Iterable[str], weight: str = "1"
) -> dict[str, float]:
    """Return each feature's median for imputation, or 0 if it has no non-null values."""
    feature_exprs = {name: f"double({name})" for name in features}
    medians_by_expr = medians(df, list(feature_exprs.values()), weight)
    return {name: medians_by_expr[expr] or 0.0 for name, expr in feature_exprs.items()}


def _compute_row_client_medians(
    merged_df: DataFrame, clients: Lookup
) -> dict[str, float]:
    df = add_derived_columns(
        join_lookups(merged_df, clients, row_id=_get_row_id_columns(merged_df)),
        _get_client_feature_definitions(merged_df),
    )
    features = _get_existing_columns(df, ROW_CLIENT_FEATURES)
    return _compute_medians(materialize(df.selectExpr(*features)), features)


def _get_row_id_columns(merged_df: DataFrame) -> list[str]:
    return _get_existing_columns(merged_df, (*ROW_KEY, *EXPORT_KEY))


def _get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    columns = set(df.columns)
    return [name for name in names if name in columns]
