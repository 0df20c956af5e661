"""Persisted pipeline stages, from raw tables to trained models.

A stage is a function ``(folder, *inputs, **settings)`` that reads only persisted inputs and writes
only to its own folder. ``Stages`` publishes each stage under its name and reuses completed output
when the inputs and settings are unchanged, so an interrupted run can resume.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fraudsieve.columns import BLEND_MEMBERS, ROW_KEY
from fraudsieve.functions.metrics import CONFUSION_COLUMNS, f_score
from fraudsieve.functions.scores import BLEND_TOLERANCE, apply_threshold
from fraudsieve.models.boosting import BoostingConfig, fit_boosted
from fraudsieve.models.ensemble import TreeBlend
from fraudsieve.models.network import NetworkConfig, Network
from fraudsieve.models.settings import Overrides, ModelSettings
from fraudsieve.operators.evaluation import (
    EVALUATION_COLUMNS,
    class_report,
    compute_curve_points,
    evaluate,
    add_model_placeholders,
)
from fraudsieve.operators.feature_table import FEATURE_LIST_FILE, FeatureBuilder
from fraudsieve.operators.merge import match_counts, merge
from fraudsieve.operators.splitting import StratifiedSplit, split_sizes
from fraudsieve.operators.tuning import select_best_result, sweep_models
from fraudsieve.plans.ingest import unpack_deliveries, write_raw_tables
from fraudsieve.session import run_concurrently, log
from fraudsieve.sources.exports import FEEDS, ExportFiles
from fraudsieve.sources.tables import read_validated, table_path
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import checkpointed, output_folder

SCORE_KEYS = (*ROW_KEY, "target", "split")
RAW_TABLES = "raw_tables"


@dataclass(frozen=True)
class Stages:
    """A pipeline defined by two raw inputs and an output folder. Each stage returns its published folder.

    With ``fit_on_train``, feature statistics, encodings and medians are fitted on the training set only.
    The resulting features and models are written to a separate subfolder.
    """

    transfers: Folder
    patterns: Folder
    output: Folder
    settings: ModelSettings = field(default_factory=ModelSettings)
    fit_on_train: bool = False

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        transfers: str,
        patterns: str,
        output: str | None,
        from_exports: bool = False,
        settings: Overrides = None,
    ) -> Stages:
        """Create a pipeline from two Parquet tables or from export files. Fail fast if an input is missing."""
        inputs = [
            Folder(spark, transfers).require("transfers"),
            Folder(spark, patterns).require("login patterns"),
        ]
        destination = output_folder(spark, output)
        model_settings = ModelSettings.changed(settings)
        if from_exports:
            raw_tables = destination.stage(
                RAW_TABLES, read_exports, *inputs, output=destination.path
            )
            inputs = [Folder(spark, path) for path in raw_paths(raw_tables.path)]
        return cls(*inputs, destination, model_settings)

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        output: str | None,
        settings: Overrides = None,
    ) -> Stages:
        """Create a pipeline from the tables in ``data_dir``."""
        return cls.at(spark, *raw_paths(data_dir), output, settings=settings)

    @classmethod
    def over_deliveries(
        cls, spark: SparkSession, data_dir: str, output: str | None, settings: Overrides
    ) -> Stages:
        """Create a pipeline from the table of delivered export files in ``data_dir``."""
        deliveries = Folder(spark, table_path(data_dir, "export_files")).require(
            "export files"
        )
        destination = output_folder(spark, output)
        raw_tables = destination.stage(
            RAW_TABLES, read_deliveries, deliveries, output=destination.path
        )
        return cls.over(spark, raw_tables.path, destination.path, settings)

    @cached_property
    def merged(self) -> Folder:
        """Transfers joined with their login patterns."""
        return self.output.stage("merged", write_merged, self.transfers, self.patterns)

    @cached_property
    def split(self) -> Folder:
        """The train/validation/test split shared by all models."""
        return self.output.stage("split", write_split, self.transfers)

    @cached_property
    def features(self) -> Folder:
        """The feature table, feature list and fitted preprocessing artifacts."""
        inputs = (self.merged, self.split) if self.fit_on_train else (self.merged,)
        return self._fitted.stage("features", write_features, *inputs)

    def main_model(self) -> Folder:
        """Return the folder containing the main boosted model, its scores and reports."""
        settings = {"settings": self.settings.main, "beta": self.settings.beta}
        return self._fitted.stage(
            "main", train_main, self.features, self.split, **settings
        )

    def network(self) -> Folder:
        """Return the folder containing the neural network, its scores and reports."""
        settings = {"settings": self.settings.net, "beta": self.settings.beta}
        return self._fitted.stage(
            "net", train_net, self.features, self.split, **settings
        )

    def blend(
        self, select_features: bool = True, oversample_fraud: bool = True
    ) -> Folder:
        """Return the folder containing the tree blend, its scores and reports."""
        settings = {"settings": self.settings.members, "beta": self.settings.beta}
        flags = {
            "select_features": select_features,
            "oversample_fraud": oversample_fraud,
        }
        return self._fitted.stage(
            "blend", train_blend, self.features, self.split, **settings, **flags
        )

    def side_by_side(self, *model_stages: Callable[[], Folder]) -> list[Folder]:
        """Run the shared upstream stages, then train the models concurrently."""
        log.debug("training on %s with %s", self.features.path, self.split.path)
        return run_concurrently(self.output.spark, *model_stages)

    @property
    def _fitted(self) -> Folder:
        return self.output / "fitted_on_train" if self.fit_on_train else self.output


def raw_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the transfers and login patterns tables in ``data_dir``."""
    return table_path(data_dir, "transfers"), table_path(data_dir, "login_patterns")


def read_exports(
    folder: Folder, transactions: Folder, patterns: Folder, output: str
) -> None:
    """Ingest export files into the two raw tables. Row IDs are stable across runs with the same ``output``."""
    _write_raw_tables_with_ids(
        folder, [ExportFiles(transactions), ExportFiles(patterns)], output
    )


def read_deliveries(folder: Folder, deliveries: Folder, output: str) -> None:
    """Ingest a table of delivered files into the two raw tables, with stable row IDs as in ``read_exports``."""
    _write_raw_tables_with_ids(
        folder,
        unpack_deliveries(
            read_validated(folder.spark, deliveries.path, "export_files")
        ),
        output,
    )


def _write_raw_tables_with_ids(
    folder: Folder, exports: Sequence[ExportFiles], output: str
) -> None:
    registries = (
        Folder(folder.spark, output) / "arrivals" / feed.name for feed in FEEDS
    )
    assign_id_actions = (
        partial(files.in_arrival_order, registry)
        for files, registry in zip(exports, registries)
    )
    write_raw_tables(
        folder, *run_concurrently(folder.spark, *assign_id_actions), declared=False
    )


def write_merged(folder: Folder, transfers: Folder, patterns: Folder) -> None:
    """Validate the input columns, join transfers with login patterns and report match counts."""
    transfers_df, patterns_df = run_concurrently(
        folder.spark,
        lambda: read_validated(folder.spark, transfers.path, "transfers"),
        lambda: read_validated(folder.spark, patterns.path, "login_patterns"),
    )
    match_metrics = Observation()
    merged_df = merge(transfers_df, patterns_df).observe(
        match_metrics, *match_counts("profile_id")
    )
    _, null_key_count = run_concurrently(
        folder.spark,
        lambda: folder.write_table("table", merged_df),
        transfers_df.filter("cst_dim_id IS NULL OR transdate IS NULL").count,
    )
    folder.report("matches", match_metrics.get | {"null_key_rows": null_key_count})


def write_features(folder: Folder, merged: Folder, split: Folder | None = None) -> None:
    """Build the feature table from the persisted merged table. If ``split`` is given, fit on the training set only."""
    merged_df = merged.read_table("table")
    fit_df = (
        merged_df.filter(StratifiedSplit.load(split).column() == "train")
        if split
        else merged_df
    )
    folder.write_table("table", FeatureBuilder.fit(fit_df, folder).transform(merged_df))


def write_split(folder: Folder, transfers: Folder) -> None:
    """Fit the stratified split and save both its definition and the row assignments."""
    labels_df = transfers.spark.read.parquet(transfers.path).select("txn_id", "target")
    split = StratifiedSplit.fit(labels_df)
    split.save(folder)
    folder.write_table("table", split.assign(labels_df))


def labelled_features(features: Folder, split: Folder) -> tuple[DataFrame, list[str]]:
    """Load the labelled feature rows with their ``split`` column, along with the feature names."""
    labelled_df = StratifiedSplit.load(split).assign(features.read_table("table"))
    return labelled_df, features.read_lines(FEATURE_LIST_FILE)


def train_main(
    folder: Folder,
    features: Folder,
    split: Folder,
    settings: BoostingConfig,
    beta: float,
) -> None:
    """Train, tune and evaluate the main boosted model."""
    fit_main(folder, *labelled_features(features, split), settings, beta)


def fit_main(
    folder: Folder,
    labelled_df: DataFrame,
    features: list[str],
    settings: BoostingConfig,
    beta: float,
) -> None:
    """Train, tune and evaluate the main boosted model on materialized rows with a ``split`` column."""
    model, _ = run_concurrently(
        folder.spark,
        lambda: fit_boosted(labelled_df, features, settings, folder),
        lambda: folder.report(
            "split_sizes", [row.asDict() for row in split_sizes(labelled_df).collect()]
        ),
    )
    folder.write_summary("importances", model.importances(folder.spark))
    scores = materialize_scores(model.score(labelled_df))
    write_predictions(
        folder, "main", scores, tune_threshold(folder, "main", scores, f_score(beta))
    )


def train_net(
    folder: Folder,
    features: Folder,
    split: Folder,
    settings: NetworkConfig,
    beta: float,
) -> None:
    """Train, tune and evaluate the neural network."""
    labelled_df, feature_names = labelled_features(features, split)
    network, history = Network.fit(labelled_df, feature_names, settings)
    network.save(folder)
    scores = materialize_scores(network.score(labelled_df))
    run_concurrently(
        folder.spark,
        lambda: folder.write_table("history", history.coalesce(1)),
        lambda: write_predictions(
            folder, "net", scores, tune_threshold(folder, "net", scores, f_score(beta))
        ),
        lambda: folder.write_table(
            "roc_points", compute_curve_points(to_long_scores(scores, "net", "test"))
        ),
    )


def train_blend(folder: Folder, features: Folder, split: Folder, **options) -> None:
    """Train, tune and evaluate the blend of three boosted models. ``options`` are passed to ``TreeBlend.fit``."""
    labelled_df, feature_names = labelled_features(features, split)
    blend = TreeBlend.fit(labelled_df, feature_names, folder, **options)
    member_columns = [
        f"{prefix}_{member}" for prefix in "pw" for member in BLEND_MEMBERS
    ]
    scores = blend.score(labelled_df).select(
        *SCORE_KEYS, *member_columns, "fraud_probability"
    )
    write_predictions(
        folder, "blend", scores, blend.config["threshold"], BLEND_TOLERANCE
    )


def materialize_scores(scored_df: DataFrame) -> DataFrame:
    """Checkpoint the scores so that tuning and reporting don't rerun inference on every pass."""
    return checkpointed(scored_df.select(*SCORE_KEYS, "fraud_probability"))


def to_long_scores(scores: DataFrame, model: str, split: str) -> DataFrame:
    """Return a model's scores for one split, in the long format used for tuning and evaluation."""
    renamed_df = scores.withColumnsRenamed(
        {"target": "label", "fraud_probability": "score"}
    )
    return renamed_df.filter(F.col("split") == split).withColumn("model", F.lit(model))


def with_model_scores(
    df: DataFrame, model_folder: Folder, score_column: str
) -> DataFrame:
    """Left join the scores saved by a model's training stage. Unmatched rows get a null score."""
    join_key = F.struct(*ROW_KEY).alias("row")
    scores = model_folder.read_table("scores").select(
        join_key, F.col("fraud_probability").alias(score_column)
    )
    return df.select(join_key, "*").join(scores, "row", "left").drop("row")


def tune_threshold(
    folder: Folder, model: str, scores: DataFrame, objective: Column, **config
) -> float:
    """Return the best threshold on the validation set, saving the sweep and a config with that threshold."""
    sweep = sweep_models(to_long_scores(scores, model, "val"), [model])
    threshold = select_best_result(
        folder.write_summary("threshold_sweep", sweep), objective
    ).threshold
    folder.write_json("config.json", config | {"threshold": threshold})
    return threshold


def write_predictions(
    folder: Folder,
    model: str,
    scores: DataFrame,
    threshold: float,
    tolerance: float = 0.0,
) -> None:
    """Write per-row scores and predictions, plus the test set metrics and classification report."""
    prediction_columns = {
        "threshold": F.lit(threshold),
        "prediction": apply_threshold("fraud_probability", threshold, tolerance),
    }
    scores = folder.write_table("scores", scores.withColumns(prediction_columns))
    test_scores = add_model_placeholders(to_long_scores(scores, model, "test"), [model])
    folder.write_summary(
        "class_report",
        class_report(folder.write_summary("metrics", evaluate(test_scores))),
    )


def read_metrics(folder: Folder) -> DataFrame:
    """Read the test metrics written by ``write_predictions``."""
    column_defs = (
        f"{name} {'bigint' if name in CONFUSION_COLUMNS else 'double'}"
        for name in EVALUATION_COLUMNS
    )
    return folder.read_csv("metrics.csv", f"model string, {', '.join(column_defs)}")
