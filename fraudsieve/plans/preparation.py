"""Jobs that prepare training data: splitting, class weighting, scaling, feature selection and oversampling.

Except in ``stratified_split``, the training set consists of the labelled rows that are not recorded
as holdout in the score log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.columns import FEATURES, ROW_KEY
from fraudsieve.functions.scores import is_labelled
from fraudsieve.operators.balancing import (
    count_rows_by_class,
    class_weight_columns,
    oversample,
)
from fraudsieve.operators.feature_table import FEATURE_LIST_FILE
from fraudsieve.operators.neighbours import (
    CELL_ROWS,
    to_points,
    find_nearest_neighbours,
    pair_keys,
)
from fraudsieve.operators.scaling import Scaler, anova_scores, selected_feature_names
from fraudsieve.operators.splitting import (
    logged_training_rows,
    sample_exactly,
    split_sizes,
    with_logged_holdout,
)
from fraudsieve.plans.inputs import (
    logged_feature_rows,
    read_score_log,
    read_transfers,
    training_feature_rows,
)
from fraudsieve.plans.stages import write_split
from fraudsieve.sources.tables import table_path
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import checkpointed, output_folder, materialize


def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the labelled transfers 64/16/20 into train, val and test, with exact stratification by class."""
    transfers_folder = Folder(spark, table_path(data_dir, "transfers")).require(
        "transfers"
    )
    return (
        output_folder(spark, output)
        .stage("split", write_split, transfers_folder)
        .read_table("table")
    )


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, fraud rate and share of total fraud for each split in the logged run."""
    labelled_df = read_transfers(spark, data_dir).filter(is_labelled())
    df = with_logged_holdout(labelled_df, read_score_log(spark, data_dir))
    return split_sizes(df.selectExpr("target", "nvl(holdout, 'train') AS split"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights that balance fraud and non-fraud training rows, using three weighting conventions."""
    transfers_df = read_transfers(spark, data_dir).select("txn_id", "target")
    train_df = checkpointed(
        logged_training_rows(transfers_df, read_score_log(spark, data_dir))
    )
    return train_df.withColumns(class_weight_columns(*count_rows_by_class(train_df)))


def standardize_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale all rows so that every feature has mean 0 and variance 1 on the training set."""
    features_df = materialize(
        logged_feature_rows(spark, data_dir, output).selectExpr(
            *ROW_KEY, "is_train", *FEATURES
        )
    )
    scaler = Scaler.fit(features_df.filter("is_train"), FEATURES)
    with output_folder(spark, output).publish("scaling") as folder:
        scaler.save(folder)
        folder.report("scaled_range", [scaler.smallest_scaled, scaler.largest_scaled])
    return scaler.transform(features_df)


def select_features_anova(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all features with ANOVA and save the 30 that best separate the classes."""
    train_df = _training_features(spark, data_dir, output)
    with output_folder(spark, output).publish("selection") as folder:
        scores_df = folder.write_summary("scores", anova_scores(train_df, FEATURES))
        folder.write_lines(FEATURE_LIST_FILE, selected_feature_names(scores_df))
    return scores_df


def minority_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the three exact nearest fraud neighbours of each fraud row in the training set, excluding itself."""
    return _fraud_neighbours(_training_features(spark, data_dir, output))


def approx_minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    probes: int = 4,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Approximate ``minority_neighbours`` by searching each row's own feature-space cell and ``probes`` others."""
    return _fraud_neighbours(
        _training_features(spark, data_dir, output), probes=probes, cell_rows=cell_rows
    )


def oversample_minority(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Balance the training set by interpolating synthetic rows between minority-class neighbours (SMOTE)."""
    return oversample(
        materialize(_training_features(spark, data_dir, output)), FEATURES
    )


def sample_test_rows(spark: SparkSession, data_dir: str, count: int = 500) -> DataFrame:
    """Draw a deterministic sample of the logged test transfers for case-by-case review."""
    test_ids_df = (
        read_score_log(spark, data_dir)
        .filter("holdout = 'test'")
        .select("txn_id")
        .distinct()
    )
    test_df = read_transfers(spark, data_dir).join(test_ids_df, "txn_id", "semi")
    return sample_exactly(test_df, count).select(
        "draw_no", "txn_id", "cst_dim_id", "direction", "target"
    )


def _training_features(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    return training_feature_rows(spark, data_dir, output).drop(
        "cst_dim_id", "direction"
    )


def _fraud_neighbours(train_df: DataFrame, **search_options: int) -> DataFrame:
    fraud_df = train_df.filter(F.col("target") == 1)
    row_key, *neighbour_keys = pair_keys()
    pairs_df = find_nearest_neighbours(to_points(fraud_df, FEATURES), **search_options)
    return pairs_df.selectExpr(row_key, "neighbour_rank", *neighbour_keys, "distance")
