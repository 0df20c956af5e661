"""Reports on additive feature attributions.

An explained DataFrame has the original feature columns, plus ``base_value``, ``margin`` and one
``attribution_<feature>`` column per feature. The base value and the attributions sum to the margin.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fraudsieve.columns import ROW_KEY
from fraudsieve.operators.profiling import correlation
from fraudsieve.operators.quantiles import QUARTILES, quantiles
from fraudsieve.session import run_concurrently, create_small_dataframe
from fraudsieve.storage.scratch import materialize

IMPORTANCE_SCHEMA = "feature string, importance double, importance_rank int"
DEPENDENCE_FEATURES = 6
SUMMARY_FEATURES = 20


def unpack_explanation(
    df: DataFrame, base_value: float, features: Sequence[str]
) -> DataFrame:
    """Build an explained DataFrame from the ``parts`` array, which holds the margin followed by the attributions."""
    return df.selectExpr(
        "*",
        f"{base_value!r}D AS base_value",
        "parts[0] AS margin",
        *(
            f"parts[{i}] AS attribution_{name}"
            for i, name in enumerate(features, start=1)
        ),
    ).drop("parts")


def select_attributions(explained_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the row key, base value, margin and attributions, aliasing each attribution to its feature name."""
    attribution_exprs = (f"attribution_{name} AS {name}" for name in features)
    return explained_df.selectExpr(*ROW_KEY, "base_value", "margin", *attribution_exprs)


def unpivot_attributions(
    explained_df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and feature: its 1-based position (``place``), name, value and attribution."""
    stack_args = [
        f"{i}, '{name}', {name}, attribution_{name}"
        for i, name in enumerate(features, 1)
    ]
    output_cols = "place, feature, feature_value, attribution"
    return explained_df.selectExpr(
        *id_cols,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({output_cols})",
    )


def rank_features(explained_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank the features by mean absolute attribution. The result is computed eagerly, so it is cheap to reuse."""
    return _build_ranking(
        explained_df.sparkSession,
        explained_df.agg(*_importance_aggregates(features)).first().asDict(),
    )


def store_and_rank(
    explained_df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize the feature values and attributions, computing the ``rank_features`` result during the write."""
    observation = Observation()
    selected_df = explained_df.select(
        *features, *(f"attribution_{name}" for name in features)
    )
    materialized_df = materialize(
        selected_df.observe(observation, *_importance_aggregates(features))
    )
    return materialized_df, _build_ranking(explained_df.sparkSession, observation.get)


def _importance_aggregates(features: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"coalesce(avg(abs(attribution_{name})), 0D) AS {name}")
        for name in features
    ]


def _build_ranking(spark: SparkSession, importances: Mapping[str, float]) -> DataFrame:
    ranked_features = sorted(
        importances, key=lambda name: (-round(importances[name], 9), name)
    )
    rows = [
        (name, importances[name], rank)
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return create_small_dataframe(spark, rows, IMPORTANCE_SCHEMA)


def get_top_features(ranking_df: DataFrame, top_n: int) -> list[str]:
    """Return the names of the ``top_n`` features in descending order of importance."""
    ranked_rows = sorted(ranking_df.select("importance_rank", "feature").collect())
    return [feature for _, feature in ranked_rows[:top_n]]


def compute_dependence(
    explained_df: DataFrame, ranking_df: DataFrame, top_n: int = DEPENDENCE_FEATURES
) -> DataFrame:
    """Return dependence plot data: every value of the top features, paired with its attribution."""
    unpivoted_df = unpivot_attributions(
        explained_df, get_top_features(ranking_df, top_n), *ROW_KEY
    )
    return unpivoted_df.selectExpr(
        *ROW_KEY, "feature", "place AS importance_rank", "feature_value", "attribution"
    )


def get_first_row_per_class(df: DataFrame) -> DataFrame:
    """Return the row with the lowest row key for each class that is present."""
    clean_df, fraud_df = (
        df.filter(f"target = {target}").orderBy(*ROW_KEY).limit(1) for target in (0, 1)
    )
    return clean_df.union(fraud_df)


def build_waterfalls(explained_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each row's running total from the base value to its margin, largest absolute attribution first."""
    window = Window.partitionBy(*ROW_KEY).orderBy(
        F.round(F.abs("attribution"), 9).desc(), "feature"
    )
    return unpivot_attributions(
        explained_df, features, "target", *ROW_KEY, "base_value"
    ).select(
        "target",
        F.row_number().over(window).alias("step_no"),
        *ROW_KEY,
        "feature",
        "feature_value",
        "attribution",
        "base_value",
        (F.col("base_value") + F.sum("attribution").over(window)).alias(
            "running_margin"
        ),
    )


def summarise_attributions(
    explained_df: DataFrame, ranking_df: DataFrame, top_n: int = SUMMARY_FEATURES
) -> DataFrame:
    """Compute exact attribution quantiles and the value-attribution correlation for each top feature.

    ``explained_df`` should be materialized.
    """
    spark = explained_df.sparkSession
    top_features = get_top_features(ranking_df, top_n)
    correlations_df = explained_df.agg(
        *(
            correlation(name, f"attribution_{name}", 1e-9).alias(name)
            for name in top_features
        )
    )
    quantiles_by_col, correlations = run_concurrently(
        spark,
        lambda: quantiles(
            explained_df,
            [f"attribution_{name}" for name in top_features],
            (0, *QUARTILES, 1),
        ),
        correlations_df.first,
    )
    importances = dict(ranking_df.select("feature", "importance").collect())
    quantile_schema = ", ".join(
        f"attribution_{name} double" for name in ("min", "q1", "median", "q3", "max")
    )
    return create_small_dataframe(
        spark,
        [
            (
                name,
                rank,
                importances[name],
                *quantiles_by_col[f"attribution_{name}"],
                correlations[name],
            )
            for rank, name in enumerate(top_features, start=1)
        ],
        f"feature string, importance_rank int, importance double, {quantile_schema}, value_correlation double",
    )
