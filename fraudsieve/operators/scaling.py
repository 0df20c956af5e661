"""Feature standardisation and ANOVA feature selection, both computed from feature moments."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.operators.ordering import top_n
from fraudsieve.session import create_small_dataframe
from fraudsieve.storage.folder import Folder

SELECTED_FEATURES = 30


def feature_moments(rows: DataFrame, features: Sequence[str], *by: str) -> DataFrame:
    """Compute each feature's count, mean, population variance, min and max, keyed by its 0-based ``position``."""
    values = rows.selectExpr(
        *by, f"posexplode(array({', '.join(features)})) AS (position, x)"
    )
    # Use the exact mean and zero variance for constant features to avoid accumulated floating-point error.
    return values.groupBy("position", *by).agg(
        F.expr("count(x) AS n"),
        F.expr("if(min(x) = max(x), min(x), avg(x)) AS mean"),
        F.expr("if(min(x) = max(x), 0D, var_pop(x)) AS variance"),
        F.expr("min(x) AS low"),
        F.expr("max(x) AS high"),
    )


@dataclass(frozen=True)
class Scaler:
    """Standardises features to zero mean and unit population variance on the training data."""

    means: dict[str, float]
    deviations: dict[str, float]
    smallest_scaled: float | None
    largest_scaled: float | None

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit the scaler. Constant features are only centred, and empty input gives an identity transform."""
        means = dict.fromkeys(features, 0.0)
        stddevs = dict.fromkeys(features, 1.0)
        scaled_bounds = []
        for moments in feature_moments(rows, features).collect():
            name = features[moments.position]
            means[name], stddevs[name] = (
                moments.mean,
                math.sqrt(moments.variance) or 1.0,
            )
            scaled_bounds += [
                (x - means[name]) / stddevs[name] for x in (moments.low, moments.high)
            ]
        return cls(
            means,
            stddevs,
            min(scaled_bounds, default=None),
            max(scaled_bounds, default=None),
        )

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression for each scaled feature."""
        return {
            name: f"({name} - {mean!r}D) / {self.deviations[name]!r}D"
            for name, mean in self.means.items()
        }

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values."""
        return rows.withColumns(
            {name: F.expr(sql) for name, sql in self.expressions().items()}
        )

    def save(self, folder: Folder) -> None:
        """Save the fitted parameters as JSON."""
        folder.write_json("scaling.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Scaler:
        """Load a scaler written by ``save``."""
        return cls(**folder.read_json("scaling.json"))


def anova_scores(
    labelled: DataFrame, features: Sequence[str], top_k: int = SELECTED_FEATURES
) -> DataFrame:
    """Rank the features by their ANOVA F-statistic and mark the best ``top_k`` as selected.

    A feature that is constant within each class has a null score. It ranks first if the two constants
    differ, because it then separates the classes perfectly, and otherwise last.
    """
    class_aggregates = [
        F.expr(f"max(if(target = {target}, {moment}, NULL)) AS {moment}{target}")
        for target in (0, 1)
        for moment in ("n", "mean", "variance")
    ]
    moments = (
        feature_moments(labelled, features, "target")
        .groupBy("position")
        .agg(*class_aggregates)
    )
    ss_between = "n0 / (n0 + n1) * n1 * pow(mean1 - mean0, 2)"
    ss_within = "n0 * variance0 + n1 * variance1"
    feature_names = create_small_dataframe(
        labelled.sparkSession, enumerate(features), "position int, feature string"
    )
    scored = feature_names.join(moments, "position", "left").selectExpr(
        "feature",
        "position + 1 AS feature_no",
        f"try_divide({ss_between} * (n0 + n1 - 2), {ss_within}) AS f_score",
        "mean0 != mean1 AS means_differ",
    )
    sort_key = F.expr("""CASE
        WHEN f_score IS NOT NULL THEN double(format_string('%.6e', f_score))
        WHEN means_differ THEN double('inf') ELSE -1 END""")
    ranked = top_n(
        scored, len(features), "score_rank", sort_key.desc(), F.desc("feature_no")
    )
    return ranked.drop("means_differ").withColumn(
        "selected", F.col("score_rank") <= top_k
    )


def selected_feature_names(scores: DataFrame) -> list[str]:
    """Return the names of the features selected by ``anova_scores``, in their original order."""
    selected = scores.filter("selected").select("feature_no", "feature").collect()
    return [feature for _, feature in sorted(selected)]
