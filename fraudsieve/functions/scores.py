"""Column expressions for labels, model scores and predictions."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudsieve.functions.parsing import as_column

DEFAULT_THRESHOLD = 0.5

# Allows for floating-point error, which can leave a weighted sum just below a threshold it should equal.
BLEND_TOLERANCE = 1e-9

SEED = 42


class EnsembleWeights(NamedTuple):
    """Weights of the main model, the neural net and the tree blend in the final score."""

    main: float
    net: float
    blend: float

    @classmethod
    def from_config(cls, config: Mapping[str, float]) -> EnsembleWeights:
        """Create weights from a mapping in the format returned by ``as_config``."""
        return cls(*(config[f"w_{member}"] for member in cls._fields))

    def without_net(self) -> EnsembleWeights:
        """Return weights for an ensemble with no neural net, reassigning its weight to the main model."""
        return EnsembleWeights(self.main + self.net, 0.0, self.blend)

    def as_config(self) -> dict[str, float]:
        """Return the weights keyed by the ``w_<member>`` names used in configs and result tables."""
        return {f"w_{member}": weight for member, weight in self._asdict().items()}


DEFAULT_WEIGHTS = EnsembleWeights(0.33, 0.33, 0.34)
MAIN_MODEL_ONLY = EnsembleWeights(1.0, 0.0, 0.0)


def is_labelled(label_col: str = "target") -> Column:
    """Return whether the label is 0 (legitimate) or 1 (fraud). The result is never null."""
    return F.expr(f"`{label_col}` IS NOT NULL AND `{label_col}` IN (0, 1)")


def valid_score(score: Column | str) -> Column:
    """Return the score if it is in [0, 1], otherwise null."""
    score = as_column(score)
    return F.when(score.between(0, 1), score)


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def round_score(score: Column | str) -> Column:
    """Round to nine decimal places so that floating-point summation order doesn't affect comparisons."""
    return F.rint(as_column(score) * 1e9) / 1e9


def mean_member_score() -> Column:
    """Return the unweighted mean of the tree blend members' scores, or null if any score is null."""
    return F.expr("(p_a + p_b + p_c) / 3")


def ensemble_probability(weights: EnsembleWeights) -> Column:
    """Return the weighted sum of ``p_main``, ``p_net`` and ``p_blend``.

    A null ``p_net`` falls back to ``p_main``. Columns of zero-weight members need not exist.
    """
    scores = (F.col("p_main"), F.coalesce("p_net", "p_main"), F.col("p_blend"))
    return sum(weight * score for weight, score in zip(weights, scores) if weight)


def apply_threshold(
    score: Column | str, threshold: float = DEFAULT_THRESHOLD, slack: float = 0.0
) -> Column:
    """Return 1 if the score is at least ``threshold - slack``, 0 if it is lower, and null if it is null."""
    return (as_column(score) >= threshold - slack).cast("int")


def count_votes() -> Column:
    """Count how many of ``p_main``, ``p_net`` and ``p_blend`` are at least 0.5."""
    return sum(
        apply_threshold(f"p_{member}", slack=BLEND_TOLERANCE)
        for member in EnsembleWeights._fields
    )


def risk_band(score: Column | str) -> Column:
    """Bucket a score into high, medium or low risk to prioritise investigation."""
    score = as_column(score)
    return F.when(score > 0.7, "high").when(score > 0.5, "medium").otherwise("low")


def draw(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Hash the arguments to a pseudorandom 64-bit integer that is stable across retries and reruns.

    For a single bigint key column the hash is a permutation, so distinct keys never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash from ``draw`` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)
