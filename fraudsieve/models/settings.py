"""Default hyperparameters for all models, with per-job overrides."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace

from fraudsieve.columns import BLEND_MEMBERS
from fraudsieve.models.boosting import BoostingConfig
from fraudsieve.models.network import NetworkConfig

Overrides = str | Mapping | None

# Oversampled rows, like unweighted ones, have uniform sample weights, so the leaves need little L2 regularisation.
_BLEND_MEMBER_DEFAULTS = BoostingConfig(
    depth=6,
    learning_rate=0.03,
    max_rounds=2000,
    patience=100,
    l2=3.0,
    trees_per_pass=25,
)


@dataclass(frozen=True)
class ModelSettings:
    """Training settings for each model, and the F-score ``beta`` used to tune thresholds and weights."""

    main: BoostingConfig = BoostingConfig(depth=6, learning_rate=0.05, max_rounds=1000)
    plain: BoostingConfig = BoostingConfig(
        depth=6, learning_rate=0.1, max_rounds=1000, balanced=False, l2=3.0
    )
    # Tree blend members. Depth 5 is the maximum that keeps 'a' within 50 leaves.
    a: BoostingConfig = replace(
        _BLEND_MEMBER_DEFAULTS, depth=5, row_share=0.75, feature_share=0.75
    )
    b: BoostingConfig = replace(_BLEND_MEMBER_DEFAULTS, depth=7, row_share=0.75)
    c: BoostingConfig = replace(_BLEND_MEMBER_DEFAULTS, depth=8, feature_share=0.3)
    net: NetworkConfig = NetworkConfig()
    beta: float = 2.0

    @classmethod
    def changed(cls, overrides: Overrides) -> ModelSettings:
        """The defaults with changes such as ``{"main": {"depth": 4}, "beta": 1}``, as a mapping or as JSON."""
        settings = cls()
        for name, override in (
            json.loads(overrides) if isinstance(overrides, str) else overrides or {}
        ).items():
            try:
                value = (
                    float(override)
                    if name == "beta"
                    else replace(getattr(settings, name), **override)
                )
            except (AttributeError, TypeError) as error:
                raise ValueError(
                    f"there is no such setting as {name}: {override}"
                ) from error
            settings = replace(settings, **{name: value})
        return settings

    @property
    def members(self) -> dict[str, BoostingConfig]:
        """The settings of each tree blend member, keyed by name."""
        return {name: getattr(self, name) for name in BLEND_MEMBERS}
