"""Feature binning for tree models: store one bin index per feature instead of a double."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from fraudsieve.models.boosted_model import DecisionTree, running_margins

MARGIN_BYTES = 8


@dataclass(frozen=True)
class Binning:
    """Ascending bin ``borders`` per feature. Margins of packed rows are exact for trees that split only on these."""

    borders: Sequence[np.ndarray]

    @classmethod
    def of(cls, trees: Sequence[DecisionTree], num_features: int) -> Binning:
        """Build a binning for ``num_features`` features from the split borders of one or more trees."""
        features = np.concatenate([tree.features for tree in trees])
        borders = np.concatenate([tree.borders for tree in trees])
        return cls(
            [
                np.unique(borders[(features == i) & (borders < np.inf)])
                for i in range(num_features)
            ]
        )

    @property
    def _bin_type(self) -> np.dtype:
        return np.min_scalar_type(max(map(len, self.borders)))

    def pack(self, x: np.ndarray) -> np.ndarray:
        """Pack each row into bytes: an initial margin of 0, then each feature's bin index (borders exceeded)."""
        bins = np.zeros(x.shape[::-1], self._bin_type)
        for feature_bins, values, borders in zip(
            bins, np.ascontiguousarray(x.T), self.borders
        ):
            for border in borders:
                feature_bins += values > border
        return np.hstack(
            [np.zeros((len(x), MARGIN_BYTES), np.uint8), bins.T.copy().view(np.uint8)]
        )

    def margins(
        self, trees: Sequence[DecisionTree], skip: int, packed: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Return the ``running_margins`` of packed rows, representing each bin by its upper bound."""
        bins = packed[:, MARGIN_BYTES:].copy().view(self._bin_type).T
        x = np.array(
            [
                np.append(borders, np.inf).take(column)
                for borders, column in zip(self.borders, bins)
            ]
        )
        return running_margins(
            trees, skip, x.T, packed[:, :MARGIN_BYTES].copy().view(float)[:, 0]
        )

    def advance(self, trees: Sequence[DecisionTree], packed: np.ndarray) -> np.ndarray:
        """Return the packed rows with margins updated by ``trees``, so later trees can be scored incrementally."""
        margins = next(self.margins(trees, len(trees) - 1, packed))
        return np.hstack(
            [margins.view(np.uint8).reshape(-1, MARGIN_BYTES), packed[:, MARGIN_BYTES:]]
        )
