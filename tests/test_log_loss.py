"""Tests for log loss summation over synthetic margins."""

import numpy as np
import pytest

from fraudsieve.models import fitting


@pytest.mark.parametrize("centre", [-800, -40, 0, 40, 800])
def test_log_loss_is_numerically_stable_with_few_log_evaluations(monkeypatch, centre):
    margins = np.random.default_rng(0).normal(centre, 3, 10_001)
    original_log1p = np.log1p
    call_sizes = []
    monkeypatch.setattr(
        np,
        "log1p",
        lambda terms: call_sizes.append(terms.size) or original_log1p(terms),
    )
    losses = fitting._totals(margins, margins, np.empty(0))[2:4]
    np.testing.assert_allclose(
        losses, [np.logaddexp(0, sign * margins).sum() for sign in (-1, 1)], rtol=1e-13
    )
    assert sum(call_sizes) < len(margins) / 10
