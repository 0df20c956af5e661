"""Tests for scoring and feature attribution on a synthetic network with many disconnected or inactive units."""

import numpy as np
import pytest

from fraudsieve.models import dense


@pytest.mark.parametrize("live", [0, 5, 32])
def test_pruning_disconnected_units_preserves_outputs(live):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, len(dense.initialise_weights(4, 0)))
    x = rng.normal(size=(700, 4))
    expected = x
    for layer_index, (matrix, bias) in enumerate(dense.unpack_layers(weights, 4)):
        if layer_index:
            matrix[live:], expected = 0, np.maximum(expected, 0)
        expected = expected @ matrix + bias
    assert [len(bias) for _, bias in dense.prune_disconnected_units(weights, 4)] == [
        live
    ] * 4 + [1]
    np.testing.assert_allclose(
        dense.margins(weights, x), expected[:, 0], rtol=0, atol=1e-12
    )
    attributions = dense.compute_attributions(weights, x)
    baseline = dense.margins(weights, np.zeros((1, 4)))
    np.testing.assert_allclose(attributions[:, 0], expected[:, 0], rtol=0, atol=1e-12)
    np.testing.assert_allclose(
        baseline + attributions[:, 1:].sum(axis=1), expected[:, 0], rtol=0, atol=1e-10
    )


@pytest.mark.parametrize("firing", [0, 9])
def test_inactive_units_are_pruned_unless_activated_by_outlier(firing):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, len(dense.initialise_weights(4, 0)))
    x = rng.normal(size=(700, 4))
    layers = dense.unpack_layers(weights, 4)
    for _, bias in layers[:-1]:
        bias[:firing], bias[firing:] = 1, -1000
    assert [len(bias) for _, bias in dense.prune_inactive_units(layers, x)] == [
        firing
    ] * 4 + [1]
    for batch in (x, np.vstack([x, 1e5 * x[:3]])):
        np.testing.assert_allclose(
            dense.margins(weights, batch),
            dense.forward(layers, batch)[-1][:, 0],
            rtol=1e-10,
        )
