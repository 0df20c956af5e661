import numpy as np
import pytest

from fraudsieve.models import dense

INPUTS = 5


@pytest.fixture
def examples():
    x = np.random.default_rng(0).normal(size=(2000, INPUTS))
    return x, (x[:, 0] * x[:, 1] > 0).astype(int)


def test_gradient_matches_finite_differences(examples, monkeypatch):
    monkeypatch.setattr(dense, "DROPOUT", (0, 0, 0, 0))
    rng = np.random.default_rng(1)
    x, y = (array[:20] for array in examples)
    weights = dense.initialise_weights(INPUTS, 0).astype(float)
    sample_weights = 1.0 + 3 * y

    def loss(params):
        penalty = sum(
            (matrix**2).sum() for matrix, _ in dense.unpack_layers(params, INPUTS)[:-1]
        )
        return (
            np.mean(
                sample_weights * np.logaddexp(0, (1 - 2 * y) * dense.margins(params, x))
            )
            + dense.L2_PENALTY * penalty
        )

    gradient = dense.compute_gradient(weights, x, y, sample_weights, rng)
    for direction in rng.normal(size=(5, len(weights))):
        finite_difference = (
            loss(weights + 1e-8 * direction) - loss(weights - 1e-8 * direction)
        ) / 2e-8
        assert gradient @ direction == pytest.approx(finite_difference, rel=1e-4)


def test_training_learns_nonlinear_decision_boundary(examples):
    x, y = examples[0].astype(np.float32), examples[1]
    weights = dense.initialise_weights(INPUTS, 0)
    state = np.stack([weights, 0 * weights, 0 * weights])
    for epoch in range(1, 16):
        state = dense.train_pass(state, x[:1500], y[:1500], np.ones(1500), epoch, [0])
    assert np.mean((dense.margins(state[0], x[1500:]) > 0) == y[1500:]) > 0.9


def test_attributions_are_additive_and_zero_for_unused_input(examples):
    weights = dense.initialise_weights(INPUTS, 0).astype(float)
    weights += np.random.default_rng(2).normal(0, 0.05, len(weights))
    dense.unpack_layers(weights, INPUTS)[0][0][3] = 0
    margin, *attributions = dense.compute_attributions(weights, examples[0]).T
    np.testing.assert_allclose(margin, dense.margins(weights, examples[0]))
    np.testing.assert_allclose(
        dense.margins(weights, np.zeros((1, INPUTS))) + sum(attributions),
        margin,
        atol=1e-9,
    )
    assert not attributions[3].any()
