"""NumPy implementation of the dense network, run on one task's rows. All weights are stored in one flat vector."""

from __future__ import annotations

import itertools

import numpy as np

# Network architecture and training hyperparameters.
HIDDEN_UNITS = (256, 128, 64, 32)
DROPOUT = (0.3, 0.3, 0.2, 0.2)
L2_PENALTY = 0.001
LEARNING_RATE = 0.001
BATCH_ROWS = 128

# Batch size for scoring and attribution, chosen so that all layers' activations fit in the CPU cache.
CACHED_ROWS = 256

# Each layer's kernel (weight matrix) and bias.
Layers = list[tuple[np.ndarray, np.ndarray]]


def unpack_layers(weights: np.ndarray, inputs: int) -> Layers:
    """Return each layer's kernel and bias as views into ``weights``."""
    layers, offset = [], 0
    for fan_in, units in itertools.pairwise((inputs, *HIDDEN_UNITS, 1)):
        block = weights[offset : offset + (fan_in + 1) * units].reshape(
            fan_in + 1, units
        )
        layers.append((block[:-1], block[-1]))
        offset += block.size
    return layers


def prune_disconnected_units(weights: np.ndarray, inputs: int) -> Layers:
    """Return the layers without units that have no path to the output. L2 regularization produces many of these."""
    network, connected = [], np.ones(1, bool)
    for i, (kernel, bias) in reversed(list(enumerate(unpack_layers(weights, inputs)))):
        kernel = kernel[:, connected]
        bias = bias[connected]
        connected = kernel.any(axis=1) if i else np.ones(inputs, bool)
        network.insert(0, (np.ascontiguousarray(kernel[connected]), bias))
    return network


def prune_inactive_units(network: Layers, x: np.ndarray) -> Layers:
    """Return the layers without hidden units that cannot activate for any input within the range of ``x``."""
    *hidden, (output_kernel, output_bias) = network
    lower = x.min(axis=0, initial=0)
    upper = x.max(axis=0, initial=0)
    pruned_layers = []
    active = np.ones(x.shape[1], bool)
    for kernel, bias in hidden:
        kernel = kernel[active]
        max_preactivation = (
            upper @ np.maximum(kernel, 0) + lower @ np.minimum(kernel, 0) + bias
        )
        active = ~(max_preactivation <= 0)
        pruned_layers.append((np.ascontiguousarray(kernel[:, active]), bias[active]))
        lower = np.zeros(active.sum())
        upper = max_preactivation[active]
    return [*pruned_layers, (output_kernel[active], output_bias)]


def initialise_weights(inputs: int, seed: int) -> np.ndarray:
    """Return a flat weight vector with Glorot-uniform kernels and zero biases."""
    rng, blocks = np.random.default_rng(seed), []
    for fan_in, units in itertools.pairwise((inputs, *HIDDEN_UNITS, 1)):
        blocks += [
            rng.uniform(-1, 1, fan_in * units) * (6 / (fan_in + units)) ** 0.5,
            [0] * units,
        ]
    return np.concatenate(blocks).astype(np.float32)


def forward(network: Layers, x: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass and return each layer's pre-activations; the last entry holds the margins."""
    preactivations = []
    for kernel, bias in network:
        preactivations.append(
            (np.maximum(preactivations[-1], 0) if preactivations else x) @ kernel + bias
        )
    return preactivations


def margins(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the log-odds of fraud for each row of ``x``."""
    *hidden, (output_kernel, output_bias) = prune_inactive_units(
        prune_disconnected_units(weights, x.shape[1]), x
    )
    log_odds = np.empty(len(x))
    buffers = [
        np.empty((CACHED_ROWS, len(bias)), np.result_type(weights, x))
        for _, bias in hidden
    ]
    for start in range(0, len(x), CACHED_ROWS):
        activations = x[start : start + CACHED_ROWS]
        for (kernel, bias), buffer in zip(hidden, buffers):
            activations = np.matmul(activations, kernel, out=buffer[: len(activations)])
            activations += bias
            np.maximum(activations, 0, out=activations)
        log_odds[start : start + CACHED_ROWS] = (
            activations @ output_kernel + output_bias
        )[:, 0]
    return log_odds


def compute_gradient(
    weights: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    sample_weight: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the gradient of the mean log loss, weighted by ``sample_weight``, with dropout and the L2 penalty."""
    network = unpack_layers(weights, x.shape[1])
    activations, scaled_masks = [x], []
    for (kernel, bias), rate in zip(network, DROPOUT):
        preactivations = activations[-1] @ kernel + bias
        # Each 64-bit random draw determines the dropout mask for four units.
        random_bits = rng.bit_generator.random_raw(
            (len(preactivations), len(bias) // 4)
        ).view(np.uint16)
        keep_mask = (preactivations > 0) & (random_bits >= int(rate * 2**16))
        scaled_masks.append(keep_mask * np.float32(1 / (1 - rate)))
        activations.append(preactivations * scaled_masks[-1])
    margin = (activations[-1] @ network[-1][0] + network[-1][1])[:, 0]
    error = (sample_weight * (np.tanh(margin / 2) / 2 + 0.5 - y) / len(y)).astype(
        weights.dtype
    )[:, None]
    gradients = []
    for i, (kernel, _) in reversed(list(enumerate(network))):
        penalty = 2 * L2_PENALTY * kernel if i < len(HIDDEN_UNITS) else 0
        gradients += [error.sum(axis=0), (activations[i].T @ error + penalty).ravel()]
        if i:
            error = error @ kernel.T * scaled_masks[i - 1]
    return np.concatenate(gradients[::-1])


def train_pass(
    state: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    sample_weight: np.ndarray,
    epoch: int,
    seed: list[int],
) -> np.ndarray:
    """Run one epoch of Adam on shuffled mini-batches. The rows of ``state`` are the weights and Adam's two moments."""
    state = state.copy()
    rng = np.random.default_rng([*seed, epoch])
    weights, first_moment, second_moment = state
    batches = np.array_split(rng.permutation(len(y)), -(-len(y) // BATCH_ROWS))
    for step, batch in enumerate(batches, start=(epoch - 1) * len(batches) + 1):
        gradient = compute_gradient(
            weights, x[batch], y[batch], sample_weight[batch], rng
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient * gradient - second_moment)
        step_size = LEARNING_RATE * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
        # The L2 penalty decays unused weights and their moments indefinitely. Clamp them to avoid slow subnormals.
        if step % 16 == 0:
            state[:2] *= np.abs(state[:2]) > 1e-12
            np.maximum(second_moment, 1e-24, out=second_moment)
    return state


def compute_attributions(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return each row's margin, followed by its feature attributions relative to an all-zero baseline.

    Uses DeepLIFT's rescale rule (Shrikumar et al., 2017): a backward pass in which each ReLU's gradient
    is replaced by the secant slope between its baseline and actual values.
    """
    network = prune_disconnected_units(weights, x.shape[1])
    baseline = forward(network, np.zeros_like(x[:1]))
    batches = np.split(x, range(CACHED_ROWS, len(x), CACHED_ROWS))
    return np.vstack([_compute_deeplift(network, batch, baseline) for batch in batches])


def _compute_deeplift(
    network: Layers, x: np.ndarray, baseline: list[np.ndarray]
) -> np.ndarray:
    preactivations = forward(network, x)
    *hidden, (output_kernel, _) = network
    multipliers = output_kernel.T
    for (kernel, _), z, baseline_z in reversed(
        list(zip(hidden, preactivations, baseline))
    ):
        delta_out = np.maximum(z, 0) - np.maximum(baseline_z, 0)
        delta_in = z - baseline_z
        multipliers = (
            multipliers
            * np.divide(delta_out, delta_in, out=(z > 0) * 1.0, where=delta_in != 0)
            @ kernel.T
        )
    return np.hstack([preactivations[-1], multipliers * x])
