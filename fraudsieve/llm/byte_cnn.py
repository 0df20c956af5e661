"""A small byte-level CNN: embedding, convolution filters of several widths, max pooling and softmax."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
PADDING = b" "

# Windows overlap so that every filter-width byte n-gram is fully contained in a window.
STRIDE = WINDOW_BYTES - MAX_FILTER_WIDTH + 1
BATCH_WINDOWS = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.01

# Filters are stored as columns of one matrix, with narrower filters zero-padded to the maximum width.
FILTER_MASK = np.arange(MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)


def split_into_windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Split the full text into padded windows and return them with the number of bytes each contributes."""
    text = PADDING + text
    starts = np.arange(0, len(text), STRIDE)
    padded = text.ljust(starts[-1] + WINDOW_BYTES, PADDING)
    windows = np.ndarray(
        (len(starts), WINDOW_BYTES), np.uint8, padded, strides=(STRIDE, 1)
    )
    return windows, np.minimum(len(text) - starts, STRIDE)


class ByteNet(NamedTuple):
    """The weights of the network, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, num_classes: int, rng: np.random.Generator) -> ByteNet:
        """Create a network with randomly initialised weights."""
        fan_in, num_filters = FILTER_MASK.shape
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, FILTER_MASK.shape) * FILTER_MASK,
            np.zeros(num_filters),
            rng.normal(0, 0.1, (num_filters, num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @classmethod
    def train(
        cls, texts_by_class: Sequence[Sequence[bytes]], steps: int, seed: int
    ) -> ByteNet:
        """Train with Adam on class-balanced random crops, ranging in length from a word to a full window."""
        rng = np.random.default_rng(seed)
        net = cls.random(len(texts_by_class), rng)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in net] for _ in range(2)
        )
        for step in range(1, steps + 1):
            labels = rng.integers(len(texts_by_class), size=BATCH_WINDOWS)
            draws = rng.random((BATCH_WINDOWS, 3))
            crops = b"".join(
                _random_crop(texts_by_class[label], *draw)
                for label, draw in zip(labels, draws.tolist())
            )
            gradients = net.gradients(
                np.frombuffer(crops, np.uint8).reshape(-1, WINDOW_BYTES), labels
            )
            learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
            for param, gradient, first_moment, second_moment in zip(
                net, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
                )
                param -= learning_rate * (update + WEIGHT_DECAY * param)
        return net

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        batches = (
            windows[start : start + BATCH_WINDOWS]
            for start in range(0, len(windows), BATCH_WINDOWS)
        )
        pooled = np.concatenate(
            [self._responses(self._patches(batch)).max(axis=0) for batch in batches]
        )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNet:
        """Compute gradients of the mean cross-entropy loss. They flow only through each filter's argmax position."""
        patches = self._patches(windows)
        row_idx = np.arange(len(windows))
        responses = self._responses(patches)
        max_idx = responses.argmax(axis=0)
        features, grad_logits = self._classify(responses.max(axis=0))
        grad_logits[row_idx, labels] -= 1
        grad_logits /= len(windows)
        grad_pool = (grad_logits @ self.output.T) * (features > 0)
        grad_conv = (
            np.einsum("wfi,wf->if", patches[max_idx, row_idx[:, None]], grad_pool)
            * FILTER_MASK
        )
        patch_bytes = windows[
            row_idx[:, None, None], max_idx[:, :, None] + np.arange(MAX_FILTER_WIDTH)
        ].ravel()
        grad_patches = (grad_pool[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embed = np.column_stack(
            [np.bincount(patch_bytes, grad, 256) for grad in grad_patches.T]
        )
        return ByteNet(
            grad_embed,
            grad_conv,
            grad_pool.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract embedding patches of the maximum filter width (im2col), indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0)
        window_stride, position_stride, value_stride = embedded.strides
        shape = (STRIDE, len(windows), len(self.filters))
        strides = (position_stride, window_stride, value_stride)
        return np.ascontiguousarray(
            np.ndarray(shape, embedded.dtype, embedded, strides=strides)
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _random_crop(
    texts: Sequence[bytes], text_draw: float, length_draw: float, offset_draw: float
) -> bytes:
    """Return a padded crop, using three random values in [0, 1) to select the text, length and offset.

    Lengths are log-uniform before capping, so short crops are as likely as long ones.
    """
    text = PADDING + texts[int(text_draw * len(texts))]
    length = min(int(8 * 32**length_draw), WINDOW_BYTES, len(text))
    start = int(offset_draw * (len(text) - length + 1))
    return text[start : start + length].ljust(WINDOW_BYTES, PADDING)
