"""A small convolutional network over windows of bytes (based on Kim, 2014), in NumPy."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 4)
# Consecutive windows overlap so that every filter covers every position of a text.
STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1

_FILTERS_PER_WIDTH = (8, 16, 24, 16)
_EMBEDDING_DIM = 8
_PADDING_ID = 256
_TRAIN_BATCH_SIZE = 64
_FORWARD_BATCH_SIZE = 24
_LEARNING_RATE = 0.01


class ByteNetwork(NamedTuple):
    """Byte embeddings, filters of several widths, max pooling with ReLU, and a softmax layer.

    All filters are stored as columns of one matrix, with narrower filters zero-padded.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each class for each window."""
        batches = np.split(
            windows, range(_FORWARD_BATCH_SIZE, len(windows), _FORWARD_BATCH_SIZE)
        )
        return self._classify(
            np.concatenate([self._convolve(batch)[1].max(axis=0) for batch in batches])
        )[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Return the gradients of the mean cross-entropy. Each filter backpropagates only through its max position."""
        patches, feature_maps = self._convolve(windows)
        features, d_logits = self._classify(feature_maps.max(axis=0))
        rows = np.arange(len(windows))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = d_logits @ self.output.T * (features > 0)
        max_positions = feature_maps.argmax(axis=0)
        d_filters = (
            np.einsum("wfp,wf->pf", patches[max_positions, rows[:, None]], d_pooled)
            * _filter_mask()
        )
        byte_ids = windows[
            rows[:, None, None],
            max_positions[:, :, None] + np.arange(max(FILTER_WIDTHS)),
        ]
        d_patches = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_DIM)
        d_embedding = np.transpose(
            [
                np.bincount(byte_ids.ravel(), column, _PADDING_ID + 1)
                for column in d_patches.T
            ]
        )
        return ByteNetwork(
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = (
            sliding_window_view(embedded, len(self.filters), axis=1)[
                :, ::_EMBEDDING_DIM
            ]
            .swapaxes(0, 1)
            .copy()
        )
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            STRIDE, len(windows), -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Extract a window of bytes at each start offset, padded past the end of its text."""
    padded = np.concatenate([data, np.zeros(WINDOW_BYTES, np.int16)])
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= (text_ends - starts)[:, None]] = _PADDING_ID
    return windows


def train(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int
) -> ByteNetwork:
    """Train with Adam on random windows of the texts. Half are truncated so the model also handles short texts."""
    rng = np.random.default_rng(0)
    network = _init_network(labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_ids = rng.integers(len(labels), size=_TRAIN_BATCH_SIZE)
        lengths = rng.integers(8, 2 * WINDOW_BYTES, _TRAIN_BATCH_SIZE)
        starts = rng.integers(
            offsets[text_ids],
            np.maximum(offsets[text_ids + 1] - lengths, offsets[text_ids]) + 1,
        )
        windows = extract_windows(
            data, starts, np.minimum(starts + lengths, offsets[text_ids + 1])
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(windows, labels[text_ids])
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _init_network(n_classes: int, rng: np.random.Generator) -> ByteNetwork:
    mask = _filter_mask()
    layers = (
        rng.normal(0, 1, (_PADDING_ID + 1, _EMBEDDING_DIM)),
        rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.05, (mask.shape[1], n_classes)),
        np.zeros(n_classes),
    )
    return ByteNetwork(*(layer.astype(np.float32) for layer in layers))


def _filter_mask() -> np.ndarray:
    byte_positions = np.arange(max(FILTER_WIDTHS) * _EMBEDDING_DIM) // _EMBEDDING_DIM
    return byte_positions[:, None] < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
