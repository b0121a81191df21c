"""A small character-level CNN for binary classification, and its training loop.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification", 2014:
embeddings, one convolution, global pooling and a dense head.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_DIMENSIONS = 12
_KERNEL_SIZE = 5
_FILTERS = 40
_HIDDEN = 32

# Train for roughly _EPOCHS passes over the examples, but for at least _MIN_STEPS steps.
_EPOCHS = 6
_MIN_STEPS = 700
_TRAIN_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_INFERENCE_BATCH_SIZE = 256


class CharCnn(NamedTuple):
    """The weights of the network."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def random(cls, alphabet_size: int, rng: np.random.Generator) -> CharCnn:
        """Randomly initialize a network for character codes below ``alphabet_size``."""

        def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims)).astype(
                np.float32
            )

        return cls(
            init_weights(alphabet_size, _DIMENSIONS),
            init_weights(_DIMENSIONS * _KERNEL_SIZE, _FILTERS),
            np.zeros(_FILTERS, np.float32),
            init_weights(2 * _FILTERS, _HIDDEN),
            np.zeros(_HIDDEN, np.float32),
            init_weights(_HIDDEN),
        )

    def _layers(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.embeddings.take(codes, axis=0).reshape(len(codes), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_DIMENSIONS
        ]
        windows = windows.reshape(-1, len(self.filters))
        conv = (windows @ self.filters + self.filter_bias).reshape(
            len(codes), -1, _FILTERS
        )
        conv = np.maximum(conv, 0)
        pooled = np.hstack([conv.max(axis=1), conv.mean(axis=1)])
        return (
            windows,
            conv,
            pooled,
            np.maximum(pooled @ self.hidden + self.hidden_bias, 0),
        )

    def logits(self, codes: np.ndarray) -> np.ndarray:
        """Compute the uncalibrated log odds for each row."""
        logits = np.zeros(len(codes))
        for start in range(0, len(codes), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            logits[batch] = self._layers(codes[batch])[-1] @ self.output
        return logits

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> CharCnn:
        """Compute the gradient of the mean logistic loss with respect to each weight."""
        windows, conv, pooled, hidden = self._layers(codes)
        d_logits = ((sigmoid(hidden @ self.output) - labels) / len(codes)).astype(
            hidden.dtype
        )
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_max, d_mean = np.hsplit(d_hidden @ self.hidden.T, 2)
        d_conv = np.repeat(d_mean[:, None] / conv.shape[1], conv.shape[1], axis=1)
        d_conv[
            np.arange(len(codes))[:, None], conv.argmax(axis=1), np.arange(_FILTERS)
        ] += d_max
        d_conv = (d_conv * (conv > 0)).reshape(-1, _FILTERS)
        d_windows = (d_conv @ self.filters.T).reshape(
            len(codes), -1, _KERNEL_SIZE, _DIMENSIONS
        )
        d_embedded = np.zeros((*codes.shape, _DIMENSIONS), hidden.dtype)
        for shift in range(_KERNEL_SIZE):
            d_embedded[:, shift : shift + conv.shape[1]] += d_windows[:, :, shift]
        flat_idx = codes[:, :, None].astype(np.int64) * _DIMENSIONS + np.arange(
            _DIMENSIONS
        )
        d_embeddings = np.bincount(
            flat_idx.ravel(), d_embedded.ravel(), self.embeddings.size
        )
        return CharCnn(
            d_embeddings.reshape(self.embeddings.shape),
            windows.T @ d_conv,
            d_conv.sum(axis=0),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def train_char_cnn(
    codes: np.ndarray, offsets: np.ndarray, labels: np.ndarray, alphabet_size: int
) -> CharCnn:
    """Train a network on examples labelled 0 or 1, using Adam with random mini-batches.

    Example ``i`` consists of the rows ``codes[offsets[i]:offsets[i + 1]]``. One of them is chosen
    at random each time the example is sampled.
    """
    rng = np.random.default_rng(0)
    row_rng = np.random.default_rng(1)
    network = CharCnn.random(alphabet_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    num_steps = max(_EPOCHS * len(labels) // _TRAIN_BATCH_SIZE, _MIN_STEPS)
    for step in range(1, num_steps + 1):
        batch = rng.integers(len(labels), size=_TRAIN_BATCH_SIZE)
        rows = row_rng.integers(offsets[batch], offsets[batch + 1])
        gradients = network.gradients(codes[rows], labels[batch])
        lr = (
            _LEARNING_RATE
            * (1 - step / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-7)
    return network
