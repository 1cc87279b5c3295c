"""A small CNN classifier over byte windows, with multiple filter widths, max pooling and a softmax output.

A batch of windows is an array of shape (position, window). Convolving one-hot bytes reduces to summing table lookups,
with one table per filter offset, so the one-hot input is never materialized.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablewatch.llm.arrays import (
    to_flat_bytes,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
)

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
BATCH_WINDOWS = 64
TRAINING_STEPS = 600
LEARNING_RATE = 0.02
MIN_CROP_BYTES = 8

_PADDING = 256


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN. ``filters`` holds one array of shape (width, symbol, filter) per filter width."""

    filters: tuple[np.ndarray, ...]
    weights: np.ndarray
    bias: np.ndarray

    def classify(self, texts: pa.Array) -> np.ndarray:
        """Return each text's class probabilities as the length-weighted mean over windows covering the full text."""
        data, offsets = to_flat_bytes(texts)
        overlap = max(map(len, self.filters)) - 1
        stride = WINDOW_BYTES - overlap
        window_counts = np.maximum(-(-(np.diff(offsets) - overlap) // stride), 1)
        text_idx = segment_ids(window_counts)
        starts = offsets[text_idx] + concat_ranges(0, window_counts) * stride
        sizes = np.minimum(offsets[text_idx + 1] - starts, WINDOW_BYTES)
        batches = (
            slice(start, start + BATCH_WINDOWS)
            for start in range(0, len(starts), BATCH_WINDOWS)
        )
        pooled = [
            _max_pool(
                self._convolve(_extract_windows(data, starts[batch], sizes[batch]))
            )
            for batch in batches
        ]
        weighted_probs = (
            self._softmax(np.concatenate(pooled)) * np.maximum(sizes, 1)[:, None]
        )
        weighted_probs = np.add.reduceat(
            weighted_probs, counts_to_offsets(window_counts)[:-1]
        )
        return weighted_probs / weighted_probs.sum(axis=1, keepdims=True)

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``parameters``."""
        feature_maps = self._convolve(windows)
        features = _max_pool(feature_maps)
        window_idx = np.arange(len(labels))
        logit_grads = self._softmax(features)
        logit_grads[window_idx, labels] -= 1
        logit_grads /= len(labels)
        feature_grads = np.hsplit(
            logit_grads @ self.weights.T * (features > 0), len(self.filters)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.filters]
        for kernel_grad, feature_map, feature_grad in zip(
            kernel_grads, feature_maps, feature_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, table_grad in enumerate(kernel_grad):
                np.add.at(
                    table_grad,
                    (
                        windows[max_positions + offset, window_idx[:, None]],
                        np.arange(table_grad.shape[1]),
                    ),
                    feature_grad,
                )
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        feature_maps = []
        for kernel in self.filters:
            output_length = len(windows) - len(kernel) + 1
            feature_map = kernel[0].take(windows[:output_length], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    windows[offset : offset + output_length], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    examples: Sequence[bytes],
    labels: np.ndarray,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam on random crops of the examples. About half are short so the model also handles short texts."""
    rng = np.random.default_rng(seed)
    network = _init_network(int(labels.max()) + 1, rng)
    data, offsets = to_flat_bytes(pa.array(examples, pa.binary()))
    lengths = np.diff(offsets)
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters()
    ]
    for step in range(1, steps + 1):
        example_idx = rng.integers(len(examples), size=BATCH_WINDOWS)
        target_sizes = rng.integers(MIN_CROP_BYTES, 2 * WINDOW_BYTES, BATCH_WINDOWS)
        sizes = np.minimum(lengths[example_idx], np.minimum(target_sizes, WINDOW_BYTES))
        starts = offsets[example_idx] + rng.integers(lengths[example_idx] - sizes + 1)
        grads = network.gradients(
            _extract_windows(data, starts, sizes), labels[example_idx]
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            network.parameters(), grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _init_network(num_classes: int, rng: np.random.Generator) -> ByteNetwork:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.05, shape).astype(np.float32)

    filters = tuple(
        init_weights(width, _PADDING + 1, FILTERS_PER_WIDTH) for width in FILTER_WIDTHS
    )
    return ByteNetwork(
        filters,
        init_weights(len(filters) * FILTERS_PER_WIDTH, num_classes),
        np.zeros(num_classes, np.float32),
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    positions = np.arange(WINDOW_BYTES)[:, None]
    symbols = (
        data.take(starts + positions, mode="clip").astype(np.intp)
        if len(data)
        else _PADDING
    )
    return np.where(positions < sizes, symbols, _PADDING)


def _max_pool(feature_maps: list[np.ndarray]) -> np.ndarray:
    return np.hstack(
        [feature_map.max(axis=0, initial=0) for feature_map in feature_maps]
    )
