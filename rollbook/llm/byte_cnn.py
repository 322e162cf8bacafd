"""A small convolutional classifier over byte windows (based on Kim, 2014), trained with Adam in NumPy."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Number of windows convolved at once, chosen so that their feature maps fit in the CPU cache.
_CHUNK_SIZE = 32
_LEARNING_RATE = 0.02
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class ByteCNN:
    """Multi-width convolutions over one-hot bytes, followed by global max pooling, ReLU and a softmax layer.

    Each filter bank is indexed by offset, byte value and filter, so convolution is a sum of lookups.
    """

    banks: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @staticmethod
    def untrained(
        widths: Sequence[int],
        num_filters: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> "ByteCNN":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        banks = [init_weights(width, 256, num_filters) for width in widths]
        return ByteCNN(
            banks,
            init_weights(len(widths) * num_filters, num_classes),
            np.zeros(num_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.banks, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        chunks = (
            _to_columns(windows[start : start + _CHUNK_SIZE])
            for start in range(0, len(windows), _CHUNK_SIZE)
        )
        pooled = [
            np.hstack([_convolve(bank, chunk).max(axis=0) for bank in self.banks])
            for chunk in chunks
        ]
        return self._classify(np.maximum(np.vstack(pooled), 0))

    def _classify(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of ``parameters``."""
        feature_maps = [_convolve(bank, _to_columns(windows)) for bank in self.banks]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = self._classify(features)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            logit_grads @ self.weights.T * (features > 0), len(self.banks)
        )

        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, feature_map, pooled_grad in zip(
            bank_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(bank_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(offset_grad.shape[1])),
                    pooled_grad,
                )
        return [*bank_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def train(
        self, next_batch: Callable[[], tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train in place on batches of windows and labels, decaying the learning rate linearly to zero."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.parameters] for _ in range(2)
        )
        for step in range(1, steps + 1):
            step_size = (
                _LEARNING_RATE
                * (1 - step / steps)
                * (1 - _SCALE_MOMENTUM**step) ** 0.5
                / (1 - _MOMENTUM**step)
            )
            for param, grad, m, v in zip(
                self.parameters,
                self.gradients(*next_batch()),
                first_moments,
                second_moments,
            ):
                m += (1 - _MOMENTUM) * (grad - m)
                v += (1 - _SCALE_MOMENTUM) * (grad * grad - v)
                param -= step_size * m / (np.sqrt(v) + 1e-5)


def _to_columns(windows: np.ndarray) -> np.ndarray:
    return windows.T.astype(np.intp, order="C")


def _convolve(bank: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Convolve windows, given one per column, into a feature map of shape (position, window, filter)."""
    num_positions = len(columns) - len(bank) + 1
    feature_map = bank[0].take(columns[:num_positions], axis=0)
    for offset in range(1, len(bank)):
        feature_map += bank[offset].take(
            columns[offset : offset + num_positions], axis=0
        )
    return feature_map
