"""A convolutional classifier for byte windows, implemented in NumPy.

Filters of several widths are convolved over the bytes and max-pooled across the window, and a
softmax layer maps the pooled activations to class probabilities. Because the input is one-hot, each
convolution reduces to a sum of table lookups, one per byte in the receptive field.

A batch of windows has shape (positions, windows), so pooling operates on whole rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from traitforge.llm.batches import lengths_to_offsets

# Symbol used to pad a window past the end of its text.
PADDING = 256
# Number of positions convolved at a time, sized to keep the activations in the CPU cache.
POSITIONS_PER_STEP = 4096
# Decay rates for Adam's first and second moment estimates (beta1, beta2).
MOMENTUM, SQUARED_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters. ``n_filters`` is the filter count per width."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    n_filters: int = 16
    steps_per_class: int = 120
    batch_windows: int = 64
    rate: float = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. ``filters`` holds one (offsets, symbols, filters) kernel per width."""

    window: int
    filters: Sequence[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(
        cls,
        texts_by_class: Sequence[Sequence[bytes]],
        config: NetworkConfig = NetworkConfig(),
        seed: int = 0,
    ) -> "ByteNetwork":
        """Train a classifier on non-empty texts from each class.

        Classes are sampled uniformly. Half of the windows are truncated to mimic the end of a text.
        """
        rng = np.random.default_rng(seed)
        network = cls.untrained(len(texts_by_class), config, rng)
        data = np.frombuffer(
            b"".join(text for texts in texts_by_class for text in texts), np.uint8
        )
        text_offsets = lengths_to_offsets(
            [len(text) for texts in texts_by_class for text in texts]
        )
        class_offsets = lengths_to_offsets([len(texts) for texts in texts_by_class])
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network.parameters] for _ in range(2)
        )

        n_steps = config.steps_per_class * len(texts_by_class)
        for step in range(1, n_steps + 1):
            labels = rng.integers(len(texts_by_class), size=config.batch_windows)
            text_indices = rng.integers(
                class_offsets[labels], class_offsets[labels + 1]
            )
            text_starts = text_offsets[text_indices]
            text_ends = text_offsets[text_indices + 1]
            sampled_lengths = rng.integers(1, 2 * config.window, size=len(text_indices))
            lengths = np.minimum(
                np.minimum(sampled_lengths, config.window), text_ends - text_starts
            )
            starts = rng.integers(text_starts, text_ends - lengths + 1)
            gradients = network.gradients(
                network.cut(data, starts, starts + lengths), labels
            )

            bias_correction = (1 - SQUARED_MOMENTUM**step) ** 0.5 / (1 - MOMENTUM**step)
            learning_rate = config.rate * bias_correction * (1 - (step - 1) / n_steps)
            for param, gradient, m, v in zip(
                network.parameters, gradients, first_moments, second_moments
            ):
                m += (1 - MOMENTUM) * (gradient - m)
                v += (1 - SQUARED_MOMENTUM) * (gradient**2 - v)
                param -= learning_rate * m / (np.sqrt(v) + 1e-8)
        return network

    @classmethod
    def untrained(
        cls, n_classes: int, config: NetworkConfig, rng: np.random.Generator
    ) -> "ByteNetwork":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.05, shape).astype(np.float32)

        filters = [
            init_weights(width, PADDING + 1, config.n_filters)
            for width in config.widths
        ]
        weights = init_weights(len(filters) * config.n_filters, n_classes)
        return cls(config.window, filters, weights, np.zeros(n_classes, np.float32))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.biases]

    def cut(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Extract the windows beginning at ``starts``, padded from ``ends`` onward.

        Each window includes the extra bytes that the widest filter needs at the last position.
        """
        positions = (
            starts + np.arange(self.window + max(map(len, self.filters)) - 1)[:, None]
        )
        return np.where(
            positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (windows, classes). Results do not depend on batching."""
        chunk_size = max(1, POSITIONS_PER_STEP // windows.shape[1])
        pooled = []
        for kernel in self.filters:
            max_activations = np.zeros(
                (windows.shape[1], kernel.shape[2]), kernel.dtype
            )
            for start in range(0, self.window, chunk_size):
                activations = _convolve(
                    kernel, windows[start:], min(chunk_size, self.window - start)
                )
                np.maximum(
                    max_activations, activations.max(axis=0), out=max_activations
                )
            pooled.append(max_activations)
        return self._softmax(np.hstack(pooled))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each of the ``parameters``."""
        activations = [
            _convolve(kernel, windows, self.window) for kernel in self.filters
        ]
        pooled = np.maximum(
            np.hstack([activation.max(axis=0) for activation in activations]), 0
        )
        batch_indices = np.arange(len(labels))
        logit_grads = self._softmax(pooled)
        logit_grads[batch_indices, labels] -= 1
        logit_grads /= len(labels)

        pooled_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (pooled > 0), len(self.filters)
        )
        kernel_grads = [np.zeros(kernel.shape) for kernel in self.filters]
        for kernel_grad, activation, pooled_grad in zip(
            kernel_grads, activations, pooled_grads
        ):
            # Max pooling propagates the gradient only to the bytes at each filter's argmax position.
            max_positions = activation.argmax(axis=0)
            filter_indices = np.arange(pooled_grad.shape[1])
            for offset, offset_grad in enumerate(kernel_grad):
                np.add.at(
                    offset_grad,
                    (
                        windows[max_positions + offset, batch_indices[:, None]],
                        filter_indices,
                    ),
                    pooled_grad,
                )
        return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        # Avoid matmul, whose floating-point rounding varies with the batch size.
        logits = (pooled[:, :, None] * self.weights).sum(
            axis=1, dtype=float
        ) + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(kernel: np.ndarray, windows: np.ndarray, n_positions: int) -> np.ndarray:
    """Return the kernel's activations, with shape (positions, windows, filters)."""
    activations = kernel[0].take(windows[:n_positions], axis=0)
    for offset in range(1, len(kernel)):
        activations += kernel[offset].take(
            windows[offset : offset + n_positions], axis=0
        )
    return activations
