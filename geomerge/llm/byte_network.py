"""A small convolutional classifier over fixed-length byte windows, implemented in NumPy.

The layers are a byte embedding, convolutions of several widths, global max pooling, and a softmax over the classes
(following Kim, EMNLP 2014, with bytes instead of words).
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING_BYTE = 0xFF
"""Pads short windows. This byte never occurs in valid UTF-8."""

_WINDOW_BATCH_SIZE = 64


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters."""

    window_bytes: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 1200
    learning_rate: float = 0.02
    seed: int = 0


class ByteNetwork:
    """A byte-level CNN. Filters are zero-padded to the same width, so one matrix multiplication applies them all."""

    def __init__(self, classes: int, design: NetworkConfig):
        rng = np.random.default_rng(design.seed)
        embed_dim = design.embedding_size
        widths = np.repeat(design.filter_widths, design.filters_per_width)
        self.design = design
        self._span = max(design.filter_widths)
        self._in_filter = (
            np.arange(self._span * embed_dim)[:, None] < widths * embed_dim
        )
        self.embedding = rng.normal(size=(256, embed_dim)).astype(np.float32)
        self.filters = (
            rng.normal(size=self._in_filter.shape)
            * self._in_filter
            / np.sqrt(widths * embed_dim)
        ).astype(np.float32)
        self.thresholds = np.zeros(len(widths), np.float32)
        self.output = np.zeros((len(widths), classes), np.float32)
        self.priors = np.zeros(classes, np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [self.embedding, self.filters, self.thresholds, self.output, self.priors]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of a byte matrix."""
        pooled = np.empty((len(windows), len(self.thresholds)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            rows = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[rows] = self._responses(
                self._patches(self._padded(windows[rows]))
            ).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of :attr:`weights`."""
        padded = self._padded(windows)
        example_idx = np.arange(len(windows))[:, None]
        patches = self._patches(padded)
        feature_maps = self._responses(patches)
        max_idx = feature_maps.argmax(axis=0)
        features, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_idx[None], axis=0)[0]
        )
        grad_logits[example_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)

        # Max pooling backpropagates the gradient only to each filter's argmax position.
        grad_pooled = grad_logits @ self.output.T * (features > 0)
        grad_filters = (
            np.einsum("efi,ef->if", patches[max_idx, example_idx], grad_pooled)
            * self._in_filter
        )
        bytes_at_max = padded[
            example_idx[..., None], max_idx[..., None] + np.arange(self._span)
        ].ravel()
        grad_per_byte = (grad_pooled[..., None] * self.filters.T).reshape(
            len(bytes_at_max), -1
        )
        grad_embedding = np.stack(
            [
                np.bincount(bytes_at_max, column, minlength=256)
                for column in grad_per_byte.T
            ],
            axis=1,
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def fit(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Train with Adam using class-balanced sampling. Training is deterministic for the same input."""
        config = self.design
        rng = np.random.default_rng(self.design.seed)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels),
            (config.steps, _WINDOW_BATCH_SIZE),
            p=sample_weights / sample_weights.sum(),
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.weights] for _ in range(2)
        )
        for step, rows in enumerate(batches, start=1):
            # Truncate about a quarter of the windows to simulate short texts and the ends of long ones.
            lengths = rng.integers(
                self._span, self._span + 4 * config.window_bytes, (len(rows), 1)
            )
            batch = np.where(
                np.arange(config.window_bytes) < lengths, windows[rows], PADDING_BYTE
            )
            step_size = (
                config.learning_rate
                * (1 - step / (config.steps + 1))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = self.gradients(batch, labels[rows])
            for param, gradient, first_moment, second_moment in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _padded(self, windows: np.ndarray) -> np.ndarray:
        return np.hstack(
            [windows, np.full((len(windows), self._span - 1), PADDING_BYTE, np.uint8)]
        )

    def _patches(self, padded: np.ndarray) -> np.ndarray:
        """Return the byte embeddings in each receptive field (im2col), indexed by position and window."""
        embed_dim = self.design.embedding_size
        embedded = self.embedding.take(padded, axis=0).reshape(len(padded), -1)
        return np.ascontiguousarray(
            sliding_window_view(embedded, self._span * embed_dim, axis=1)[
                :, ::embed_dim
            ].swapaxes(0, 1)
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.thresholds, 0)
        logits = features @ self.output + self.priors
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
