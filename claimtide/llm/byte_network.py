"""A convolutional classifier for byte windows: multi-width filters, max pooling and softmax."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Score windows in batches small enough for their activations to fit in the CPU cache.
INFERENCE_BATCH_SIZE = 48


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. Each filter bank has shape (width, 256, filters).

    Bytes are one-hot encoded, so a convolution reduces to summing one table lookup per byte in the
    filter's receptive field.
    """

    banks: Sequence[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        widths: Sequence[int],
        num_filters: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> "ByteNetwork":
        """Create a randomly initialised network."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        banks = [init_weights(width, 256, num_filters) for width in widths]
        return cls(
            banks,
            init_weights(len(widths) * num_filters, num_classes),
            np.zeros(num_classes, np.float32),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameters, in the same order as `gradients`."""
        return [*self.banks, self.dense, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for a byte matrix with one window per row."""
        batches = np.split(
            windows, range(INFERENCE_BATCH_SIZE, len(windows), INFERENCE_BATCH_SIZE)
        )
        pooled = [
            np.hstack([fmap.max(axis=0) for fmap in self._maps(batch)])
            for batch in batches
        ]
        return self._softmax(np.maximum(np.vstack(pooled), 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients, which flow only through each filter's argmax."""
        row_indices = np.arange(len(windows))
        feature_maps = self._maps(windows)
        features = np.maximum(np.hstack([fmap.max(axis=0) for fmap in feature_maps]), 0)
        logit_grads = self._softmax(features)
        logit_grads[row_indices, labels] -= 1
        logit_grads /= len(windows)

        pooled_grads = np.hsplit(
            (logit_grads @ self.dense.T) * (features > 0), len(self.banks)
        )
        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, fmap, pooled_grad in zip(
            bank_grads, feature_maps, pooled_grads, strict=True
        ):
            max_positions = fmap.argmax(axis=0)
            for offset, table_grad in enumerate(bank_grad):
                input_bytes = windows[row_indices[:, None], max_positions + offset]
                np.add.at(
                    table_grad,
                    (input_bytes, np.arange(table_grad.shape[1])),
                    pooled_grad,
                )
        return [*bank_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _maps(self, windows: np.ndarray) -> list[np.ndarray]:
        """Compute each bank's feature map, with shape (positions, windows, filters)."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for bank in self.banks:
            num_positions = len(columns) - len(bank) + 1
            fmap = bank[0].take(columns[:num_positions], axis=0)
            for offset in range(1, len(bank)):
                fmap += bank[offset].take(
                    columns[offset : offset + num_positions], axis=0
                )
            feature_maps.append(fmap)
        return feature_maps

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
