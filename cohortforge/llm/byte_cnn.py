"""A CNN classifier for byte windows: embedding, multi-width convolution, max pooling and softmax."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortforge.functions.arrays import sum_by_label
from cohortforge.llm.learning import Parameters, random_weights, softmax

# Small enough for a batch's feature maps to fit in the CPU cache.
WINDOWS_PER_MATMUL = 32


@dataclass
class ByteConvolution:
    """A byte-level CNN. Filters are columns of one matrix, zero-padded to the widest; ``reach`` masks the padding."""

    parameters: Parameters
    reach: np.ndarray

    @classmethod
    def untrained(
        cls,
        filter_counts: Mapping[int, int],
        embedding_dim: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> ByteConvolution:
        """Create a randomly initialised model. ``filter_counts`` maps each kernel width to its number of filters."""
        widths = np.repeat(list(filter_counts), list(filter_counts.values()))
        mask = (
            np.arange(widths.max() * embedding_dim)[:, None] < widths * embedding_dim
        ).astype(np.float32)
        parameters = {
            "embedding": random_weights(rng, 256, embedding_dim, fan_in=embedding_dim),
            "filters": random_weights(rng, *mask.shape, fan_in=len(mask)) * mask,
            "filter_bias": np.zeros(len(widths), np.float32),
            "output": random_weights(rng, len(widths), num_classes, fan_in=len(widths)),
            "output_bias": np.zeros(num_classes, np.float32),
        }
        return cls(parameters, mask)

    @property
    def width(self) -> int:
        return len(self.reach) // self.parameters["embedding"].shape[1]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings, and feature maps of shape (position, window, filter)."""
        ngrams = sliding_window_view(windows.T, self.width, axis=0)
        patches = (
            self.parameters["embedding"]
            .take(ngrams, axis=0)
            .reshape(-1, len(self.reach))
        )
        return (
            ngrams,
            patches,
            (patches @ self.parameters["filters"]).reshape(*ngrams.shape[:2], -1),
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.parameters["filter_bias"], 0)
        return features, softmax(
            features @ self.parameters["output"] + self.parameters["output_bias"]
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        batches = np.split(
            windows, range(WINDOWS_PER_MATMUL, len(windows), WINDOWS_PER_MATMUL)
        )
        return self._classify(
            np.concatenate([self._convolve(batch)[2].max(axis=0) for batch in batches])
        )[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Parameters]:
        """Return the mean cross-entropy loss and its gradients."""
        ngrams, patches, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        features, logit_grads = self._classify(
            np.take_along_axis(feature_maps, max_indices, axis=0)[0]
        )
        loss = -np.log(logit_grads[np.arange(len(labels)), labels] + 1e-30).mean()
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)

        feature_grads = logit_grads @ self.parameters["output"].T * (features > 0)
        conv_grads = np.zeros_like(feature_maps)
        np.put_along_axis(conv_grads, max_indices, feature_grads[None], axis=0)
        conv_grads = conv_grads.reshape(len(patches), -1)
        embedded_grads = (conv_grads @ self.parameters["filters"].T).reshape(
            ngrams.size, -1
        )
        return loss, {
            "embedding": sum_by_label(
                ngrams.ravel().astype(np.int64), embedded_grads, 256
            ),
            "filters": patches.T @ conv_grads * self.reach,
            "filter_bias": feature_grads.sum(axis=0),
            "output": features.T @ logit_grads,
            "output_bias": logit_grads.sum(axis=0),
        }
