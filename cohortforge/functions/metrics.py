"""Supported distance metrics.

Searches prune candidates using Euclidean bounds. Each metric is therefore an increasing function of a norm of the
difference between mapped vectors, and that norm is never smaller than the Euclidean norm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortforge.functions.arrays import chunk_slices, distance_chunks, squared_norms

# Angular distances are rounded to this many decimals so that scalar multiples of a vector tie.
ANGULAR_DECIMALS = 12


def _diagonal_scale(num_dims: int) -> int:
    """Return a power of two no smaller than ``sqrt(num_dims)``. Scaling by a power of two adds no rounding error."""
    return 1 << ((num_dims - 1).bit_length() + 1) // 2


@dataclass(frozen=True)
class Metric:
    """One of ``config.METRICS``. ``cosine`` is 1 minus cosine similarity; ``correlation`` centres the vectors first."""

    name: str

    @property
    def is_angular(self) -> bool:
        return self.name in ("cosine", "correlation")

    @property
    def is_mapped(self) -> bool:
        return self.is_angular or self.name == "chebyshev"

    @property
    def tie_width(self) -> float:
        """The tie tolerance: squared distances that differ by more than this are never reported as equal."""
        return 4 * 10.0**-ANGULAR_DECIMALS if self.is_angular else 0.0

    def mapped(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors into the Euclidean search space. Zero vectors stay at the origin."""
        if self.name == "chebyshev":
            return vectors / _diagonal_scale(vectors.shape[1])
        if not self.is_angular:
            return vectors
        if self.name == "correlation":
            vectors = vectors - vectors.mean(axis=1, keepdims=True)
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = vectors / np.where(max_abs > 0, max_abs, 1.0)
        return scaled / np.sqrt(np.maximum(squared_norms(scaled), 1.0))[:, None]

    def squares(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return row-wise squared distances between mapped vectors, accurate to floating-point rounding."""
        if self.name == "chebyshev":
            return (
                _diagonal_scale(left.shape[-1]) * np.abs(left - right).max(axis=-1)
            ) ** 2
        return (
            np.abs(left - right).sum(axis=-1) ** 2
            if self.name == "manhattan"
            else squared_norms(left - right)
        )

    def square_chunks(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield squared distances from slices of ``left`` to all of ``right``, accurate to ``MATMUL_ERROR_BOUND``."""
        if self.name in ("manhattan", "chebyshev"):
            return (
                (rows, self.squares(left[rows, None], right))
                for rows in chunk_slices(len(left), right.size, fewest=1)
            )
        return distance_chunks(left, right)

    def distance(self, sq_dists: np.ndarray) -> np.ndarray:
        """Convert squared distances between mapped vectors to distances in this metric."""
        return (
            np.round(sq_dists / 2, ANGULAR_DECIMALS)
            if self.is_angular
            else np.sqrt(sq_dists)
        )

    def identities(self, mapped: np.ndarray) -> pa.Array:
        """Return binary deduplication keys, equal for mapped vectors that are indistinguishable under this metric."""
        values = (
            np.round(mapped, ANGULAR_DECIMALS + 2) if self.is_angular else mapped
        ) + 0.0
        return pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(values[0].nbytes),
            len(values),
            [None, pa.py_buffer(values.tobytes())],
        )
