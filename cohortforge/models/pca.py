"""Principal component analysis (PCA) from a covariance matrix computed in a single pass over the points."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortforge.functions.arrays import to_matrix
from cohortforge.operators.points import Points
from cohortforge.operators.tasks import add_columns

# Loadings whose magnitudes differ by less than this are treated as tied.
LOADING_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Projection:
    """A PCA projection: unit ``axes`` as rows in descending variance order, and their explained variance ratios."""

    mean: np.ndarray
    axes: np.ndarray
    ratios: np.ndarray

    def leading(self, n_components: int) -> Projection:
        return Projection(
            self.mean, self.axes[:n_components], self.ratios[:n_components]
        )

    def explaining(self, min_ratio: float) -> Projection:
        """Keep the fewest axes that explain more than ``min_ratio`` of the variance, or none if it is zero."""
        n_components = (
            np.searchsorted(np.cumsum(self.ratios), min_ratio, side="right") + 1
        )
        return self.leading(n_components if self.ratios.any() else 0)

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum computes every row the same way, so identical vectors get identical coordinates.
        return np.einsum("ij,kj->ik", vectors - self.mean, self.axes)

    def describe(self) -> dict:
        return {
            "method": "pca",
            "components": len(self.axes),
            "variance_ratios": self.ratios.tolist(),
        }


def principal_axes(points: Points) -> Projection:
    """Compute all principal axes, each signed so that its largest-magnitude loading (the first, on ties) is positive."""
    mean, covariance = points.moments
    variances, eigenvectors = np.linalg.eigh(covariance)
    variances = np.maximum(variances[::-1], 0)
    axes = eigenvectors.T[::-1]
    magnitudes = np.abs(axes)
    max_loading_idx = (
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - LOADING_TIE_TOLERANCE
    ).argmax(axis=1)
    signs = np.sign(np.take_along_axis(axes, max_loading_idx[:, None], axis=1))
    return Projection(mean, axes * signs, variances / (variances.sum() or 1.0))


def project_to_2d(points: Points, target_df: DataFrame | None = None) -> DataFrame:
    """Add ``x`` and ``y`` coordinates on the points' top two principal axes to ``target_df`` or ``points.frame``."""
    projection = principal_axes(points).leading(2)

    def project_batch(batch: pa.RecordBatch) -> dict:
        return {"y": 0.0} | dict(
            zip("xy", projection.coordinates(to_matrix(batch["vector"])).T)
        )

    return add_columns(
        points.frame if target_df is None else target_df,
        project_batch,
        "x double, y double",
    )
