"""Test PCA, nearest neighbors and embedding layouts against brute-force implementations."""

import math

import numpy as np
import pytest
from cohortforge.models import pca
from cohortforge.operators import neighbors
from tests.builders import (
    make_blobs,
    collect_columns,
    make_points,
    load_valid_vectors,
    write_tables,
)


def compute_pca_by_svd(vectors):
    _, singular_values, axes = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return axes * signs[:, None], singular_values**2 / (singular_values**2).sum()


def load_nonzero_vectors(data_dir):
    ids, vectors, _ = load_valid_vectors(data_dir)
    return ids[vectors.any(axis=1)], vectors[vectors.any(axis=1)]


def test_principal_axes_are_numerically_stable_under_large_offset(spark):
    vectors, _ = make_blobs([300, 300, 200])
    shifted_pca = pca.principal_axes(make_points(spark, vectors + 1e6))
    assert shifted_pca.axes[:2] == pytest.approx(
        compute_pca_by_svd(vectors)[0][:2], abs=1e-9
    )


@pytest.mark.parametrize(
    "places, cores", [([3], [0]), ([0, 1, 5], [5, 4, 5]), ([2, 2], [0, 0])]
)
def test_core_distance_uses_farthest_point_when_too_few_neighbors(spark, places, cores):
    points = make_points(spark, [[x, 0] for x in places])
    assert (
        collect_columns(neighbors.core_distances(points, "euclidean", 10))[
            "core_distance"
        ].tolist()
        == cores
    )


def directed_weights(distances):
    shifted_distances = np.maximum(
        distances - min(distances[distances > 1e-9], default=0), 0
    )
    low, high = -60.0, 60.0
    for _ in range(60):
        middle = (low + high) / 2
        weights = np.exp(-shifted_distances / math.exp(middle))
        low, high = (low, middle) if weights.sum() > math.log2(50) else (middle, high)
    return weights
