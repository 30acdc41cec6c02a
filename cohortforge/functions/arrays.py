"""Small numpy helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Intermediate matrices are kept to about this many entries, which bounds memory and suits the processor's cache.
CHUNK_ENTRIES = 1 << 17
# A squared distance from a matrix product errs by less than this share of the squared extent of its inputs.
MATMUL_ERROR_BOUND = 1e-13
# Directions with a smaller share of the largest eigenvalue hold only rounding noise.
MIN_EIGENVALUE = 1e-12
# Among so many centres, the nearest is sought in single precision first.
MANY_CENTRES_THRESHOLD = 128


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix."""
    return to_contiguous_array(vectors).flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def seeded_rng(*seeds: int) -> np.random.Generator:
    """Random numbers that depend on nothing but ``seeds``, so that a retried task draws the same ones."""
    return np.random.default_rng([len(seeds), *(int(seed) % 2**64 for seed in seeds)])


def chunk_slices(rows: int, width: int, fewest: int = 64) -> Iterator[slice]:
    """Slices of ``rows``, each of ``fewest`` or more, that keep a matrix ``width`` wide near ``CHUNK_ENTRIES``."""
    step = max(CHUNK_ENTRIES // max(width, 1), fewest)
    return (slice(start, min(start + step, rows)) for start in range(0, rows, step))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...j,...j->...", vectors, vectors)


def distance_chunks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Squared Euclidean distances from successive slices of ``left`` to all of ``right``, by matrix products.

    Fast, but only accurate to ``PRODUCT_ERROR``. Use ``distances`` for numbers that are reported.
    """
    origin = right.mean(axis=0)
    left, right = left - origin, right - origin
    lifted_left = np.column_stack([left, squared_norms(left), np.ones(len(left))])
    lifted_right = np.column_stack(
        [-2 * right, np.ones(len(right)), squared_norms(right)]
    )
    for rows in chunk_slices(len(left), len(right)):
        yield rows, lifted_left[rows] @ lifted_right.T


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All of ``distance_chunks`` as one matrix."""
    return np.abs(
        np.concatenate([squares for _, squares in distance_chunks(left, right)])
    )


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Euclidean distances between matching rows, accurate to rounding."""
    return np.sqrt(squared_norms(left - right))


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of a sparse mask's true entries; several times faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _nearest_centres_float32(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each vector's nearest centre where single precision, given room for its rounding, leaves no doubt; else -1."""
    origin = np.median(centres, axis=0)
    left, right = vectors - origin, centres - origin
    scale = max(np.abs(left).max(initial=0), np.abs(right).max()) or 1.0
    left = left / scale
    right = right / scale
    error = (vectors.shape[1] + 4) * 2.0**-22
    room = 2 * error * squared_norms(left) + 1e-30
    norms = squared_norms(right)
    left = np.column_stack([left, np.ones(len(left))]).astype(np.float32)
    right = np.vstack([-2 * right.T, (1 - error) * norms]).astype(np.float32, order="C")
    best = np.empty(len(vectors), np.int64)
    for rows in chunk_slices(len(vectors), len(centres)):
        tile = left[rows] @ right
        entries = np.arange(len(tile)), (chosen := tile.argmin(axis=1))
        ceiling = tile[entries] + 2 * error * norms[chosen] + room[rows]
        tile[entries] = np.inf
        best[rows] = np.where(tile.min(axis=1) > ceiling, chosen, -1)
    return best


def _nearest_centres_exact(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    best = np.empty(len(vectors), np.int64)
    extent = squared_norms(centres - centres.mean(axis=0)).max()
    for rows, squares in distance_chunks(vectors, centres):
        least = squares.min(axis=1, keepdims=True)
        row, centre = nonzero_indices(
            ~(squares > least + 4 * MATMUL_ERROR_BOUND * (np.abs(least) + extent))
        )
        if len(row) > len(squares):
            order = np.lexsort(
                (squared_norms(vectors[rows][row] - centres[centre]), row)
            )
            centre = centre[order[run_starts(row)]]
        best[rows] = centre
    return best


def find_nearest_centres(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Index of and distance to each vector's nearest centre. Close calls are measured exactly; ties go to the first."""
    if len(centres) < MANY_CENTRES_THRESHOLD:
        best = _nearest_centres_exact(vectors, centres)
    else:
        best = _nearest_centres_float32(vectors, centres)
        best[best < 0] = _nearest_centres_exact(vectors[best < 0], centres)
    return best, distances(vectors, centres[best])


def compute_whitening(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of a positive semidefinite matrix, and a basis in which it is the identity."""
    values, vectors = np.linalg.eigh(matrix)
    solid = values > MIN_EIGENVALUE * values[-1]
    return values[solid], vectors[:, solid] / np.sqrt(values[solid])


def sum_by_label(labels: np.ndarray, vectors: np.ndarray, groups: int) -> np.ndarray:
    """The sum of the vectors with each label from 0 to ``groups - 1``."""
    return np.column_stack(
        [np.bincount(labels, column, groups) for column in vectors.T]
    )


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Each entry's place, from 0, within its run of equal keys."""
    starts = run_starts(keys)
    return np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key, rising, with the indices that hold it."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))
