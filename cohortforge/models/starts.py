"""Centre initialization for multiple k-means starts and multiple values of K at once.

All starts for a given K are batched in one array of shape (start, cluster, dimension).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np

from cohortforge.config import ClusterOptions
from cohortforge.functions.arrays import (
    MATMUL_ERROR_BOUND,
    chunk_slices,
    nonzero_indices,
    seeded_rng,
    squared_norms,
)
from cohortforge.operators.centres import cluster_means_or_centres
from cohortforge.operators.points import Points
from cohortforge.operators.tasks import Summary

NUM_SAMPLES = 8
SAMPLE_POINTS = 2048
SAMPLE_POINTS_PER_CLUSTER = 256
# Each block is centred on the median of this many of its points. This only affects rounding error.
ORIGIN_POINTS = 63


def _closeness_scores(vectors: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return ``(|vector|^2 - |vector - centre|^2) / 2`` with shape (cluster, start, vector)."""
    centres = starts.transpose(1, 0, 2)
    scores = (centres.reshape(-1, starts.shape[2]) @ vectors.T).reshape(
        *centres.shape[:2], -1
    )
    scores -= squared_norms(centres)[..., None] / 2
    return scores


def _closeness_to_squared_distances(
    vectors: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Convert closeness scores to squared distances, zeroing values within rounding error."""
    norms = squared_norms(vectors)
    sq_distances = norms - 2 * scores
    return sq_distances * (sq_distances > MATMUL_ERROR_BOUND * norms)


def cluster_sums(
    vectors: np.ndarray, starts: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sums of ``values`` by start and nearest centre (lowest index on ties), and each start's SSE."""
    scores = _closeness_scores(vectors, starts)
    best_scores = scores.max(axis=0)
    unassigned = np.ones(best_scores.shape, bool)
    for cluster_scores in scores:
        cluster_scores[:] = members = (cluster_scores == best_scores) & unassigned
        unassigned ^= members
    sums = (scores.reshape(-1, len(vectors)) @ values).reshape(*scores.shape[:2], -1)
    return sums.transpose(1, 0, 2), _closeness_to_squared_distances(
        vectors, best_scores
    ).sum(axis=1)


class Tally:
    """Aggregates a block of vectors by nearest centre, for any number of starts and values of K.

    The block is preprocessed once. Centres are compared in single precision with a rounding tolerance. Near ties are
    resolved using exact distances, and exact ties go to the lowest index. All sums use double precision.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors, width = vectors, vectors.shape[1]
        self.origin = np.median(vectors[:ORIGIN_POINTS], axis=0)
        self.error = (width + 4) * 2.0**-23
        self.values = np.ones((len(vectors), width + 2))
        centred = np.subtract(vectors, self.origin, out=self.values[:, :width])
        self.values[:, -1] = norms = squared_norms(centred)
        self.scale = math.sqrt(norms.max()) or 1.0
        self.places = np.ones((len(vectors), width + 1), np.float32)
        np.multiply(centred, 1 / self.scale, out=self.places[:, :width])
        self.room = (
            10 * self.error * (norms / self.scale / self.scale) + 1e-30
        ).astype(np.float32)

    def _memberships(self, starts: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's row slice and its nearest-centre mask of shape (cluster, start, row)."""
        centres = (starts.transpose(1, 0, 2) - self.origin) / self.scale
        k, num_starts, width = centres.shape
        biases = (self.error - 0.5) * squared_norms(centres)
        # A very distant centre can overflow float32. Zero its start's scores so all points use exact distances.
        fits_float32 = (biases > -1e30).all(axis=0)[:, None]
        augmented = (
            np.where(fits_float32, np.dstack([centres, biases]), 0)
            .reshape(-1, width + 1)
            .astype(np.float32)
        )
        for rows in chunk_slices(len(self.vectors), max(len(augmented), width)):
            scores = (augmented @ self.places[rows].T).reshape(k, num_starts, -1)
            members = (
                scores
                >= scores.max(axis=0) * np.float32(1 + 9 * self.error) - self.room[rows]
            )
            start_idx, row_idx = nonzero_indices(
                members.view(np.uint8).sum(axis=0, dtype=np.min_scalar_type(k)) != 1
            )
            if len(start_idx):
                nearest = squared_norms(
                    starts[start_idx] - self.vectors[rows][row_idx, None]
                ).argmin(axis=1)
                members[:, start_idx, row_idx] = np.arange(k)[:, None] == nearest
            yield rows, members

    def sums(self, starts: np.ndarray, origin: np.ndarray) -> Summary:
        """Return sums relative to ``origin`` by start and cluster, with counts appended, and each start's SSE."""
        num_starts, k, width = starts.shape
        totals = np.zeros((k * num_starts, width + 2))
        for rows, members in self._memberships(starts):
            totals += (
                members.reshape(k * num_starts, -1).view(np.uint8).astype(float)
                @ self.values[rows]
            )
        totals = totals.reshape(k, num_starts, -1).transpose(1, 0, 2)
        sums = totals[..., :width]
        sizes = totals[..., -2]
        norms = totals[..., -1]
        centres = starts - self.origin
        errors = (
            norms - 2 * (sums * centres).sum(axis=2) + sizes * squared_norms(centres)
        )
        shifted_sums = sums + sizes[..., None] * (self.origin - origin)
        return np.dstack([shifted_sums, sizes]), (
            errors * (errors > MATMUL_ERROR_BOUND * norms)
        ).sum(axis=1)


def common_origin(starts: np.ndarray) -> np.ndarray:
    """Return the median of the starts' first centres, an origin that avoids precision loss from outliers."""
    return np.median(starts[:, 0], axis=0)


def _merge_earliest_draws(left: Summary, right: Summary) -> Summary:
    return tuple(np.where(a[:, :1] <= b[:, :1], a, b) for a, b in zip(left, right))


def _draw_next_seeds(
    points: Points, seeds: Mapping[int, np.ndarray], seed: int
) -> dict[int, np.ndarray]:
    """Sample one more seed per start in a single pass, weighted by squared distance to its nearest existing seed.

    Each block samples a candidate and an exponential arrival time whose rate is the block's total weight. The
    candidate with the earliest arrival time is selected.
    """

    def sample_candidates(
        block_id: int, vectors: np.ndarray, centres: np.ndarray
    ) -> np.ndarray:
        num_starts, step, width = centres.shape
        rng = seeded_rng(seed, step, width, block_id)
        weights = np.ones((num_starts, len(vectors)))
        for rows in chunk_slices(len(vectors), num_starts * step) if step else ():
            centred = vectors[rows] - (origin := common_origin(centres))
            weights[:, rows] = _closeness_to_squared_distances(
                centred, _closeness_scores(centred, centres - origin).max(axis=0)
            )
        cum_weights = np.cumsum(weights, axis=1)
        sampled_idx = (
            cum_weights < rng.random((num_starts, 1)) * cum_weights[:, -1:]
        ).sum(axis=1)
        with np.errstate(divide="ignore"):
            return np.column_stack(
                [
                    rng.exponential(size=num_starts) / cum_weights[:, -1],
                    vectors[sampled_idx],
                ]
            )

    def sample_block(block_id: int, vectors: np.ndarray) -> Summary:
        return tuple(
            sample_candidates(block_id, vectors[:, :width], centres)
            for width, centres in seeds.items()
        )

    results = zip(seeds.items(), points.reduce(sample_block, _merge_earliest_draws))
    return {
        width: np.concatenate([centres, draws[:, None, 1:]], axis=1)
        for (width, centres), draws in results
    }


def init_kmeans_plus_plus(
    points: Points, widths: Mapping[int, int], options: ClusterOptions
) -> dict[int, np.ndarray]:
    """Sample k-means++ seeds from all points for each K, using the first ``widths[K]`` dimensions.

    Each seed takes one pass. The first K seeds of a longer sequence are a valid initialization for K, so values of K
    that use the same dimensions share one sequence.
    """
    points.require(1, "k-means")
    seeds = {width: np.empty((options.starts, 0, width)) for width in widths.values()}
    for step in range(max(widths)):
        incomplete_seeds = {
            width: seeds[width] for k, width in widths.items() if k > step
        }
        seeds |= _draw_next_seeds(points, incomplete_seeds, options.seed)
    return {k: seeds[width][:, :k].copy() for k, width in widths.items()}


def _greedy_seeds(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: at each step, sample candidates by squared distance and keep the one minimizing SSE."""
    norms = squared_norms(vectors)
    seed_indices = []
    sq_distances = np.full(len(vectors), np.inf)
    sampling_weights = weights
    for num_trials in [1] + [2 + int(math.log(k))] * (k - 1):
        cum_weights = np.cumsum(sampling_weights)
        sampled_idx = np.searchsorted(
            cum_weights, rng.random(num_trials) * cum_weights[-1]
        )
        costs = np.minimum(
            sq_distances,
            np.abs(
                norms[sampled_idx, None] + norms - 2 * vectors[sampled_idx] @ vectors.T
            ),
        )
        best = (costs @ weights).argmin()
        seed_indices.append(sampled_idx[best])
        sq_distances = costs[best]
        sampling_weights = costs[best] * weights
    return vectors[seed_indices]


def _converge_on_sample(
    vectors: np.ndarray, weights: np.ndarray, starts: np.ndarray, max_iterations: int
) -> np.ndarray:
    weighted = np.column_stack([vectors * weights[:, None], weights])
    active = np.arange(len(starts))
    for _ in range(max_iterations):
        previous_centres = starts[active]
        sums, _ = cluster_sums(vectors, previous_centres, weighted)
        starts[active] = cluster_means_or_centres(
            previous_centres, sums[..., :-1], sums[..., -1]
        )
        active = active[
            ~np.isclose(starts[active], previous_centres, rtol=1e-9, atol=0).all(
                axis=(1, 2)
            )
        ]
        if not len(active):
            break
    return starts


def init_from_coresets(
    points: Points, k_values: Iterable[int], options: ClusterOptions
) -> dict[int, np.ndarray]:
    """Compute initial centres in a single pass, for models that are then trained with another algorithm.

    Each start runs k-means on a weighted sample of bounded size (a lightweight coreset, Bachem et al. 2018), which
    retains outliers that a uniform sample would miss.
    """
    points.require(1, "k-means")
    k_values, (mean, covariance) = list(k_values), points.moments
    variance = np.trace(covariance) or 1.0
    sample_fraction = (
        max(SAMPLE_POINTS, SAMPLE_POINTS_PER_CLUSTER * max(options.kmax, *k_values))
        / points.count
    )
    seed = options.seed
    num_starts = options.starts
    max_iterations = options.max_iterations

    def sampling_probability(vectors: np.ndarray) -> np.ndarray:
        return sample_fraction * (1 + squared_norms(vectors - mean) / variance) / 2

    def fit_sample(sample_id: int, vectors: np.ndarray, weights: np.ndarray) -> dict:
        results, centred = {}, vectors - mean
        for k in k_values:
            if start_ids := range(
                (sample_id + k) % NUM_SAMPLES, num_starts, NUM_SAMPLES
            ):
                seeds = np.stack(
                    [
                        _greedy_seeds(centred, weights, k, seeded_rng(seed, k, start))
                        for start in start_ids
                    ]
                )
                results[k, sample_id] = (
                    _converge_on_sample(centred, weights, seeds, max_iterations) + mean
                )
        return results

    results = points.on_samples(NUM_SAMPLES, sampling_probability, fit_sample, seed)
    return {
        k: np.concatenate([centres for key, centres in results.items() if key[0] == k])
        for k in k_values
    }
