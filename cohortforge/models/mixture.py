"""Gaussian mixtures fitted by expectation-maximisation (EM). All restarts for all K share each pass over the data.

Spark ML's GaussianMixture does not support diagonal covariances, restarts or a variance floor.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np

from cohortforge.config import ClusterOptions
from cohortforge.functions.arrays import (
    chunk_slices,
    find_nearest_centres,
    squared_norms,
)
from cohortforge.models.starts import init_from_coresets
from cohortforge.operators.points import Points
from cohortforge.operators.tasks import Summary, add_arrays

MAX_ITERATIONS = 100
# A fit has converged when an iteration changes the mean log-likelihood by less than this.
LOG_LIKELIHOOD_TOLERANCE = 1e-3
# Points with a posterior below this contribute only rounding noise to a component's moments.
MIN_POSTERIOR = 1e-14
# The log density may be expanded into polynomial terms for points whose squared distance from the origin is at most
# this multiple of the smallest variance. Its rounding error then stays below about 1e-6.
MAX_EXPANDED_SPREAD = 1e9
POINTS_PER_MATMUL = 512


@dataclass(frozen=True)
class Mixture:
    """A Gaussian mixture. ``covariances`` holds one matrix per component, or one vector of variances if diagonal.

    ``converged`` is false if the fit was still improving when it reached the iteration limit.
    """

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float = -math.inf
    converged: bool = False

    @property
    def is_diagonal(self) -> bool:
        return self.covariances.ndim == 2

    def shapes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each component's whitening matrix and the log of its weighted density at its mean."""
        if self.is_diagonal:
            whitening = np.eye(self.means.shape[1]) / np.sqrt(self.covariances)[:, None]
        else:
            whitening = np.linalg.inv(np.linalg.cholesky(self.covariances))
        log_constants = np.log(self.weights) + np.log(
            np.diagonal(whitening, 0, 1, 2) / math.sqrt(math.tau)
        ).sum(axis=1)
        return whitening, log_constants

    def posteriors(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's posterior probability for every component, and its log density."""
        whitening, log_constants = self.shapes()
        log_probs = np.empty((len(self.means), len(vectors)))
        for rows in chunk_slices(len(vectors), 4 * vectors.shape[1]):
            for component, (mean, matrix) in enumerate(zip(self.means, whitening)):
                log_probs[component, rows] = (
                    log_constants[component]
                    - squared_norms((vectors[rows] - mean) @ matrix.T) / 2
                )
        max_log_probs = log_probs.max(axis=0)
        scaled_probs = np.exp(log_probs - max_log_probs)
        totals = scaled_probs.sum(axis=0)
        return (scaled_probs / totals).T, max_log_probs + np.log(totals)

    def labels(self, vectors: np.ndarray) -> np.ndarray:
        return self.posteriors(vectors)[0].argmax(axis=1)

    def bic(self, n_points: int) -> float:
        k, n_dims = self.means.shape
        params_per_component = (
            1 + n_dims + (n_dims if self.is_diagonal else n_dims * (n_dims + 1) // 2)
        )
        return -2 * self.log_likelihood + (k * params_per_component - 1) * math.log(
            n_points
        )


def _moments(
    vectors: np.ndarray, posteriors: np.ndarray, means: np.ndarray, diagonal: bool
) -> Summary:
    """Return each component's posterior mass, and its first and second moments about its current mean."""
    first_moments, second_moments = [], []
    for responsibilities, mean in zip(posteriors.T, means):
        active_rows = np.flatnonzero(responsibilities > MIN_POSTERIOR)
        sqrt_weights = np.sqrt(responsibilities[active_rows])
        weighted_diffs = (vectors[active_rows] - mean) * sqrt_weights[:, None]
        first_moments.append(sqrt_weights @ weighted_diffs)
        second_moments.append(
            squared_norms(weighted_diffs.T)
            if diagonal
            else weighted_diffs.T @ weighted_diffs
        )
    return posteriors.sum(axis=0), np.array(first_moments), np.array(second_moments)


def _m_step(
    means: np.ndarray,
    masses: np.ndarray,
    first_moments: np.ndarray,
    second_moments: np.ndarray,
    ridge: float,
) -> Mixture:
    masses = masses + MIN_POSTERIOR
    shifts = first_moments / masses[:, None]
    if second_moments.ndim == 2:
        covariances = (
            np.maximum(second_moments / masses[:, None] - shifts**2, 0) + ridge
        )
    else:
        scatter = (
            second_moments / masses[:, None, None]
            - shifts[:, :, None] * shifts[:, None, :]
        )
        covariances = scatter + ridge * np.eye(means.shape[1])
    return Mixture(masses / masses.sum(), means + shifts, covariances)


def _init_mixtures(
    points: Points, initial_centres: Sequence[np.ndarray], diagonal: bool, ridge: float
) -> list[Mixture]:
    """Initialise one mixture from the clusters of each set of k-means centres, in a single pass."""

    def aggregate_batch(vectors: np.ndarray) -> Summary:
        assignments = (
            np.eye(len(centres))[find_nearest_centres(vectors, centres)[0]]
            for centres in initial_centres
        )
        return tuple(
            stat
            for one_hot, centres in zip(assignments, initial_centres)
            for stat in _moments(vectors, one_hot, centres, diagonal)
        )

    aggregates = points.total(aggregate_batch)
    return [
        _m_step(centres, *aggregates[3 * i : 3 * i + 3], ridge)
        for i, centres in enumerate(initial_centres)
    ]


def _e_step(vectors: np.ndarray, mixture: Mixture) -> Summary:
    """Return the vectors' log-likelihood and ``_moments``. Numerically stable even for extreme outliers."""
    posteriors, log_densities = mixture.posteriors(vectors)
    return log_densities.sum(), *_moments(
        vectors, posteriors, mixture.means, mixture.is_diagonal
    )


def _e_step_batched(
    mixtures: Sequence[Mixture], shapes: Summary, vectors: np.ndarray
) -> Summary:
    """Compute ``_e_step`` for all mixtures at once, given their concatenated ``shapes``.

    Log densities and moments are both linear in a point's polynomial features, so two matrix multiplications cover
    all components. Outliers too distant for this expansion fall back to per-component evaluation.
    """
    (whitening, log_constants), diagonal, n_dims = (
        shapes,
        mixtures[0].is_diagonal,
        vectors.shape[1],
    )
    origin = np.median(vectors[:POINTS_PER_MATMUL], axis=0)
    means = np.concatenate([mixture.means for mixture in mixtures]) - origin
    centred = vectors - origin
    spans = [
        slice(*bounds)
        for bounds in pairwise(
            np.cumsum([0, *(len(mixture.means) for mixture in mixtures)])
        )
    ]
    row_idx, col_idx = np.diag_indices(n_dims) if diagonal else np.triu_indices(n_dims)
    precisions = whitening.mT @ whitening
    whitened_means = (whitening @ means[..., None])[..., 0]
    linear_coefs = (whitened_means[:, None] @ whitening)[:, 0]
    quadratic_coefs = precisions[:, row_idx, col_idx] / np.where(
        row_idx == col_idx, -2, -1
    )
    coefficients = np.column_stack(
        [
            log_constants - squared_norms(whitened_means) / 2,
            linear_coefs,
            quadratic_coefs,
        ]
    )
    is_inlier = (
        squared_norms(centred)
        <= MAX_EXPANDED_SPREAD / np.abs(precisions).sum(axis=2).max()
    )

    inliers = centred[is_inlier]
    log_likelihoods = np.zeros(len(mixtures))
    sums = np.zeros(coefficients.shape)
    for offset in range(0, len(inliers), POINTS_PER_MATMUL):
        chunk = np.ascontiguousarray(inliers[offset : offset + POINTS_PER_MATMUL].T)
        features = np.vstack(
            [np.ones(chunk.shape[1]), chunk, chunk[row_idx] * chunk[col_idx]]
        )
        posteriors = coefficients @ features
        for mixture_idx, span in enumerate(spans):
            max_log_probs = posteriors[span].max(axis=0)
            scaled_probs = np.exp(
                np.maximum(
                    posteriors[span] - max_log_probs, 2 * math.log(MIN_POSTERIOR)
                )
            )
            totals = scaled_probs.sum(axis=0)
            posteriors[span] = scaled_probs / totals
            log_likelihoods[mixture_idx] += (max_log_probs + np.log(totals)).sum()
        sums += (posteriors * (posteriors > MIN_POSTERIOR)) @ features.T

    masses = sums[:, 0]
    totals = sums[:, 1 : 1 + n_dims]
    products = sums[:, 1 + n_dims :]
    first_moments = totals - masses[:, None] * means
    second_moments = products = (
        products
        - totals[:, row_idx] * means[:, col_idx]
        - means[:, row_idx] * first_moments[:, col_idx]
    )
    if not diagonal:
        second_moments = np.empty(precisions.shape)
        second_moments[:, row_idx, col_idx] = second_moments[:, col_idx, row_idx] = (
            products
        )
    aggregates = [
        (log_likelihood, masses[span], first_moments[span], second_moments[span])
        for log_likelihood, span in zip(log_likelihoods, spans)
    ]
    if len(outliers := vectors[~is_inlier]):
        aggregates = [
            add_arrays(stats, _e_step(outliers, mixture))
            for stats, mixture in zip(aggregates, mixtures)
        ]
    return tuple(stat for stats in aggregates for stat in stats)


def _run_em_iteration(
    points: Points, mixtures: Sequence[Mixture], ridge: float
) -> list[tuple[Mixture, Mixture]]:
    """Run one EM iteration in a single pass. Return (input mixture with its log-likelihood, updated mixture) pairs."""
    shapes = tuple(
        map(np.concatenate, zip(*(mixture.shapes() for mixture in mixtures)))
    )
    aggregates = points.total(partial(_e_step_batched, mixtures, shapes))
    return [
        (
            replace(mixture, log_likelihood=float(log_likelihood)),
            _m_step(mixture.means, *moments, ridge),
        )
        for mixture, (log_likelihood, *moments) in zip(
            mixtures, (aggregates[i : i + 4] for i in range(0, len(aggregates), 4))
        )
    ]


def fit_mixtures(
    points: Points, ks: Iterable[int], options: ClusterOptions
) -> dict[int, Mixture]:
    """Return the highest-likelihood mixture for each K, out of ``mixture_starts`` k-means initialisations."""
    ks = list(ks)
    points.require(max(ks), f"a mixture of {max(ks)} components")
    centres_by_k = init_from_coresets(
        points, ks, replace(options, starts=options.mixture_starts)
    )
    initial_centres = [
        centres for restarts in centres_by_k.values() for centres in restarts
    ]
    fits = _init_mixtures(
        points,
        initial_centres,
        options.mixture_covariance == "diag",
        options.mixture_ridge,
    )
    pending = dict(enumerate(fits))
    for _ in range(MAX_ITERATIONS):
        results = dict(
            zip(
                pending,
                _run_em_iteration(
                    points, list(pending.values()), options.mixture_ridge
                ),
            )
        )
        pending = {}
        for restart, (scored, updated) in results.items():
            if (
                abs(scored.log_likelihood - fits[restart].log_likelihood)
                >= LOG_LIKELIHOOD_TOLERANCE * points.count
            ):
                fits[restart], pending[restart] = scored, updated
            else:
                fits[restart] = replace(fits[restart], converged=True)
        if not pending:
            break
    return {
        k: max(
            (fit for fit in fits if len(fit.means) == k),
            key=lambda fit: fit.log_likelihood,
        )
        for k in ks
    }
