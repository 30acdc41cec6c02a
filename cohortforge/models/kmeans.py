"""K-means with multiple restarts and multiple values of K at once.

Spark ML fits one restart at a time, so a search would take 300 fits. Here all restarts share each pass over the data.
Each is initialised and trained on the full dataset until it converges; only then are the restarts compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np

from cohortforge.config import ClusterOptions
from cohortforge.functions.arrays import find_nearest_centres, squared_norms
from cohortforge.models.starts import Tally, common_origin, init_kmeans_plus_plus
from cohortforge.operators.centres import (
    CentresFit,
    cluster_means_or_centres,
    evaluate_centres,
    run_lloyd_iterations,
)
from cohortforge.operators.points import Points, lowest_lots
from cohortforge.operators.tasks import Summary

# A point-to-centre distance below this fraction of the centres' magnitude is treated as rounding error.
ROUNDING_TOLERANCE = 1e-11


class RestartStats(NamedTuple):
    """Per-restart cluster means, empty cluster count, SSE around the means, and SSE reduction from moving to them."""

    means: np.ndarray
    empty: np.ndarray
    errors: np.ndarray
    savings: np.ndarray

    @property
    def best(self) -> int:
        return np.lexsort((self.errors, self.empty))[0]


def evaluate_restarts(
    points: Points, starts: Mapping[int, np.ndarray]
) -> dict[int, RestartStats]:
    """Assign each point to its nearest centre for every restart of every K, in a single pass."""
    origins = {k: common_origin(centres) for k, centres in starts.items()}

    def aggregate_batch(vectors: np.ndarray) -> Summary:
        aggregators = {
            n_dims: Tally(vectors[:, :n_dims])
            for n_dims in {len(origin) for origin in origins.values()}
        }
        return tuple(
            stat
            for k, origin in origins.items()
            for stat in aggregators[len(origin)].sums(starts[k], origin)
        )

    def compute_stats(k: int, totals: np.ndarray, sse: np.ndarray) -> RestartStats:
        centres = starts[k] - origins[k]
        sizes = totals[..., -1]
        means = cluster_means_or_centres(centres, totals[..., :-1], sizes)
        shifts = squared_norms(means - centres)
        sse_reduction = (
            sizes
            * shifts
            * (
                shifts
                > ROUNDING_TOLERANCE**2
                * squared_norms(np.abs(means) + np.abs(origins[k]))
            )
        ).sum(1)
        return RestartStats(
            origins[k] + means,
            (sizes == 0).sum(axis=1),
            np.maximum(sse - sse_reduction, 0),
            sse_reduction,
        )

    aggregates = points.total(aggregate_batch)
    return {
        k: compute_stats(k, *aggregates[2 * i : 2 * i + 2])
        for i, k in enumerate(starts)
    }


def run_restarts_to_convergence(
    points: Points, starts: Mapping[int, np.ndarray], options: ClusterOptions
) -> dict[int, RestartStats]:
    """Iterate each restart independently until its relative SSE reduction in a pass is at most ``tolerance``."""
    stats_by_k = evaluate_restarts(points, starts)
    for _ in range(options.max_iterations - 1):
        active_masks = {
            k: stats.savings > options.tolerance * stats.errors
            for k, stats in stats_by_k.items()
        }
        active_centres = {
            k: stats_by_k[k].means[mask]
            for k, mask in active_masks.items()
            if mask.any()
        }
        if not active_centres:
            break
        for k, new_stats in evaluate_restarts(points, active_centres).items():
            for column, values in zip(stats_by_k[k], new_stats):
                column[active_masks[k]] = values
    return stats_by_k


def _sort_clusters_by_size(fit: CentresFit) -> CentresFit:
    order = np.lexsort((fit.centres[:, 0], -fit.sizes))
    return CentresFit(
        fit.centres[order], fit.means[order], fit.sizes[order], fit.errors[order]
    )


def _relocate_empty_clusters(
    points: Points, fit: CentresFit, max_iterations: int
) -> CentresFit:
    """Move the centres of empty clusters to the farthest points, stopping if every point coincides with a centre."""
    k, n_dims = fit.centres.shape

    def find_farthest_point(
        centres: np.ndarray, _: int, vectors: np.ndarray
    ) -> Summary:
        return lowest_lots(
            1,
            (
                -find_nearest_centres(vectors[:, :n_dims], centres)[1],
                vectors[:, :n_dims],
            ),
        )

    for _ in range(k):
        if fit.sizes.all():
            break
        remaining_centres = np.delete(fit.centres, fit.sizes.argmin(), axis=0)
        (neg_distance,), farthest_point = points.reduce(
            partial(find_farthest_point, remaining_centres), partial(lowest_lots, 1)
        )
        if -neg_distance <= ROUNDING_TOLERANCE * np.abs(remaining_centres).max():
            break
        fit = run_lloyd_iterations(
            points, np.vstack([remaining_centres, farthest_point]), max_iterations
        )
    return fit


def finished_fits(
    points: Points, best_centres: Mapping[int, np.ndarray], max_iterations: int
) -> dict[int, CentresFit]:
    """Evaluate the best centres for each K exactly, and sort the clusters by descending size.

    A cluster is empty only if there are fewer than K distinct vectors.
    """
    fits = zip(best_centres, evaluate_centres(points, list(best_centres.values())))
    return {
        k: _sort_clusters_by_size(_relocate_empty_clusters(points, fit, max_iterations))
        for k, fit in fits
    }


def fit_kmeans(
    points: Points, ks: Iterable[int], options: ClusterOptions, nested: bool = False
) -> dict[int, CentresFit]:
    """Return the best fit for each K. With ``nested``, each K is fitted on the first K dimensions only."""
    starts = init_kmeans_plus_plus(
        points,
        {k: min(k, points.width) if nested else points.width for k in ks},
        options,
    )
    best_centres = {
        k: stats.means[stats.best]
        for k, stats in run_restarts_to_convergence(points, starts, options).items()
    }
    return finished_fits(points, best_centres, options.max_iterations)
