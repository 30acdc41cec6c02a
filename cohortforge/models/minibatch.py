"""Mini-batch k-means (Sculley 2010) with multiple restarts and multiple values of K at once.

One Spark job per batch would be dominated by overhead. Instead, each job samples several batches per task, and each
task trains its subset of the restarts on them. Successive jobs sample from successive random subsets of the table, so
the cost of a job is independent of table size. Only the final comparison of the restarts evaluates every point.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame

from cohortforge.config import ClusterOptions
from cohortforge.functions.arrays import seeded_rng, squared_norms
from cohortforge.models.kmeans import evaluate_restarts, finished_fits
from cohortforge.models.starts import NUM_SAMPLES, cluster_sums, init_from_coresets
from cohortforge.operators.centres import CentresFit
from cohortforge.operators.points import Points

BATCHES_PER_JOB = 8
PARTITIONS_PER_JOB = 8
# Training stops when a job's mean squared centre shift falls below this fraction of the data's variance.
SHIFT_TOLERANCE = 1e-4

# The centres for a group of restarts, and the number of points assigned to each centre so far.
MiniBatchState = tuple[np.ndarray, np.ndarray]


def _update_centres(
    state: MiniBatchState, batches: Iterable[np.ndarray]
) -> MiniBatchState:
    """Update each centre to the running mean of all points assigned to it."""
    centres, counts = state
    for batch in batches:
        totals, _ = cluster_sums(
            batch, centres, np.column_stack([batch, np.ones(len(batch))])
        )
        sums, sizes = totals[..., :-1], totals[..., -1:]
        counts = counts + sizes
        centres = centres + (sums - sizes * centres) / np.maximum(counts, 1)
    return centres, counts


def _run_training_job(
    points: Points,
    portion: DataFrame,
    sample_fraction: float,
    states: dict[tuple, MiniBatchState],
    batch_size: int,
    *seeds: int,
) -> dict[tuple, MiniBatchState]:
    """Run one training job. ``states`` is keyed by (K, index of the training task) and uses centred coordinates."""
    mean = points.moments[0]

    def train_on_sample(sample_idx: int, vectors: np.ndarray, _: np.ndarray) -> dict:
        shuffled = seeded_rng(*seeds, sample_idx).permutation(vectors) - mean
        batches = np.split(shuffled, range(batch_size, len(shuffled), batch_size))
        return {
            (k, task): _update_centres(state, batches)
            for (k, task), state in states.items()
            if task == sample_idx
        }

    return points.on_samples(
        NUM_SAMPLES,
        lambda vectors: np.full(len(vectors), sample_fraction),
        train_on_sample,
        *seeds,
        portion=portion,
    )


def fit_minibatch(
    points: Points, ks: Iterable[int], options: ClusterOptions
) -> dict[int, CentresFit]:
    """Return the best fit for each K. Each restart trains for at most ``max_iterations`` epochs."""
    initial_centres = init_from_coresets(points, ks, options)
    mean, covariance = points.moments
    states = {
        (k, task): (centres[task::NUM_SAMPLES] - mean, 0)
        for k, centres in initial_centres.items()
        for task in range(min(NUM_SAMPLES, len(centres)))
    }
    active_states = dict(states)
    portions = points.portions(PARTITIONS_PER_JOB)
    jobs_per_epoch = max(
        points.count / (BATCHES_PER_JOB * options.batch_size), len(portions)
    )
    sample_fraction = len(portions) / jobs_per_epoch
    for job, portion in zip(
        range(math.floor(options.max_iterations * jobs_per_epoch)), cycle(portions)
    ):
        updated_states = _run_training_job(
            points,
            portion,
            sample_fraction,
            active_states,
            options.batch_size,
            options.seed,
            job,
        )
        for key, (centres, counts) in updated_states.items():
            shifts = np.average(
                squared_norms(centres - states[key][0]), axis=1, weights=counts[..., 0]
            )
            states[key] = active_states[key] = (centres, counts)
            if shifts.max() <= SHIFT_TOLERANCE * np.trace(covariance):
                del active_states[key]
        if not active_states:
            break

    trained_centres = {
        k: np.concatenate([state[0] for key, state in states.items() if key[0] == k])
        + mean
        for k in initial_centres
    }
    best_centres = {
        k: trained_centres[k][stats.best]
        for k, stats in evaluate_restarts(points, trained_centres).items()
    }
    return finished_fits(points, best_centres, options.max_iterations)
