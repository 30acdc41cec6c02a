"""Euclidean silhouette scores, per customer or as a mean. Spark ML's evaluator only supports squared distances.

The customers to score are split into query blocks, and all customers into reference blocks. Each task holds one query
block in memory, streams the reference blocks, and sums the distances from each query point to each group. Neither
pairwise distances nor per-block sums are materialized as rows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, pmod, spark_partition_id

from cohortforge.functions.arrays import (
    chunk_slices,
    nonzero_indices,
    squared_norms,
    to_matrix,
)
from cohortforge.operators.pairings import Parts, map_part_pairs, pack_parts
from cohortforge.operators.points import hash_fraction
from cohortforge.session import run_concurrently, release_checkpoints, task_slots

POINTS_PER_BLOCK = 16_384
POINTS_PER_QUERY_BLOCK = 16_384
TASKS_PER_SLOT = 4
# A task flushes its partial sums early once it has buffered more groups than this.
MAX_PENDING_GROUPS = 512
# Minimum sample size and target standard error for an estimated mean silhouette.
FEWEST_SCORED = 3000
STANDARD_ERROR = 0.004
# Squared distances below this fraction of the squared extent lose precision in a matrix product and are recomputed.
RESOLUTION = 1e-8
_HOSTS_AT_ONCE, _GUESTS_AT_ONCE = 512, 80

_COLUMNS = ("customer_id", "vector", "labels")
_DISTANCE_SUMS_SCHEMA = (
    "customer_id string, labels array<int>, "
    "labelling array<int>, group array<int>, members array<int>, total array<double>"
)


def _distance_sums(
    vectors: np.ndarray, references: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the distance matrix between ``vectors`` and ``references``, multiplied by the matrix ``weights``."""
    origin = references.mean(axis=0)
    left = vectors - origin
    right = references - origin
    tolerance = RESOLUTION * squared_norms(right).max()
    left = np.column_stack([left, squared_norms(left), np.ones(len(left))])
    right = np.ascontiguousarray(
        np.vstack([-2 * right.T, np.ones(len(right)), squared_norms(right)])
    )
    sums = np.empty((len(vectors), weights.shape[1]))
    buffer = np.empty((_GUESTS_AT_ONCE, len(references)))
    for start in range(0, len(vectors), _GUESTS_AT_ONCE):
        rows = slice(start, start + _GUESTS_AT_ONCE)
        squared_distances = np.matmul(
            left[rows], right, out=buffer[: len(vectors) - start]
        )
        if squared_distances.min() < tolerance:
            row, column = nonzero_indices(squared_distances < tolerance)
            squared_distances[row, column] = squared_norms(
                vectors[rows][row] - references[column]
            )
        sums[rows] = np.sqrt(squared_distances, out=squared_distances) @ weights
    return sums


class _ReferenceBlock(NamedTuple):
    """A block of reference points, deduplicated and ordered so that equal labels are contiguous.

    ``tags`` holds the sorted keys of all (group, labelling) pairs, and ``slots`` holds each point's indices into it.
    """

    vectors: np.ndarray
    copies: np.ndarray
    slots: np.ndarray
    tags: np.ndarray
    members: np.ndarray

    def totals(self, vectors: np.ndarray) -> np.ndarray:
        """Sum the distances from each vector to the reference points of each group."""
        totals = np.zeros((len(self.tags), len(vectors)))
        for start in range(0, len(self.vectors), _HOSTS_AT_ONCE):
            chunk = slice(start, start + _HOSTS_AT_ONCE)
            tag_indices, columns = np.unique(self.slots[chunk], return_inverse=True)
            weights = np.zeros((len(columns), len(tag_indices)))
            np.put_along_axis(weights, columns, self.copies[chunk, None], axis=1)
            totals[tag_indices] += _distance_sums(
                vectors, self.vectors[chunk], weights
            ).T
        return totals.T


def _block(hosts: pa.RecordBatch) -> _ReferenceBlock:
    labels = to_matrix(hosts["labels"])
    vectors = to_matrix(hosts["vector"])
    rows = np.column_stack([labels, vectors])
    num_labellings = labels.shape[1]
    _, unique_indices, counts = np.unique(
        rows.view(f"V{rows[0].nbytes}"), return_index=True, return_counts=True
    )
    tags, tag_indices = np.unique(
        labels[unique_indices].astype(np.int64) * num_labellings
        + np.arange(num_labellings),
        return_inverse=True,
    )
    return _ReferenceBlock(
        vectors[unique_indices],
        counts,
        tag_indices,
        tags,
        np.bincount(tag_indices.ravel(), counts.repeat(num_labellings)),
    )


def _strip(guests: pa.RecordBatch) -> tuple:
    return (
        guests["customer_id"],
        to_matrix(guests["labels"]),
        to_matrix(guests["vector"]),
    )


def _select_relevant_groups(
    labels: np.ndarray, current: np.ndarray, *candidates: np.ndarray
) -> np.ndarray:
    """Select each query point's own group, nearest other group and largest group; scoring needs no others.

    Groups are given as tags, member counts and distance totals, with one row per query point. A group with no
    members is a placeholder.
    """
    tags, members, totals = sums = [
        np.hstack(pair) for pair in zip(current, np.broadcast_arrays(*candidates))
    ]
    is_own = (tags == labels) & (members > 0)
    means = np.where(is_own | (members == 0), np.inf, totals / np.maximum(members, 1))
    nearest = np.where(means == means.min(axis=1, keepdims=True), tags, np.inf).argmin(
        axis=1
    )
    selected_indices = np.column_stack(
        [is_own.argmax(axis=1), nearest, members.argmax(axis=1)]
    )
    return np.stack(
        [np.take_along_axis(values, selected_indices, axis=1) for values in sums]
    )


def _sum_query_block_distances(_: int, strip: tuple, blocks: Parts) -> Iterator[dict]:
    """Yield the member count and distance sum per group for each point in the query block ``strip``.

    With a single labelling, only a reference block's first and last groups can span blocks, so only they stay pending.
    """
    ids, labels, vectors = strip
    num_labellings = labels.shape[1]
    relevant_groups = np.zeros((3, len(ids), 3))
    pending_members = Counter()
    pending_totals = defaultdict(lambda: np.zeros(len(ids)))

    def build_output(*sums: np.ndarray) -> dict:
        tags, members, totals = np.broadcast_arrays(*sums)
        group, labelling = np.divmod(tags.astype(np.int64), num_labellings)
        group_columns = {
            "labelling": labelling,
            "group": group,
            "members": members,
            "total": totals,
        }
        return {"customer_id": ids, "labels": labels, **group_columns}

    def flush_pending() -> dict:
        tags = list(pending_members)
        return build_output(
            tags,
            list(map(pending_members.pop, tags)),
            np.column_stack(list(map(pending_totals.pop, tags))),
        )

    for block in (_ReferenceBlock(*content) for _, content in blocks):
        is_pending = np.ones(len(block.tags), bool)
        is_pending[1:-1] = num_labellings > 1
        pending_members.update(
            dict(zip(block.tags[is_pending], block.members[is_pending]))
        )
        for rows in chunk_slices(
            len(ids), max(len(block.tags), 2 * vectors.shape[1]), 256
        ):
            totals = block.totals(vectors[rows])
            for tag, column in zip(block.tags[is_pending], totals.T[is_pending]):
                pending_totals[tag][rows] += column
            if not is_pending.all():
                complete_groups = (
                    values[..., 1:-1] for values in (block.tags, block.members, totals)
                )
                relevant_groups[:, rows] = _select_relevant_groups(
                    labels[rows], relevant_groups[:, rows], *complete_groups
                )
        if len(pending_members) > MAX_PENDING_GROUPS:
            yield flush_pending()
    if pending_members:
        yield flush_pending()
    if relevant_groups.any():
        yield build_output(*relevant_groups)


def _block_count(count: int) -> int:
    return max(math.ceil(count / POINTS_PER_BLOCK), 2)


def _store_reference_blocks(labelled: DataFrame, count: int) -> DataFrame:
    """Pack all customers into reference blocks, range-partitioned by label so that most groups fall in one block."""
    num_blocks = _block_count(count)
    reference_df = labelled.select(*_COLUMNS).repartitionByRange(
        num_blocks, "labels", F.hash("customer_id")
    )
    return pack_parts(
        reference_df.withColumn("part", spark_partition_id()), num_blocks, _block
    )


def _store_query_blocks(
    labelled: DataFrame, count: int, lots: tuple[float, float], seed: int
) -> tuple[DataFrame, int]:
    """Return query blocks for the customers in the hash range ``lots``, and the number of tasks per block."""
    sample_size = (lots[1] - lots[0]) * count
    slots = task_slots(labelled.sparkSession)
    num_blocks = max(
        math.ceil(sample_size / POINTS_PER_QUERY_BLOCK),
        math.ceil(slots / _block_count(count)),
    )
    query_df = labelled.select(*_COLUMNS).where(
        (hash_fraction(seed) >= lots[0]) & (hash_fraction(seed) < lots[1])
    )
    bucketed_df = query_df.withColumn(
        "part", pmod(F.hash("customer_id"), lit(num_blocks))
    )
    return pack_parts(bucketed_df, num_blocks, _strip), math.ceil(
        TASKS_PER_SLOT * slots / num_blocks
    )


def _store_all_blocks(
    labelled: DataFrame, count: int, lots: tuple[float, float], seed: int
) -> list:
    steps = partial(_store_reference_blocks, labelled, count), partial(
        _store_query_blocks, labelled, count, lots, seed
    )
    return run_concurrently(labelled.sparkSession, *steps)


def compute_silhouettes(
    labelled: DataFrame, count: int, lots: tuple[float, float] = (0, 1), seed: int = 0
) -> DataFrame:
    """Compute exact ``a``, ``b``, ``nearest`` and ``silhouette`` values per customer and ``labelling``.

    Only customers whose hash fraction is in the range ``lots`` are scored. ``labelled`` is a materialized table of
    ``count`` rows with ``customer_id``, ``vector`` and ``labels``, an array with the customer's group in each
    labelling. ``b`` is undefined for a labelling with only one group, so such labellings are omitted.
    """
    blocks, query_args = _store_all_blocks(labelled, count, lots, seed)
    return _compute_scores(blocks, *query_args)


def _compute_scores(
    blocks: DataFrame, query_blocks: DataFrame, lanes: int
) -> DataFrame:
    sums = map_part_pairs(
        query_blocks,
        blocks,
        _sum_query_block_distances,
        _DISTANCE_SUMS_SCHEMA,
        lanes=lanes,
    )
    entries = "arrays_zip(labelling, group, members, total)"
    per_group = (
        sums.repartition("customer_id")
        .selectExpr(
            "customer_id",
            "labels",
            f"inline(IF(size(labels) = 1, array_distinct({entries}), {entries}))",
        )
        .where("members > 0")
        .groupBy(
            "customer_id", "labelling", expr("labels[labelling] AS label"), "group"
        )
        .agg(expr("sum(members) AS members"), expr("sum(total) AS total"))
    )
    per_customer = per_group.groupBy("customer_id", "labelling", "label").agg(
        expr("max(members) FILTER (WHERE group = label) = 1 AS alone"),
        expr("max(total / greatest(members - 1, 1)) FILTER (WHERE group = label) AS a"),
        expr("min(total / members) FILTER (WHERE group != label) AS b"),
        expr(
            "min_by(group, struct(round(total / members, 11), group)) FILTER (WHERE group != label) AS nearest"
        ),
        expr("count(*) > 1 AND max(members) > 1 AS is_defined"),
    )
    score_expr = (
        "IF(alone, 0D, coalesce(try_divide(b - a, greatest(a, b)), 0D)) AS silhouette"
    )
    return per_customer.where("is_defined").selectExpr(
        "* EXCEPT (alone, is_defined)", score_expr
    )


class MeanSilhouette(NamedTuple):
    """Mean silhouette over ``scored_customers``. None if there are fewer than two groups or only singletons."""

    silhouette: float | None = None
    scored_customers: int = 0
    standard_error: float | None = None


def mean_silhouettes(
    labelled: DataFrame, count: int, mode: str, seed: int
) -> dict[int, MeanSilhouette]:
    """Return the mean silhouette of each labelling, keyed by its index in ``labels``.

    Mode ``exact`` scores every customer, in quadratic time. Mode ``estimate`` scores a random sample against all
    customers, in linear time, and enlarges the sample if the variance is too high to meet ``STANDARD_ERROR``.
    """
    moments = defaultdict(lambda: np.zeros(3))

    def accumulate_moments(query_blocks: DataFrame, lanes: int) -> None:
        scores = _compute_scores(blocks, query_blocks, lanes).groupBy("labelling")
        for labelling, *sums in scores.agg(
            *(expr(f"sum(pow(silhouette, {power}))") for power in range(3))
        ).collect():
            moments[labelling] += sums
        release_checkpoints(query_blocks)

    def compute_variance(sample_size: float, total: float, sum_squares: float) -> float:
        return max(sum_squares / sample_size - (total / sample_size) ** 2, 0)

    def compute_mean(
        sample_size: float, total: float, sum_squares: float
    ) -> MeanSilhouette:
        standard_error = math.sqrt(
            compute_variance(sample_size, total, sum_squares)
            * (1 / sample_size - 1 / count)
        )
        return MeanSilhouette(
            round(float(total / sample_size), 10),
            int(sample_size),
            round(standard_error, 10),
        )

    sample_fraction = (
        1.0 if mode == "exact" else FEWEST_SCORED / max(count, FEWEST_SCORED)
    )
    blocks, query_args = _store_all_blocks(labelled, count, (0, sample_fraction), seed)
    accumulate_moments(*query_args)
    variance = max((compute_variance(*sums) for sums in moments.values()), default=0)
    required_fraction = variance / (variance + max(count, 1) * STANDARD_ERROR**2)
    if required_fraction > sample_fraction:
        accumulate_moments(
            *_store_query_blocks(
                labelled, count, (sample_fraction, round(required_fraction, 6)), seed
            )
        )
    release_checkpoints(blocks)
    return defaultdict(
        MeanSilhouette,
        {labelling: compute_mean(*sums) for labelling, sums in moments.items()},
    )


def mean_silhouette(
    frame: DataFrame, label_col: str, count: int, mode: str, seed: int
) -> MeanSilhouette:
    """Return the mean silhouette of the labelling in ``label_col``."""
    return mean_silhouettes(
        frame.withColumn("labels", array(label_col)), count, mode, seed
    )[0]
