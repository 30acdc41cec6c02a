"""K-nearest-neighbour search for all points, either exact or approximate with calibrated recall.

Each point gets an initial search radius from its own region that is guaranteed to contain enough neighbours. The other
regions are then streamed through the task. Only patches within the radius are searched, and the radius shrinks as
closer points are found. The task outputs only the final neighbour lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortforge.functions.arrays import (
    chunk_slices,
    nonzero_indices,
    iter_group_indices,
    find_nearest_centres,
    positions_in_runs,
    squared_norms,
    to_matrix,
)
from cohortforge.functions.metrics import Metric
from cohortforge.operators.cells import Cells, SearchSpace, build_search_space
from cohortforge.operators.pairings import Parts, map_part_pairs
from cohortforge.operators.points import Points
from cohortforge.operators.screening import (
    Region,
    CandidateFilter,
    store_member_regions,
)
from cohortforge.operators.tasks import Summary, reduce_partitions
from cohortforge.session import create_local_df

NEIGHBOR_LISTS_SCHEMA = "customer_id string, shard int, neighbors array<struct<distance: double, neighbor_id: string, neighbor_shard: int>>"

# The initial radius is computed from this many points around the pivot, per requested neighbour.
INITIAL_CANDIDATES_PER_NEIGHBOR = 16
MIN_INITIAL_CANDIDATES = 512

# An approximate search is calibrated on the exact neighbours of this many sampled points.
CALIBRATION_POINTS = 256

# A task prunes its buffer to the top k per point once it has added this many candidates, regardless of ties.
MAX_BUFFERED_PAIRS = 4_000_000

# Squared distances within this relative tolerance may have the same square root.
SQRT_TOLERANCE = 1e-14

# Parallel index arrays of a region's query points and their candidates.
Pairs = tuple[np.ndarray, np.ndarray]


class ApproximationOptions(NamedTuple):
    """Options for an approximate search, which skips cells near the edge of the radius and targets ``recall``."""

    seed: int
    recall: float = 0.95


class _CandidateBuffer:
    """Buffer of candidate neighbours for a region's points. Pruning tightens ``limits``, their squared search radii.

    ``held`` stores chunks of three columns: query index, candidate row index into ``named``, and squared distance.
    """

    def __init__(self, metric: Metric, k: int, limits: np.ndarray) -> None:
        self.metric = metric
        self.k = k
        self.limits = limits
        self.held = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self.named, self.first, self.added = [], 0, 0

    def turn_to(self, region: Region) -> None:
        """Set the region that subsequent candidates come from."""
        self.first = sum(map(len, self.named))
        self.named.append(region.rows.select(["customer_id", "shard"]))
        self._count(len(region.vectors))

    def add(
        self, query_idx: np.ndarray, target_idx: np.ndarray, sq_dists: np.ndarray
    ) -> None:
        in_radius = sq_dists <= self.limits[query_idx]
        self.held.append(
            (
                query_idx[in_radius],
                self.first + target_idx[in_radius],
                sq_dists[in_radius],
            )
        )
        self._count(np.count_nonzero(in_radius))

    def _count(self, added: int) -> None:
        self.added += added
        if self.added > min(MAX_BUFFERED_PAIRS, 2 * self.k * len(self.limits)):
            self.boil_down()

    def boil_down(self) -> None:
        """Prune to each point's ``k`` nearest candidates, sorted by point, distance and id."""
        query_idx, target_idx, sq_dists = map(np.concatenate, zip(*self.held))
        ids = pa.concat_batches(self.named)
        used = np.bincount(target_idx, minlength=len(ids)) > 0
        ids = ids.filter(used)
        target_idx = (np.cumsum(used) - 1)[target_idx]
        distance_rank = np.unique(self.metric.distance(sq_dists), return_inverse=True)[
            1
        ]
        order = np.argsort(
            distance_rank << 32
            | pc.rank(ids["customer_id"]).to_numpy().astype(np.int64)[target_idx]
        )
        by_query = np.sort(query_idx[order] << 32 | np.arange(len(order)))
        ranks = positions_in_runs(by_query >> 32)
        top_k, kth = (
            order[by_query[mask] & 0xFFFFFFFF]
            for mask in (ranks < self.k, ranks == self.k - 1)
        )
        np.minimum.at(
            self.limits,
            query_idx[kth],
            (1 + SQRT_TOLERANCE) * sq_dists[kth] + self.metric.tie_width,
        )
        self.held = [(query_idx[top_k], target_idx[top_k], sq_dists[top_k])]
        self.named, self.first, self.added = [ids, self.named[-1]], len(ids), 0

    def lists(self) -> pa.ListArray:
        self.boil_down()
        ((query_idx, target_idx, sq_dists),) = self.held
        columns = [
            self.metric.distance(sq_dists),
            *self.named[0].take(target_idx).columns,
        ]
        neighbors = pa.StructArray.from_arrays(
            columns, ["distance", "neighbor_id", "neighbor_shard"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(self.limits) + 1)), neighbors
        )


@dataclass(frozen=True)
class _RegionSearch:
    """Neighbour search for one region. In other regions, cells beyond ``reach`` times the initial radius are skipped."""

    cells: Cells
    metric: Metric
    k: int
    reach: float

    def _limits(self, sq_dists: np.ndarray) -> np.ndarray:
        """Return a squared radius per row, guaranteed to contain the ``k`` nearest points besides the query itself."""
        return (
            np.partition(sq_dists, self.k, axis=1)[:, self.k]
            + 2 * self.cells.slack
            + self.metric.tie_width
        )

    def _first_limits(self, region: Region) -> np.ndarray:
        vectors = region.vectors
        num_candidates = max(
            INITIAL_CANDIDATES_PER_NEIGHBOR * self.k, MIN_INITIAL_CANDIDATES
        )
        limits = np.full(len(vectors), np.inf)
        for cell, member_idx in (
            iter_group_indices(region.rows["cell"].to_numpy())
            if len(vectors) > self.k
            else ()
        ):
            candidate_idx = np.argsort(
                squared_norms(vectors - self.cells.pivots[cell])
            )[:num_candidates]
            for rows, sq_dists in self.metric.square_chunks(
                vectors[member_idx], vectors[candidate_idx]
            ):
                limits[member_idx[rows]] = self._limits(sq_dists)
        return limits

    def _callers(
        self,
        prefilter: CandidateFilter,
        target_region: Region,
        max_gaps: np.ndarray | None,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each target patch with the query points that search it. ``max_gaps`` caps their distance to its cell."""
        patch_queries = prefilter.callers(target_region)
        if max_gaps is None or (first := next(patch_queries, None)) is None:
            yield from patch_queries
            return
        vectors = prefilter.home.vectors
        query_cells = prefilter.home.rows["cell"].to_numpy()
        cells, cell_idx = np.unique(
            target_region.rows["cell"].to_numpy(), return_inverse=True
        )
        in_range = np.empty((len(cells), len(vectors)), bool)
        for rows in chunk_slices(len(vectors), 4 * len(cells)):
            in_range[:, rows] = (
                self.cells.gaps(vectors[rows], query_cells[rows], cells).T
                <= max_gaps[rows]
            )
        for patch, queries in chain([first], patch_queries):
            yield patch, queries[in_range[cell_idx[patch.start], queries]]

    def _candidates(
        self, prefilter: CandidateFilter, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield the (query, target) index pairs where the target may be within the query's radius."""
        for query_idx, target_idx in prefilter.hits(queries, targets):
            # Tighten the radius when a single patch has more candidates than needed.
            shifted_idx = query_idx[self.k + 1 :]
            if len(
                dense_idx := shifted_idx[shifted_idx == query_idx[: len(shifted_idx)]]
            ):
                dense_idx = np.unique(dense_idx)
                for rows, sq_dists in self.metric.square_chunks(
                    prefilter.home.vectors[dense_idx], targets
                ):
                    chunk_idx = dense_idx[rows]
                    prefilter.limits[chunk_idx] = np.minimum(
                        prefilter.limits[chunk_idx], self._limits(sq_dists)
                    )
                    row, column = nonzero_indices(
                        sq_dists <= prefilter.limits[chunk_idx, None] + self.cells.slack
                    )
                    yield chunk_idx[row], column
                is_sparse = ~np.isin(query_idx, dense_idx)
                query_idx = query_idx[is_sparse]
                target_idx = target_idx[is_sparse]
            yield query_idx, target_idx

    def run(
        self, query_part: int, content: tuple, target_parts: Parts
    ) -> Iterator[dict]:
        """Find up to ``k`` nearest neighbours for each point in a region."""
        query_region = Region(*content)
        limits = self._first_limits(query_region)
        max_gaps = self.reach * np.sqrt(limits) if self.reach < 1 else None
        prefilter = CandidateFilter(query_region, limits, self.cells.extent)
        buffer = _CandidateBuffer(self.metric, self.k, limits)

        def search_region(target_region: Region) -> None:
            buffer.turn_to(target_region)
            for patch, queries in self._callers(
                prefilter,
                target_region,
                None if target_region is query_region else max_gaps,
            ):
                for query_idx, target_idx in self._candidates(
                    prefilter, queries, target_region.vectors[patch]
                ):
                    target_idx = target_idx + patch.start
                    if target_region is query_region:
                        query_idx, target_idx = (
                            query_idx[query_idx != target_idx],
                            target_idx[query_idx != target_idx],
                        )
                    pair_vectors = query_region.vectors.take(
                        query_idx, axis=0
                    ), target_region.vectors.take(target_idx, axis=0)
                    buffer.add(
                        query_idx, target_idx, self.metric.squares(*pair_vectors)
                    )

        search_region(query_region)
        buffer.boil_down()
        for part, target_content in target_parts:
            if part != query_part:
                search_region(Region(*target_content))
        yield {
            "customer_id": query_region.rows["customer_id"],
            "shard": query_region.rows["shard"],
            "neighbors": buffer.lists(),
        }


def _calibrate_radius_fraction(space: SearchSpace, seed: int, recall: float) -> float:
    """Estimate the fraction of the radius within which cells must be searched to achieve ``recall``.

    The estimate uses the exact neighbours of a small sample of points, computed in one pass.
    """
    sample = space.points.sample(CALIBRATION_POINTS, seed)
    cells = space.cells
    metric = space.metric
    count = space.k + 1

    def merge_nearest(*summaries: Summary) -> Summary:
        sq_dists, cell_ids = (
            np.concatenate(arrays, axis=1) for arrays in zip(*summaries)
        )
        nearest_idx = np.lexsort((cell_ids, sq_dists))[:, :count]
        return np.take_along_axis(sq_dists, nearest_idx, 1), np.take_along_axis(
            cell_ids, nearest_idx, 1
        )

    def find_batch_nearest(batch: pa.RecordBatch) -> Summary:
        sq_dists = np.concatenate(
            [
                chunk
                for _, chunk in metric.square_chunks(sample, to_matrix(batch["vector"]))
            ]
        )
        nearest_idx = np.argpartition(sq_dists, min(count, batch.num_rows) - 1, axis=1)[
            :, :count
        ]
        return merge_nearest(
            (
                np.take_along_axis(sq_dists, nearest_idx, 1),
                batch["cell"].to_numpy()[nearest_idx],
            )
        )

    members = space.members.select("vector", "cell").coalesce(space.shards)
    sq_dists, cell_ids = reduce_partitions(
        members, space.shards, partial(map, find_batch_nearest), merge_nearest
    )
    gaps = np.take_along_axis(
        cells.gaps(sample, find_nearest_centres(sample, cells.pivots)[0]), cell_ids, 1
    )
    fraction = np.quantile(
        np.maximum(gaps, 0) / np.sqrt(sq_dists[:, -1:] + cells.slack), recall
    )
    return min((math.floor(100 * fraction) + 1) / 100, 1.0)


def find_member_neighbors(
    space: SearchSpace, approximation: ApproximationOptions | None = None
) -> DataFrame:
    """Return each member's ``k`` nearest neighbours as ``NEIGHBOR_LISTS_SCHEMA``, sorted by distance and then id."""
    radius_fraction = (
        _calibrate_radius_fraction(space, *approximation) if approximation else 1.0
    )
    search = _RegionSearch(space.cells, space.metric, space.k, radius_fraction)
    regions = store_member_regions(space, space.members)
    return map_part_pairs(regions, regions, search.run, NEIGHBOR_LISTS_SCHEMA)


def build_neighbor_lists(
    points: Points,
    metric: str,
    k: int,
    approximation: ApproximationOptions | None = None,
) -> DataFrame:
    """Return the neighbour lists of all points. See ``find_member_neighbors``."""
    if not points.count:
        return create_local_df(points.spark, [], NEIGHBOR_LISTS_SCHEMA)
    space = build_search_space(points, Metric(metric), k)
    return space.with_copies(find_member_neighbors(space, approximation))


def find_nearest_neighbors(
    points: Points,
    metric: str,
    k: int,
    approximation: ApproximationOptions | None = None,
) -> DataFrame:
    """Return one row per point and ``rank`` from 1 to ``k``, with ``neighbor_id`` and ``distance``."""
    exploded = build_neighbor_lists(points, metric, k, approximation).selectExpr(
        "customer_id", "posexplode(neighbors)"
    )
    return exploded.selectExpr(
        "customer_id", "pos + 1 AS rank", "col.neighbor_id", "col.distance"
    )


def distance_at_rank_sql(rank: int) -> str:
    """Return SQL for the distance to the neighbour at ``rank``, falling back to the last neighbour, or 0 if none."""
    return f"coalesce(get(neighbors, least(size(neighbors), {rank}) - 1).distance, 0D)"


def core_distances(points: Points, metric: str, k: int) -> DataFrame:
    """Return each point's exact distance to its ``k``-th nearest neighbour."""
    if not points.count:
        return create_local_df(
            points.spark, [], "customer_id string, core_distance double"
        )
    space = build_search_space(points, Metric(metric), k)
    distances = find_member_neighbors(space).selectExpr(
        "customer_id", f"{distance_at_rank_sql(k)} AS core_distance"
    )
    return space.with_copies(distances)
