"""Cheap pruning of point pairs that are too far apart, with no false negatives.

A region's points are grouped into patches. Bounding spheres prune distant patch pairs without comparing their points.
A hyperplane between two patches then prunes a whole patch for most query points. Finally, a float32 matrix product,
with a margin for rounding error, prunes most of the remaining pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortforge.functions.arrays import (
    CHUNK_ENTRIES,
    chunk_slices,
    distances,
    nonzero_indices,
    iter_group_indices,
    squared_norms,
    to_matrix,
)
from cohortforge.operators.cells import SearchSpace, split_into_patches
from cohortforge.operators.pairings import pack_parts

# Shards are merged into regions to reduce reads, provided at least this many regions remain.
FEWEST_REGIONS = 64
MAX_SHARDS_PER_REGION = 4
# Error bound for a projection onto a direction, as a fraction of the points' extent.
HYPERPLANE_TOLERANCE = 1e-12
# float32 is unreliable below this fraction of the squared extent.
UNDERFLOW_TOLERANCE = 1e-30


class Region(NamedTuple):
    """Points ordered by patch: their ``vectors``, their other columns (``rows``), and each patch's slice and centroid."""

    rows: pa.RecordBatch
    vectors: np.ndarray
    patches: list[slice]
    means: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.array([patch.start for patch in self.patches])

    def by_point(self, values: np.ndarray) -> np.ndarray:
        """Repeat each patch's value for every point in that patch."""
        return np.repeat(values, np.diff(self.starts, append=len(self.vectors)), axis=0)

    def offsets(self) -> np.ndarray:
        """Return each point's distance to its patch centroid."""
        return distances(self.vectors, self.by_point(self.means))


def _build_region(rows: pa.RecordBatch) -> Region:
    vectors = to_matrix(rows["vector"])
    patches = [
        patch
        for _, idx in iter_group_indices(rows["cell"].to_numpy())
        for patch in split_into_patches(vectors, idx)
    ]
    order = np.concatenate(patches)
    bounds = np.cumsum([0, *map(len, patches)]).tolist()
    means = np.array([vectors[patch].mean(axis=0) for patch in patches])
    return Region(
        rows.drop_columns("vector").take(order),
        vectors[order],
        [slice(*s) for s in pairwise(bounds)],
        means,
    )


def store_regions(points: DataFrame, parts: int) -> DataFrame:
    """Store the points of each ``part`` as a region. All points in a patch share the same ``cell``."""
    return pack_parts(points, parts, _build_region)


def store_member_regions(space: SearchSpace, members: DataFrame) -> DataFrame:
    """Store the search space's members as regions, each made up of whole shards."""
    group_size = min(max(space.shards // FEWEST_REGIONS, 1), MAX_SHARDS_PER_REGION)
    return store_regions(
        members.selectExpr("*", f"int(shard DIV {group_size}) AS part"),
        (space.shards - 1) // group_size + 1,
    )


class CandidateFilter:
    """Finds candidate neighbours within ``limits`` (squared Euclidean radii) of the query region's points.

    The caller may lower the limits at any time. ``extent`` is an upper bound on the distance between any two points.
    """

    def __init__(self, query_region: Region, limits: np.ndarray, extent: float) -> None:
        self.home = query_region
        self.limits = limits
        self.extent = extent
        self.origin = np.median(query_region.vectors, axis=0)
        self.error = (query_region.vectors.shape[1] + 4) * 2.0**-22
        self.places = self._placed(query_region.vectors)
        self.offsets = query_region.offsets() / extent
        self.norms = (1 - self.error) * squared_norms(self.places) - UNDERFLOW_TOLERANCE
        self.lifted = np.column_stack([self.places, np.ones((len(limits), 2))]).astype(
            np.float32
        )
        self.scratch = np.empty(CHUNK_ENTRIES, np.float32)

    def _placed(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin) / self.extent

    def callers(
        self, other: Region, eligible: np.ndarray | bool = True
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each candidate patch of ``other`` with the indices of the query points that may have neighbours in it.

        ``eligible`` is an optional mask that pre-filters patch pairs, with one row per query patch.
        """
        directions = (other.means - self.home.means[:, None]) / self.extent
        sq_dists = squared_norms(directions)
        radii = np.sqrt(self.limits) / self.extent + HYPERPLANE_TOLERANCE
        patch_radii = np.maximum.reduceat(self.offsets + radii, self.home.starts)[
            :, None
        ]
        overlaps = eligible & (
            np.sqrt(sq_dists)
            <= patch_radii
            + np.maximum.reduceat(other.offsets(), other.starts) / self.extent
        )
        if not overlaps.any():
            return iter(())
        directions /= np.sqrt(sq_dists + UNDERFLOW_TOLERANCE)[..., None]
        min_proj = np.empty(overlaps.shape)
        mask = np.zeros((len(other.patches), len(radii)), bool)
        for dst in np.flatnonzero(overlaps.any(axis=0)):
            src = np.flatnonzero(overlaps[:, dst])
            min_proj[src, dst] = (
                directions[src, dst] @ self._placed(other.vectors[other.patches[dst]]).T
            ).min(axis=1)
        for src in np.flatnonzero(overlaps.any(axis=1)):
            dst = np.flatnonzero(overlaps[src])
            patch = self.home.patches[src]
            mask[dst, patch] = (
                directions[src, dst] @ self.places[patch].T + radii[patch]
                >= min_proj[src, dst, None]
            )
        return (
            (other.patches[i], np.flatnonzero(mask[i]))
            for i in np.flatnonzero(mask.any(axis=1))
        )

    def hits(
        self, query_indices: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs as (query indices, target indices), chunked by query. ``targets`` is at most one patch."""
        scaled = self._placed(targets)
        right = np.vstack(
            [
                -2 * scaled.T,
                (1 - self.error) * squared_norms(scaled),
                np.ones(len(scaled)),
            ]
        )
        right = right.astype(np.float32)
        left = self.lifted.take(query_indices, axis=0)
        left[:, -1] = self.norms[query_indices] - np.minimum(
            (1 + self.error) * (self.limits[query_indices] / self.extent**2), 2
        )
        for chunk in chunk_slices(len(left), len(targets), fewest=1):
            tile = self.scratch[: (chunk.stop - chunk.start) * len(targets)].reshape(
                -1, len(targets)
            )
            if len(
                matched_rows := np.flatnonzero(
                    np.matmul(left[chunk], right, out=tile).min(axis=1) <= 0
                )
            ):
                row, column = nonzero_indices(tile[matched_rows] <= 0)
                yield query_indices[chunk][matched_rows[row]], column
