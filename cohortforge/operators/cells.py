"""Spatial partitioning for pruning nearest-neighbour searches.

Each point is assigned to the Voronoi cell of its nearest pivot. Cells are ordered by proximity and split into
equal-sized shards, the smallest unit of work; a dense cell spans several shards. Only the cell metadata is sent
to tasks, and the number of cells is capped. Large cells are subdivided into patches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, row_number

from cohortforge.functions.arrays import (
    MATMUL_ERROR_BOUND,
    find_nearest_centres,
    squared_distances,
    squared_norms,
)
from cohortforge.functions.metrics import Metric
from cohortforge.operators.centres import run_lloyd_iterations
from cohortforge.operators.joins import fits_broadcast, join_dimension
from cohortforge.operators.points import Points, choose_num_partitions
from cohortforge.session import materialize, materialize_with_count, create_local_df

POINTS_PER_CELL = 200
POINTS_PER_PATCH = 512
MAX_CELLS = 32_768
POINTS_PER_SHARD = 16_384


@dataclass(frozen=True)
class Cells:
    """Each cell's pivot and radius, and the first and last cell of each shard.

    ``slack`` bounds the rounding error of squared distances between these points when computed by matrix product.
    """

    pivots: np.ndarray
    radii: np.ndarray
    first_cells: np.ndarray
    last_cells: np.ndarray
    slack: float

    @property
    def extent(self) -> float:
        """Upper bound on the distance between any two points."""
        return math.sqrt(self.slack / MATMUL_ERROR_BOUND)

    def gaps(
        self,
        vectors: np.ndarray,
        query_cells: np.ndarray,
        cells: Sequence[int] | slice = slice(None),
    ) -> np.ndarray:
        """Return lower bounds on the distance from points in ``query_cells`` to any point in each of ``cells``.

        A cell is bounded by its radius and by the hyperplane halfway between its pivot and the query cell's pivot.
        """
        pivots = self.pivots[cells]
        sq_distances = squared_distances(vectors, pivots) - 4 * self.slack
        unique_cells, inverse = np.unique(query_cells, return_inverse=True)
        pivot_distances = np.sqrt(
            squared_distances(self.pivots[unique_cells], pivots) + self.slack
        )[inverse]
        to_plane = (
            sq_distances - squared_norms(vectors - self.pivots[query_cells])[:, None]
        ) / (2 * pivot_distances)
        return np.maximum(
            to_plane, np.sqrt(np.maximum(sq_distances, 0)) - self.radii[cells]
        )


@dataclass(frozen=True)
class SearchSpace:
    """Points partitioned for a ``k``-nearest-neighbour search.

    ``members`` has ``count`` rows of ``customer_id, vector, cell, shard``. Among duplicate vectors, only the ``k + 1``
    with the lowest ids can be neighbours, so only those are members. ``copies`` holds any remaining duplicates, each
    mapped to a representative member (``stand_in``) with the same neighbours.
    """

    points: Points
    metric: Metric
    k: int
    cells: Cells
    members: DataFrame
    count: int
    copies: DataFrame | None

    @property
    def shards(self) -> int:
        return len(self.cells.first_cells)

    def with_copies(self, results: DataFrame) -> DataFrame:
        """Expand per-member results to all points by giving each duplicate its representative's row.

        ``results`` is materialized only if there are too many duplicates to broadcast.
        """
        if self.copies is None:
            return results
        if fits_broadcast(self.copies, self.points.count - self.count):
            id_map = self.copies.unionByName(
                self.copies.selectExpr("stand_in", "stand_in AS customer_id").distinct()
            )
            joined = results.withColumnRenamed("customer_id", "stand_in").join(
                broadcast(id_map), "stand_in", "left"
            )
            return joined.withColumn(
                "customer_id", coalesce("customer_id", "stand_in")
            ).select(results.columns)
        results = materialize(results)
        representatives = self.copies.select("stand_in").distinct()
        representative_results = results.withColumnRenamed(
            "customer_id", "stand_in"
        ).join(representatives, "stand_in")
        return results.unionByName(
            join_dimension(self.copies, representative_results, "stand_in").drop(
                "stand_in"
            )
        )


def split_into_patches(
    vectors: np.ndarray, indices: np.ndarray, most: int = POINTS_PER_PATCH
) -> list[np.ndarray]:
    """Recursively bisect along the principal axis into patches of up to ``most`` rows, ordered by proximity."""
    if len(indices) <= most:
        return [indices]
    centred = vectors[indices] - vectors[indices].mean(axis=0)
    order = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])
    return [
        patch
        for half in np.array_split(order, 2)
        for patch in split_into_patches(vectors, indices[half], most)
    ]


def _select_pivots(points: Points) -> np.ndarray:
    num_pivots = min(
        math.ceil(points.count / POINTS_PER_CELL),
        4 * math.isqrt(points.count),
        MAX_CELLS,
    )
    initial_pivots = np.unique(points.sample(num_pivots), axis=0)
    means = run_lloyd_iterations(points, initial_pivots, max_iterations=1).means
    return means[
        np.concatenate(split_into_patches(means, np.arange(len(means)), most=2))
    ]


def build_search_space(points: Points, metric: Metric, k: int) -> SearchSpace:
    """Partition points for nearest-neighbour search under ``metric``. Requires at least one point."""
    points = points.mapped(metric.mapped, points.width) if metric.is_mapped else points
    pivots = _select_pivots(points)

    def assign_cells(vectors: np.ndarray) -> dict:
        cell, pivot_distance = find_nearest_centres(vectors, pivots)
        return {
            "cell": cell,
            "offset": pivot_distance,
            "identity": metric.identities(vectors),
        }

    assigned = points.extend(assign_cells, "cell int, offset double, identity binary")
    duplicate_rank = row_number().over(
        Window.partitionBy("identity").orderBy("customer_id")
    )
    retained_points = materialize(
        assigned.withColumn("copy_no", duplicate_rank)
        .where(f"copy_no <= {k + 1}")
        .selectExpr(
            "customer_id",
            "vector",
            "cell",
            "offset",
            f"IF(copy_no > {k}, identity, NULL) AS identity",
        )
    )

    sizes = np.zeros(len(pivots), np.int64)
    radii = np.full(len(pivots), -np.inf)
    for cell, size, radius in (
        retained_points.groupBy("cell").agg(F.count("*"), F.max("offset")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    ends = np.cumsum(sizes)
    count = int(ends[-1])
    shard_size = math.ceil(count / choose_num_partitions(count, POINTS_PER_SHARD))
    offsets = np.arange(0, count, shard_size)
    first_cells, last_cells = np.searchsorted(
        ends, [offsets, np.minimum(offsets + shard_size, count) - 1], "right"
    )
    extent = 2 * (
        math.sqrt(squared_norms(pivots - pivots.mean(axis=0)).max()) + radii.max()
    )
    cells = Cells(
        pivots,
        radii,
        first_cells,
        last_cells,
        MATMUL_ERROR_BOUND * extent**2 + np.finfo(float).tiny,
    )

    cell_ranges = create_local_df(
        points.spark,
        zip(range(len(ends)), ends - sizes, sizes),
        "cell int, start long, size long",
    )
    shard_expr = (
        f"int((start + pmod(xxhash64(customer_id), size)) DIV {shard_size}) AS shard"
    )
    members = retained_points.join(broadcast(cell_ranges), "cell").selectExpr(
        "customer_id", "vector", "cell", shard_expr
    )

    duplicates = None
    if count < points.count:
        representatives, row_count = materialize_with_count(
            retained_points.selectExpr("identity", "customer_id AS stand_in").dropna()
        )
        matched = join_dimension(
            assigned.select("identity", "customer_id"),
            representatives,
            "identity",
            rows=row_count,
        )
        duplicates = materialize(
            matched.where("customer_id > stand_in").drop("identity")
        )
    return SearchSpace(points, metric, k, cells, members, count, duplicates)
