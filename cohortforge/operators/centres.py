"""Centroid-based clustering: compute centres from labels and assign points to the nearest centre."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from cohortforge.functions.arrays import (
    distances,
    find_nearest_centres,
    sum_by_label,
    to_matrix,
)
from cohortforge.operators.points import Points
from cohortforge.operators.tasks import Batches, add_columns, map_streamed_cogroups
from cohortforge.session import materialize_with_count, task_slots

# Maximum number of centres a single task holds in memory.
MOST_CENTRES = 100_000
NOISE = -1


@dataclass(frozen=True)
class Centres:
    """Centres in ascending cluster ID order. Row ``i`` of ``vectors`` is the centre of cluster ``clusters[i]``."""

    clusters: np.ndarray
    vectors: np.ndarray

    def __len__(self) -> int:
        return len(self.clusters)

    def describe(self) -> dict:
        return {"clusters": self.clusters.tolist(), "vectors": self.vectors.tolist()}


@dataclass(frozen=True)
class CentresFit:
    """Centres with the mean, count and sum of squared errors (SSE) of the points assigned to each."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    errors: np.ndarray

    @property
    def sse(self) -> float:
        return float(self.errors.sum())

    def labels(self, vectors: np.ndarray) -> np.ndarray:
        return find_nearest_centres(vectors[:, : self.centres.shape[1]], self.centres)[
            0
        ]

    def require_filled(self) -> CentresFit:
        if not self.sizes.all():
            raise ValueError(
                f"{len(self.sizes)} segments need at least {len(self.sizes)} distinct vectors"
            )
        return self


def cluster_means_or_centres(
    centres: np.ndarray, sums: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the mean of each cluster, falling back to the current centre for empty clusters."""
    return np.where(
        sizes[..., None] > 0, sums / np.maximum(sizes, 1)[..., None], centres
    )


def centres_from_vectors(vectors: np.ndarray) -> Centres:
    return Centres(np.arange(len(vectors)), vectors)


def centres_from_dict(description: dict) -> Centres:
    return Centres(
        np.array(description["clusters"], int), np.array(description["vectors"], float)
    )


def collect_centres(frame: DataFrame, width: int) -> Centres:
    """Collect centres to the driver from a DataFrame with one ``(cluster, centre)`` row per cluster."""
    rows = frame.select("cluster", "centre").orderBy("cluster").take(MOST_CENTRES + 1)
    if len(rows) > MOST_CENTRES:
        raise ValueError(f"over {MOST_CENTRES} labels are too many to be segments")
    vectors = np.array([row.centre for row in rows]).reshape(-1, width)
    return Centres(np.array([row.cluster for row in rows], int), vectors)


def _mean_table(frame: DataFrame, label_col: str, width: int) -> DataFrame:
    mean_expr = expr(
        f"array({', '.join(f'avg(vector[{i}])' for i in range(width))}) AS centre"
    )
    return (
        frame.where(f"{label_col} >= 0")
        .groupBy(col(label_col).alias("cluster"))
        .agg(mean_expr)
    )


def label_means(frame: DataFrame, label_col: str, width: int) -> Centres:
    """Collect the mean ``vector`` of each non-negative label as a model that fits in a single task."""
    return collect_centres(_mean_table(frame, label_col, width), width)


def _place(
    centres: Centres, given: str | None, places: np.ndarray, batch: pa.RecordBatch
) -> dict:
    vectors = to_matrix(batch["vector"])
    centre_indices, _ = find_nearest_centres(vectors, centres.vectors)
    if given:
        labels = batch[given].fill_null(NOISE).to_numpy()
        centre_indices = np.where(
            labels >= 0, np.searchsorted(centres.clusters, labels), centre_indices
        )
    return {
        "cluster": centres.clusters[centre_indices],
        "distance": distances(vectors, places[centre_indices]),
    }


def assign_clusters(
    frame: DataFrame,
    centres: Centres,
    given: str | None = None,
    measured_to: np.ndarray | None = None,
) -> DataFrame:
    """Assign each row to its nearest centre, adding ``cluster`` and ``distance``. Ties go to the lowest cluster ID.

    Rows with a non-negative label in the ``given`` column keep that cluster. ``measured_to`` overrides the centre
    coordinates used to compute ``distance``. If there are no centres, every row is labelled as noise.
    """
    places = centres.vectors if measured_to is None else measured_to
    if not len(centres):
        return frame.withColumns(
            {"cluster": lit(NOISE), "distance": lit(None).cast("double")}
        )
    return add_columns(
        frame, partial(_place, centres, given, places), "cluster int, distance double"
    )


def fill_labels(frame: DataFrame, label_col: str, width: int) -> DataFrame:
    """Assign rows to the per-label means as in ``assign_clusters``, with no limit on the number of labels.

    If the means do not fit in one task, they stay distributed and are hash-partitioned into blocks. Labelled rows
    are routed to the block holding their mean. Unlabelled rows are replicated to all blocks and keep the nearest match.
    """
    means_df, num_centres = materialize_with_count(_mean_table(frame, label_col, width))
    if num_centres <= MOST_CENTRES:
        return assign_clusters(frame, collect_centres(means_df, width), label_col)

    def assign_tile(tile_centres: pa.Table, batches: Batches) -> Iterator[dict]:
        tile_centres = tile_centres.sort_by("cluster")
        centres = Centres(
            tile_centres["cluster"].to_numpy(), to_matrix(tile_centres["centre"])
        )
        for batch in batches:
            yield {
                "customer_id": batch["customer_id"],
                **_place(centres, label_col, centres.vectors, batch),
            }

    blocks = math.ceil(num_centres / MOST_CENTRES)
    salts = task_slots(frame.sparkSession)
    tile_sql = f"explode(sequence(pmod(hash(cluster), {blocks}), {blocks * salts - 1}, {blocks})) AS tile"
    block_sql = f"explode(IF({label_col} >= 0, array(pmod(hash({label_col}), {blocks})), sequence(0, {blocks - 1}))) AS block"
    points = frame.selectExpr("customer_id", "vector", label_col, block_sql)
    points = points.withColumn(
        "tile", expr(f"block + {blocks} * pmod(hash(customer_id), {salts})")
    )
    schema = "customer_id string, cluster int, distance double"
    matches = map_streamed_cogroups(
        means_df.selectExpr("*", tile_sql),
        points,
        "tile",
        blocks * salts,
        assign_tile,
        schema,
    )
    nearest = matches.groupBy("customer_id").agg(
        expr("min(struct(distance, cluster)) AS best")
    )
    return frame.join(
        nearest.select("customer_id", "best.cluster", "best.distance"), "customer_id"
    )


def evaluate_centres(
    points: Points, candidates: Sequence[np.ndarray]
) -> list[CentresFit]:
    """Evaluate all candidate sets of centres in one pass. Lower-dimensional centres use only the leading dimensions."""

    def sum_cluster_stats(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        truncated = vectors[:, : centres.shape[1]]
        labels, dists = find_nearest_centres(truncated, centres)
        return sum_by_label(
            labels,
            np.column_stack([truncated, dists**2, np.ones(len(truncated))]),
            len(centres),
        )

    def build_fit(centres: np.ndarray, totals: np.ndarray) -> CentresFit:
        sums = totals[:, :-2]
        errors = totals[:, -2]
        sizes = totals[:, -1].astype(np.int64)
        return CentresFit(
            centres, cluster_means_or_centres(centres, sums, sizes), sizes, errors
        )

    return list(
        map(
            build_fit,
            candidates,
            points.total(
                lambda vectors: tuple(sum_cluster_stats(vectors, c) for c in candidates)
            ),
        )
    )


def run_lloyd_iterations(
    points: Points, start: np.ndarray, max_iterations: int
) -> CentresFit:
    """Run k-means until convergence or ``max_iterations``. Sums are bitwise reproducible, so exact equality is safe."""
    for _ in range(max_iterations):
        (fit,) = evaluate_centres(points, [start])
        if np.array_equal(fit.means, start):
            break
        start = fit.means
    return fit


def compute_cluster_dispersion(frame: DataFrame, label_col: str) -> DataFrame:
    """Compute the customer count, mean and SSE for each label and dimension of ``vector``."""
    exploded = frame.select(label_col, posexplode("vector").alias("dimension", "entry"))
    return exploded.groupBy(label_col, "dimension").agg(
        expr("count(*) AS customers"),
        expr("avg(entry) AS centre"),
        expr("var_pop(entry) * count(*) AS sse"),
    )
