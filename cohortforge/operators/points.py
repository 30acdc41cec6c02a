"""Customer vectors partitioned and materialized for iterative model training."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortforge.functions.arrays import seeded_rng, to_matrix
from cohortforge.operators.tasks import (
    Batches,
    Summary,
    add_arrays,
    add_columns,
    map_groups,
    map_partitions,
    reduce_partitions,
)
from cohortforge.session import new_scratch_path, materialize

POINTS_PER_PARTITION = 65_536
# Small tables still get the default partition count, provided each partition has the minimum number of points.
DEFAULT_NUM_PARTITIONS = 8
MIN_POINTS_PER_PARTITION = 200

VectorFunction = Callable[[np.ndarray], np.ndarray]


def choose_num_partitions(num_points: int, max_per_partition: int) -> int:
    """Choose a partition count. It is independent of cluster size, which keeps seeded results reproducible."""
    if num_points < DEFAULT_NUM_PARTITIONS * MIN_POINTS_PER_PARTITION:
        return max(num_points // MIN_POINTS_PER_PARTITION, 1)
    return DEFAULT_NUM_PARTITIONS * math.ceil(
        num_points / (DEFAULT_NUM_PARTITIONS * max_per_partition)
    )


def hash_fraction(seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) determined only by ``customer_id`` and the seed."""
    return expr(f"shiftrightunsigned(xxhash64(customer_id, {seed}L), 11) / {2**53}")


def uniform_sample(frame: DataFrame, num_rows: int, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` of the ``num_rows`` customers in ``frame``, or return all if there are fewer."""
    if num_rows <= size:
        return frame
    return (
        frame.where(hash_fraction(seed) < (2 * size + 100) / num_rows)
        .orderBy(hash_fraction(seed), "customer_id")
        .limit(size)
    )


def lowest_lots(size: int, *drawn: Summary) -> Summary:
    """Merge ``(sampling keys, values)`` pairs, keeping the ``size`` entries with the smallest keys."""
    keys, values = map(np.concatenate, zip(*drawn))
    selected = np.argsort(keys, kind="stable")[:size]
    return keys[selected], values[selected]


def _moments(vectors: np.ndarray) -> Summary:
    mean = vectors[0] + (vectors - vectors[0]).mean(axis=0)
    centred = vectors - mean
    return len(vectors), mean, centred.T @ centred


def _merge_moments(left: Summary, right: Summary) -> Summary:
    weight = right[0] / (left[0] + right[0])
    delta = right[1] - left[1]
    return (
        left[0] + right[0],
        left[1] + weight * delta,
        left[2] + right[2] + left[0] * weight * np.outer(delta, delta),
    )


def _dictionary_encode(column: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the distinct values and each row's index into them, or ``(column, None)`` if cardinality is too high."""
    dictionary, codes = np.unique(
        column.view(f"u{column.itemsize}"), return_inverse=True
    )
    if 2 * len(dictionary) > len(column):
        return column, None
    return dictionary.view(column.dtype), codes.astype(
        np.min_scalar_type(len(dictionary) - 1)
    )


def _encode_matrix(vectors: np.ndarray) -> bytes:
    """Serialize a matrix losslessly. Repeated values (flags, counts, ratios) take one or two bytes instead of eight."""
    columns = [_dictionary_encode(column) for column in np.ascontiguousarray(vectors.T)]
    return pickle.dumps(
        vectors if all(codes is None for _, codes in columns) else columns
    )


def _decode_matrix(payload: bytes) -> np.ndarray:
    if isinstance(content := pickle.loads(payload), np.ndarray):
        return content
    return np.array(
        [values if codes is None else values.take(codes) for values, codes in content]
    ).T.copy()


def _serialize_blocks(batches: Batches) -> Iterator[dict]:
    for batch_idx, batch in enumerate(batches):
        block_id = TaskContext.get().partitionId() << 32 | batch_idx
        yield {"block": block_id, "vectors": _encode_matrix(to_matrix(batch["vector"]))}


def _deserialize_blocks(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block_id, payload in zip(batch["block"].to_pylist(), batch["vectors"]):
            yield block_id, _decode_matrix(payload.as_buffer())


@dataclass(frozen=True)
class Points:
    """A materialized table with ``customer_id``, a finite ``vector`` of length ``width``, and any other columns.

    Rows are hash-partitioned by id, so every partition is a random sample whose contents don't depend on how the
    input was partitioned.
    """

    frame: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, frame: DataFrame, width: int, count: int | None = None) -> Points:
        count = frame.count() if count is None else count
        partitioned = frame.repartition(
            choose_num_partitions(count, POINTS_PER_PARTITION), "customer_id"
        )
        return cls(
            materialize(partitioned.sortWithinPartitions("customer_id")), count, width
        )

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    @property
    def partitions(self) -> int:
        return choose_num_partitions(self.count, POINTS_PER_PARTITION)

    @cached_property
    def blocks(self) -> DataFrame:
        """The vectors serialized as numbered matrix blocks, to avoid converting from rows on every pass."""
        return materialize(
            map_partitions(
                self.frame.select("vector"),
                _serialize_blocks,
                "block bigint, vectors binary",
            )
        )

    @cached_property
    def moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Mean and population covariance of the vectors."""
        summary = reduce_partitions(
            self.frame.select("vector"),
            self.partitions,
            lambda batches: (_moments(to_matrix(batch["vector"])) for batch in batches),
            _merge_moments,
        )
        count, mean, scatter = summary or _moments(np.zeros((1, self.width)))
        return mean, scatter / count

    def require(self, min_count: int, purpose: str) -> None:
        if self.count < min_count:
            needed = "one customer" if min_count == 1 else f"{min_count} customers"
            raise ValueError(f"{purpose} needs at least {needed}, not {self.count}")

    def wide(self) -> DataFrame:
        """Return the points in wide format for output: ``customer_id`` and one column per dimension."""
        return self.frame.selectExpr(
            "customer_id", *(f"vector[{i}] AS dim_{i}" for i in range(self.width))
        )

    def extend(self, kernel: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
        """Add the columns in ``schema``, which ``kernel`` computes from a matrix of vectors."""
        return add_columns(
            self.frame, lambda batch: kernel(to_matrix(batch["vector"])), schema
        )

    def mapped(self, kernel: VectorFunction, width: int) -> Points:
        """Return the same customers with their vectors transformed by ``kernel``."""
        transformed = self.extend(
            lambda vectors: {"vector": kernel(vectors)}, "vector array<double>"
        )
        return Points(materialize(transformed), self.count, width)

    def reduce(
        self,
        kernel: Callable[[int, np.ndarray], Summary],
        merge: Callable[[Summary, Summary], Summary],
    ) -> Summary:
        """Merge ``kernel(block id, vectors)`` over all blocks in one pass. Requires at least one point."""
        return reduce_partitions(
            self.blocks,
            self.partitions,
            lambda batches: (kernel(*block) for block in _deserialize_blocks(batches)),
            merge,
        )

    def total(self, kernel: Callable[[np.ndarray], Summary]) -> Summary:
        """Sum the arrays that ``kernel`` computes from each block's vectors, in one pass."""
        return self.reduce(lambda _, vectors: kernel(vectors), add_arrays)

    def sample(
        self, size: int, *seeds: int, weight: VectorFunction | None = None
    ) -> np.ndarray:
        """Sample up to ``size`` vectors without replacement, in proportion to a positive ``weight`` if given."""

        def sample_block(block_id: int, vectors: np.ndarray) -> Summary:
            keys = seeded_rng(*seeds, block_id).exponential(size=len(vectors))
            return lowest_lots(
                size, (keys if weight is None else keys / weight(vectors), vectors)
            )

        return self.reduce(sample_block, partial(lowest_lots, size))[1]

    def portions(self, partitions: int) -> list[DataFrame]:
        """Split the blocks into equal-sized, independently readable random samples of about ``partitions`` partitions."""
        num_splits = max(self.partitions // partitions, 1)
        if num_splits == 1:
            return [self.blocks]
        path = new_scratch_path(self.spark, "portions")
        self.blocks.selectExpr(
            "*", f"shiftright(block, 32) % {num_splits} AS portion"
        ).write.parquet(path, None, "portion")
        stored = self.spark.read.parquet(path)
        return [stored.where(f"portion = {split_id}") for split_id in range(num_splits)]

    def on_samples(
        self,
        num_samples: int,
        probability: VectorFunction,
        kernel: Callable[[int, np.ndarray, np.ndarray], dict],
        *seeds: int,
        portion: DataFrame | None = None,
    ) -> dict:
        """Draw independent samples, run ``kernel(sample id, vectors, weights)`` on each in a task, and merge the results.

        Each point is included in each sample with its ``probability`` and weighted by the inverse of that probability.
        If ``portion``, a split from ``portions``, is given, only its points are read.
        """

        def draw_samples(batches: Batches) -> Iterator[dict]:
            for block_id, vectors in _deserialize_blocks(batches):
                probabilities = np.minimum(probability(vectors), 1.0)
                for sample_id in range(num_samples):
                    selected = (
                        seeded_rng(*seeds, block_id, sample_id).random(len(vectors))
                        < probabilities
                    )
                    if selected.any():
                        weighted = np.column_stack(
                            [vectors[selected], 1 / probabilities[selected]]
                        )
                        yield {
                            "sample": sample_id,
                            "block": block_id,
                            "vectors": pickle.dumps(weighted),
                        }

        def apply_kernel(sample_id: int, batches: Batches) -> Iterator[dict]:
            weighted = np.concatenate(
                [block for _, block in _deserialize_blocks(batches)]
            )
            yield {
                "result": pickle.dumps(
                    kernel(sample_id, weighted[:, :-1], weighted[:, -1])
                )
            }

        blocks = self.blocks if portion is None else portion
        samples = map_partitions(
            blocks, draw_samples, "sample int, block bigint, vectors binary"
        )
        results = map_groups(
            samples, "sample", num_samples, apply_kernel, "result binary", ["block"]
        ).collect()
        return dict(
            sorted(item for row in results for item in pickle.loads(row.result).items())
        )
