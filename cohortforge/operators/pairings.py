"""Pairwise computation over points without materializing the pairs.

Points are serialized into parts of bounded size and stored once. Each task holds one part in memory and streams the
others, so disk usage is linear in the number of points. A shuffle would write a copy of a part for every task that
needs it.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cohortforge.operators.tasks import Batches, map_groups, map_partitions
from cohortforge.session import materialize

PARTS_SCHEMA = "part int, payload binary"

Parts = Iterator[tuple[int, tuple]]


def serialize_part(part: int, content: Iterable) -> dict:
    return {"part": part, "payload": pickle.dumps(tuple(content))}


def deserialize_parts(batches: Iterable[pa.RecordBatch]) -> Parts:
    for batch in batches:
        for part, payload in zip(batch["part"].to_pylist(), batch["payload"]):
            yield part, pickle.loads(payload.as_buffer())


def pack_parts(
    frame: DataFrame, parts: int, pack: Callable[[pa.RecordBatch], Iterable]
) -> DataFrame:
    """Apply ``pack`` to each ``part``'s rows, sorted by ``customer_id``, and materialize one part per partition."""

    def pack_group(part: int, batches: Batches) -> Iterator[dict]:
        yield serialize_part(part, pack(pa.concat_batches(batches)))

    return materialize(
        map_groups(
            frame, "part", parts, pack_group, PARTS_SCHEMA, ["customer_id"], tasks=parts
        )
    )


def map_part_pairs(
    query_parts: DataFrame,
    target_parts: DataFrame,
    kernel: Callable[[int, tuple, Parts], Iterable[dict]],
    schema: str,
    lanes: int = 1,
    condition: Column | None = None,
) -> DataFrame:
    """Run ``kernel(part id, content, target parts)`` for each of ``query_parts``, which must be one per partition.

    Both inputs are tables of stored parts. Each query part's targets are split across ``lanes`` tasks. ``condition``
    is the join condition between the ``home`` (query part id) and ``part`` (target part id) columns.
    """

    def apply_kernel(batches: Batches) -> Iterator[dict]:
        if (first := next(batches, None)) is not None:
            content = pickle.loads(first["held"][0].as_buffer())
            yield from kernel(
                first["home"][0].as_py(),
                content,
                deserialize_parts(chain([first], batches)),
            )

    pairs = (
        target_parts.coalesce(lanes)
        .hint("shuffle_replicate_nl")
        .join(query_parts.toDF("home", "held"), condition, "cross")
    )
    # The low 33 bits are the row index within a partition, so the query payload is sent to Python only once.
    payload_sql = (
        f"IF(monotonically_increasing_id() % {1 << 33} = 0, held, X'') AS held"
    )
    return map_partitions(
        pairs.selectExpr("home", payload_sql, "part", "payload"), apply_kernel, schema
    )
