"""Running numpy kernels over the partitions and groups of a DataFrame.

A kernel reads Arrow batches and yields dictionaries of columns. In such a dictionary a matrix becomes an array
column, and a single value is repeated for every row.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortforge.functions.arrays import to_list_array
from cohortforge.session import struct_of, task_slots

# No task receives more partial results than this.
MERGE_FAN_IN = 64
# A fit makes hundreds of passes, so each collects only a few.
MAX_COLLECTED_SUMMARIES = 8
GROUPS_PER_TASK = 4

Batches = Iterator[pa.RecordBatch]
Summary = tuple[np.ndarray, ...]

_PARTIAL_SCHEMA = "part int, summary binary"


def _to_record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    rows = next(
        (len(values) for values in columns.values() if not np.isscalar(values)), 1
    )

    def column(values: object, kind: pa.DataType) -> pa.Array:
        if np.isscalar(values):
            return pa.repeat(pa.scalar(values, kind), rows)
        if isinstance(values, np.ndarray) and values.ndim == 2:
            values = to_list_array(values)
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    return pa.RecordBatch.from_arrays(
        [column(columns[field.name], field.type) for field in schema], schema=schema
    )


def map_partitions(
    frame: DataFrame,
    kernel: Callable[[Batches], Iterable[dict]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``kernel`` over the non-empty batches of each partition."""
    struct = struct_of(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return frame.mapInArrow(run, struct)


def add_columns(
    frame: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Add, or replace, the columns in ``schema`` with what ``kernel`` computes from each batch."""
    added = struct_of(schema)
    kept = [
        field for field in frame.schema.toNullable() if field.name not in added.names
    ]

    def extend(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            yield dict(zip(batch.schema.names, batch.columns)) | kernel(batch)

    return map_partitions(frame, extend, StructType([*kept, *added]))


def map_groups(
    frame: DataFrame,
    key: str,
    groups: int,
    kernel: Callable[[int, Batches], Iterable[dict]],
    schema: str,
    order: Iterable[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Run ``kernel(group, batches)`` for the groups numbered 0 to ``groups - 1``, each streamed in ``order``.

    The groups are dealt out to partitions by number, because hashing few keys would leave some tasks idle. Unless
    the number of ``tasks`` is given, each takes a few groups.
    """
    struct = struct_of(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(
        group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(group[0].as_py(), batches):
            yield _to_record_batch(columns, arrow_schema)

    slots = task_slots(frame.sparkSession)
    waves = math.ceil(groups / (slots * GROUPS_PER_TASK))
    dealt = frame.repartitionById(tasks or min(groups, slots * waves), col(key))
    return (
        dealt.sortWithinPartitions(key, *order).groupBy(key).applyInArrow(run, struct)
    )


def _placeholder_exprs(source: DataFrame, lacking: DataFrame) -> Iterator[str]:
    """SQL for the columns that only ``source`` has. Runs of null texts or arrays are very slow to convert to Arrow."""
    for name, kind in source.dtypes:
        if name not in lacking.columns:
            empty = (
                "array()"
                if kind.startswith("array")
                else "''" if kind in ("string", "binary") else "NULL"
            )
            yield f"CAST({empty} AS {kind}) AS {name}"


def map_streamed_cogroups(
    hosts: DataFrame,
    guests: DataFrame,
    key: str,
    groups: int,
    kernel: Callable[[pa.Table, Batches], Iterable[dict]],
    schema: str,
    order: Iterable[str] = (),
) -> DataFrame:
    """Run ``kernel(hosts, guests)`` for each numbered group that has hosts.

    Unlike in a cogroup, only the hosts are held in memory. Any number of guests may stream past them, in ``order``.
    """

    def meet(_: int, batches: Batches) -> Iterator[dict]:
        held, arrived = [], []
        for batch in batches:
            present = batch["_guest"].false_count
            held.append(batch[:present])
            if present < batch.num_rows:
                arrived.append(batch[present:])
                break
        table = pa.Table.from_batches(held)
        if table.num_rows:
            yield from kernel(table, chain(arrived, batches))

    everyone = hosts.selectExpr(
        "*", "false AS _guest", *_placeholder_exprs(guests, hosts)
    ).unionByName(
        guests.selectExpr("*", "true AS _guest", *_placeholder_exprs(hosts, guests))
    )
    return map_groups(everyone, key, groups, meet, schema, ["_guest", *order])


def add_arrays(left: Summary, right: Summary) -> Summary:
    return tuple(a + b for a, b in zip(left, right))


def reduce_partitions(
    frame: DataFrame,
    partitions: int,
    summarise: Callable[[Batches], Iterable[Summary]],
    merge: Callable[[Summary, Summary], Summary] = add_arrays,
) -> Summary | None:
    """Merge the fixed-size summaries that ``summarise`` yields for each of the frame's ``partitions``.

    They merge in a tree and always in the same order, so the outcome repeats bit for bit and what is collected
    doesn't grow with the data. None if there is no summary.
    """

    def merged(summaries: Iterable[Summary]) -> Summary | None:
        rest = iter(summaries)
        return reduce(merge, rest, next(rest, None))

    def summarise_partition(batches: Batches) -> Iterator[dict]:
        summary = merged(summarise(batches))
        if summary is not None:
            yield {
                "part": TaskContext.get().partitionId(),
                "summary": pickle.dumps(summary),
            }

    def merge_group(group: int, batches: Batches) -> Iterator[dict]:
        parts = (
            pickle.loads(part.as_buffer())
            for batch in batches
            for part in batch["summary"]
        )
        yield {"part": group, "summary": pickle.dumps(merged(parts))}

    partials = map_partitions(frame, summarise_partition, _PARTIAL_SCHEMA)
    while partitions > min(MERGE_FAN_IN, MAX_COLLECTED_SUMMARIES):
        partitions = math.ceil(partitions / MERGE_FAN_IN)
        grouped = partials.withColumn("group", col("part") % partitions)
        partials = map_groups(
            grouped, "group", partitions, merge_group, _PARTIAL_SCHEMA, ["part"]
        )
    return merged(pickle.loads(summary) for _, summary in sorted(partials.collect()))
