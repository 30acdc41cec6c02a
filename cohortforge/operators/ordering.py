"""Running totals and exact quantiles that never sort a whole table, or a whole group, in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    percentile,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from cohortforge.operators.joins import filter_hot_key_rows
from cohortforge.session import materialize

# Spark's exact ``percentile`` keeps one counter per distinct value in a group. This is the most it can safely buffer.
MOST_BUFFERED_VALUES = 250_000


class RunningTotal(NamedTuple):
    """A DataFrame with a running total column, along with its row count and grand total."""

    frame: DataFrame
    rows: int
    total: int


def first_per_key(
    rows: DataFrame, key: str | Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in the given order. Null is treated as a regular key.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key if isinstance(key, str) else list(key)).orderBy(*order)
    )
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def first_per_key_partitioned(
    rows: DataFrame, key: str, tasks: int, *order: Column | str
) -> DataFrame:
    """Run ``first_per_key`` in ascending order over ``tasks`` partitions, regardless of the session setting.

    Hot keys, which are bounded in number, have their later rows dropped before the shuffle.
    """
    sort_key = struct(*order)
    hot_key_mins = (
        filter_hot_key_rows(rows, key, tasks)
        .groupBy(key)
        .agg(F.min(sort_key))
        .toDF("_key", "_first")
    )
    filtered = rows.join(
        broadcast(hot_key_mins),
        col(key).eqNullSafe(col("_key")) & (sort_key > col("_first")),
        "anti",
    )
    return first_per_key(filtered.repartition(tasks, key), key, *order)


def _partition_by_range(frame: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition id. The checkpoint pins the sampled bounds across retries."""
    return materialize(
        frame.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )


def add_running_total(
    frame: DataFrame, order: Sequence[str], weight: Column, name: str
) -> RunningTotal:
    """Add the running total of an integer ``weight`` in the given order.

    Each range partition is summed independently, then offset by the total of the preceding partitions.
    """
    partitioned = _partition_by_range(frame, order)
    stats = partitioned.groupBy("_range").agg(F.sum(weight), count("*")).collect()
    sums = {range_id: total for range_id, total, _ in stats}
    offsets = list(
        accumulate(
            (sums.get(range_id, 0) for range_id in range(max(sums, default=0) + 1)),
            initial=0,
        )
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = lit(np.array(offsets, np.int64))[col("_range")] + F.sum(
        weight
    ).over(window)
    return RunningTotal(
        partitioned.withColumn(name, running_total).drop("_range"),
        sum(rows for *_, rows in stats),
        offsets[-1],
    )


def grouped_quantiles(
    frame: DataFrame,
    key: str,
    value: str,
    probabilities: Sequence[float],
    most_distinct: int,
    weight: Column | None = None,
) -> DataFrame:
    """Return ``(key, quantiles)`` with the exact, linearly interpolated quantiles of ``value`` per non-null key.

    ``most_distinct`` is an upper bound on the distinct values per group. It selects between Spark's buffering
    aggregate and a range-partitioned sort, which distributes a large group over many tasks.
    """
    weight = lit(1).cast("long") if weight is None else weight
    probabilities = [float(probability) for probability in probabilities]
    if most_distinct <= MOST_BUFFERED_VALUES:
        return frame.groupBy(key).agg(
            percentile(value, probabilities, weight).alias("quantiles")
        )

    value_counts = frame.groupBy(key, value).agg(F.sum(weight).alias("_count"))
    ranked = _add_cumulative_counts(value_counts, key, value)

    def value_at(rank: Column) -> Column:
        return F.min(when(col("_through") > rank, col(value)))

    def quantile(probability: float) -> Column:
        position = (col("_size") - 1) * probability
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * (position - floor(position))

    return (
        ranked.groupBy(key, "_size")
        .agg(array(*map(quantile, probabilities)).alias("quantiles"))
        .drop("_size")
    )


def find_large_groups(frame: DataFrame, key: str) -> list:
    """Return the keys with more than ``MOST_BUFFERED_VALUES`` rows. At most one key is collected per that many rows."""
    return [
        row[key]
        for row in frame.groupBy(key)
        .count()
        .where(col("count") > MOST_BUFFERED_VALUES)
        .collect()
    ]


def small_group_quantiles(
    frame: DataFrame, key: str, value: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute ``grouped_quantiles`` for a table where ``find_large_groups`` finds no keys.

    A sorted array is much cheaper than a map of counters.
    """

    def quantile(probability: float) -> Column:
        position = (size("_values") - 1) * float(probability)
        low_rank = floor(position)
        high_rank = ceil(position)
        low, high = (get("_values", rank.cast("int")) for rank in (low_rank, high_rank))
        return when(low == high, low).otherwise(
            (high_rank - position) * low + (position - low_rank) * high
        )

    grouped = frame.select(key, value).repartition(key).groupBy(key)
    sorted_values = grouped.agg(sort_array(collect_list(value)).alias("_values"))
    return sorted_values.select(
        key, array(*map(quantile, probabilities)).alias("quantiles")
    )


def value_at_rank(frame: DataFrame, key: str, value: str, rank: int) -> DataFrame:
    """Return ``(key, value)`` with the ``rank``-th smallest value (1-based) of each non-null key with enough rows."""
    ranked = _add_cumulative_counts(
        frame.groupBy(key, value).agg(count("*").alias("_count")), key, value
    )
    return ranked.where(f"_through - _count < {rank} AND {rank} <= _through").select(
        key, value
    )


def _add_cumulative_counts(value_counts: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``_through``, the group's cumulative count including the current value, and ``_size``, its total count."""
    partitioned = _partition_by_range(value_counts, [key, value])
    partition_counts = partitioned.groupBy(key, "_range").agg(
        F.sum("_count").alias("_own")
    )
    group_window = Window.partitionBy(key)
    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    boundary_groups = partition_counts.select(
        key,
        "_range",
        (F.sum("_own").over(group_window.orderBy("_range")) - col("_own")).alias(
            "_before"
        ),
        (F.sum("_own").over(group_window) - col("_own")).alias("_elsewhere"),
    ).where("_elsewhere > 0")
    partition_window = Window.partitionBy(key, "_range")
    return (
        partitioned.join(broadcast(boundary_groups), [key, "_range"], "left")
        .fillna({"_before": 0, "_elsewhere": 0})
        .withColumn(
            "_through",
            col("_before") + F.sum("_count").over(partition_window.orderBy(value)),
        )
        .withColumn("_size", col("_elsewhere") + F.sum("_count").over(partition_window))
    )
