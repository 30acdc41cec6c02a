"""A skew-resistant fact-to-dimension join, using a broadcast or key salting."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from cohortforge.session import create_local_df, task_slots

SMALL_TABLE_ROWS = 5000
SKEW_SAMPLE_FRACTION = 0.01
MAX_SALTED_KEYS = 10_000
SALTS_PER_PARTITION = 4


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def estimated_bytes(frame: DataFrame) -> int:
    """Return Spark's size estimate for ``frame``. For a plain table scan, this is the size of its files."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(
    frame: DataFrame, rows: int | None = None, allowance: int = 0
) -> bool:
    """Return whether ``frame`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    Without ``rows``, the size is that of the underlying files. With it, numeric columns are sized from the row count,
    and strings and other variable-width columns are measured unless the table is small. ``allowance``, in bytes,
    overrides the threshold if it is larger, unless broadcasts are disabled for the session.
    """
    if (threshold := _get_broadcast_threshold(frame.sparkSession)) > 0:
        threshold = max(threshold, allowance)
    if rows is None:
        return estimated_bytes(frame) <= threshold
    size = 8 * len(frame.columns) * rows
    non_numeric_cols = [
        field.name
        for field in frame.schema
        if not isinstance(field.dataType, NumericType)
    ]
    if non_numeric_cols and rows > SMALL_TABLE_ROWS and size <= threshold:
        size += frame.agg(
            zeroifnull(F.sum(octet_length(struct(*non_numeric_cols).cast("string"))))
        ).first()[0]
    return size <= threshold


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    rows: int | None = None,
    like: DataFrame | None = None,
    tasks: int = 0,
    allowance: int = 0,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` on ``key``; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

    The dimension is broadcast if it is small enough. Otherwise the hot keys in ``facts`` are salted in proportion to
    their frequency. ``rows`` is the dimension's row count, if known. ``like`` is a DataFrame that is cheaper to read
    than ``facts`` and has a similar key distribution. ``tasks`` is the number of shuffle partitions and defaults to
    the session setting. ``allowance`` is passed to ``fits_broadcast``.
    """
    if fits_broadcast(dimension, rows, allowance):
        return facts.join(broadcast(dimension), key, how)
    return salted_join(
        facts, dimension, key, how, facts if like is None else like, tasks
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    like: DataFrame,
    tasks: int,
) -> DataFrame:
    """Join to a dimension that is too large to broadcast, salting the hot keys. See ``join_dimension``."""
    hot_keys = broadcast(_estimate_salt_counts(like, key, tasks))

    def with_salt_count(frame: DataFrame) -> DataFrame:
        return frame.join(hot_keys, xxhash64(key) == col("_key_hash"), "left").fillna(
            {"_salts": 1}
        )

    salted_facts = with_salt_count(facts).withColumn(
        "_salt", pmod(F.hash(*facts.columns), col("_salts"))
    )
    salted_dim = with_salt_count(dimension).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    helper_cols = ("_key_hash", "_salts")
    salted_facts, salted_dim = salted_facts.drop(*helper_cols), salted_dim.drop(
        *helper_cols
    )
    if tasks:
        # Spark would reshuffle both sides of the join if they had fewer partitions than the session setting.
        tasks = max(
            tasks, int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        salted_facts, salted_dim = (
            side.repartition(tasks, key, "_salt") for side in (salted_facts, salted_dim)
        )
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")


def filter_hot_key_rows(rows: DataFrame, key: str, tasks: int) -> DataFrame:
    """Return the rows whose ``key``, including null, is frequent enough to skew a shuffle into ``tasks`` partitions."""
    return rows.join(
        broadcast(_estimate_salt_counts(rows, key, tasks)),
        xxhash64(key) == col("_key_hash"),
        "semi",
    )


def _estimate_salt_counts(facts: DataFrame, key: str, tasks: int = 0) -> DataFrame:
    """Return up to ``MAX_SALTED_KEYS`` hot key hashes and the number of salts for each.

    Sampling affects only how rows are partitioned, never the join result.
    """
    spark = facts.sparkSession
    total_salts = SALTS_PER_PARTITION * max(
        tasks, task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sample = facts.select(xxhash64(key).alias("key_hash")).sample(
        SKEW_SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        sample.rollup("key_hash").count().orderBy(desc("count")).take(MAX_SALTED_KEYS)
    )
    sample_size = counts.pop(None, 0)
    salt_counts = (
        (key_hash, math.ceil(total_salts * count / sample_size))
        for key_hash, count in counts.items()
    )
    return create_local_df(
        spark,
        (row for row in salt_counts if row[1] > 1),
        "_key_hash bigint, _salts int",
    )
