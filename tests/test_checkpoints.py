"""Tests for cleanup of shuffle files and checkpoints that are no longer needed."""

import time
from pathlib import Path

from pyspark import SparkFiles

from cohortforge.session import (
    materialize_and_clean_up,
    materialize,
    release_checkpoints,
)


def test_materialize_removes_shuffle_files_and_source_can_be_recomputed(spark):
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    existing_files = set(local_dir.glob("blockmgr-*/*/shuffle_*"))
    source_df = (
        spark.range(1000).selectExpr("id % 10 AS digit").groupBy("digit").count()
    )
    materialized_df = materialize(source_df)
    deadline = time.monotonic() + 20
    while set(local_dir.glob("blockmgr-*/*/shuffle_*")) - existing_files:
        assert time.monotonic() < deadline
        time.sleep(0.1)
    assert (
        sorted(materialized_df.collect())
        == sorted(source_df.collect())
        == [(digit, 100) for digit in range(10)]
    )
    assert set(local_dir.glob("blockmgr-*/*/shuffle_*")) - existing_files


def test_only_intermediate_checkpoints_are_released(spark, checkpoints):
    managed_df = materialize(spark.range(5))
    external_df = spark.range(5, 9).checkpoint()
    result_df = materialize_and_clean_up(
        lambda: materialize(managed_df.union(external_df)).where("id > 0")
    )
    release_checkpoints(external_df, managed_df.select("id"))
    assert len(checkpoints()) == 3
    assert (managed_df.count(), external_df.count(), result_df.count()) == (5, 4, 8)
