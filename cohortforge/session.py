"""Spark session setup, the cluster's shared directory and reliable checkpoints."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from functools import cache
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_DIR_ENV_VAR = "COHORTFORGE_LOCAL_DIR"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs reuse hundreds of generated classes, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A row of packed points takes megabytes, so a row limit alone would not bound the Arrow batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# All live checkpoints written by ``materialize``, and those of the current ``materialize_and_clean_up`` call.
_checkpoints: WeakSet[DataFrame] = WeakSet()
_intermediates: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. The jobs also run in any caller-provided session."""
    builder = SparkSession.builder.appName("cohortforge").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local-mode session may omit the setting and fall back to ``COHORTFORGE_LOCAL_DIR``.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None and (sc.master == "local" or sc.master.startswith("local[")):
        shared_dir = os.environ.get(LOCAL_DIR_ENV_VAR)
    if shared_dir is None:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share, or {LOCAL_DIR_ENV_VAR} on one machine"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so that it survives executor loss.

    Its shuffle files are deleted immediately; otherwise they would accumulate until the next garbage collection.
    """
    get_shared_dir(frame.sparkSession)
    checkpointed = frame.checkpoint()
    frame.rdd.cleanShuffleDependencies()
    _checkpoints.add(checkpointed)
    _intermediates.get([]).append(checkpointed)
    return checkpointed


def release_checkpoints(*frames: DataFrame) -> None:
    """Delete the checkpoints of ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for frame in frames:
        if frame in _checkpoints:
            _checkpoints.discard(frame)
            spark = frame.sparkSession
            checkpoint_file = frame._jdf.logicalPlan().rdd().getCheckpointFile().get()
            path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_file)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then release the intermediate checkpoints it created on this thread."""
    token = _intermediates.set(intermediates := [])
    try:
        frame = build()
    finally:
        _intermediates.reset(token)
    checkpointed = materialize(frame)
    release_checkpoints(*intermediates)
    return checkpointed


def _persist_and_observe(
    keep: Callable, frame: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    persisted = keep(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return persisted, observation.get


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and compute ``aggregates`` in the same pass, avoiding a separate Spark job."""
    return _persist_and_observe(materialize, frame, aggregates)


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    checkpointed, metrics = materialize_with_metrics(frame, rows=count("*"))
    return checkpointed, metrics["rows"]


def store(frame: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet, so that Spark uses the actual size instead of a propagated estimate."""
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Store ``frame`` and compute ``aggregates`` in the same pass."""
    return _persist_and_observe(store, frame, aggregates)


def store_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    stored, metrics = store_with_metrics(frame, rows=count("*"))
    return stored, metrics["rows"]


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


@cache
def struct_of(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a local relation from a few rows, such as model parameters or scores."""
    struct = struct_of(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
