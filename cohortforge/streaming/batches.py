"""Helpers for processing all available streaming input in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortforge.sources.results import ResultFolder
from cohortforge.sources.stored import KeyedTable

FILES_PER_BATCH = 1000


def drain(results: ResultFolder, **writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all available input is processed. Each checkpoints under its name."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", results.path(f"progress/{name}")
            )
            queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def foreach_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(batch_df, batch_id)``. Spark may replay the last batch on restart."""
    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def add_to_totals(totals: KeyedTable, increments: DataFrame, batch_id: int) -> None:
    """Add a batch's sums to the running totals. The batch ID is the table version, so replays are idempotent."""
    sums = (
        F.sum(name).alias(name) for name in increments.columns if name != totals.key
    )
    totals.replace(
        totals.read().unionByName(increments).groupBy(totals.key).agg(*sums), batch_id
    )
