"""Streaming jobs over customer vectors: segment assignment with saved centres, and incremental centre updates."""

from __future__ import annotations

from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cohortforge.functions.vectors import is_valid_vector
from cohortforge.operators.centres import (
    Centres,
    assign_clusters,
    collect_centres,
    label_means,
    centres_from_dict,
)
from cohortforge.plans.inputs import read_vectors
from cohortforge.session import create_local_df
from cohortforge.sources.results import ResultFolder
from cohortforge.sources.tables import VECTOR_WIDTH, stream_table
from cohortforge.streaming.batches import (
    FILES_PER_BATCH,
    add_to_totals,
    drain,
    foreach_batch_writer,
)

SEGMENT_SIZES_SCHEMA = (
    "cluster int, customers bigint, total_distance double, moved bigint"
)
LEARNED_CENTRES_SCHEMA = "cluster int, centre array<double>, customers bigint"


def _load_or_compute_persona_centres(results: ResultFolder, data_dir: str) -> Centres:
    """Return each persona's saved mean vector, computed on the first run only so later files don't change it."""
    if results.read_document("persona_centres") is None:
        persona_means = label_means(
            read_vectors(results.spark, data_dir), "persona", VECTOR_WIDTH
        )
        results.write_document("persona_centres", persona_means.describe())
    return centres_from_dict(results.read_document("persona_centres"))


def stream_assign_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Write the nearest persona centre for each incoming customer, and quarantine invalid vectors.

    Returns each segment's customer count, mean distance, and number of customers labelled with a different persona.
    """
    results = ResultFolder.at(spark, out_dir, "stream_assign_segments")
    sizes_table = results.keyed_table("segment_sizes", "cluster", SEGMENT_SIZES_SCHEMA)
    centres = _load_or_compute_persona_centres(results, data_dir)
    is_valid = is_valid_vector(col("vector"), VECTOR_WIDTH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch overwrites its own partitions, so these writes are idempotent.
        assigned_df, _ = results.write_tables(
            {
                f"assignments/batch={batch_id}": assign_clusters(
                    batch_df.where(is_valid), centres
                ).drop("vector"),
                f"quarantine/vectors/batch={batch_id}": batch_df.where(~is_valid),
            }
        ).values()
        batch_totals_df = assigned_df.groupBy("cluster").agg(
            expr("count(*) AS customers"),
            expr("sum(distance) AS total_distance"),
            expr("count_if(persona >= 0 AND persona != cluster) AS moved"),
        )
        add_to_totals(sizes_table, batch_totals_df.where("cluster >= 0"), batch_id)

    drain(
        results,
        assignments=foreach_batch_writer(
            stream_table(spark, data_dir, "shopper_vectors", files_per_batch),
            process_batch,
        ),
    )
    return sizes_table.read().selectExpr(
        "cluster", "customers", "total_distance / customers AS mean_distance", "moved"
    )


def stream_kmeans_centres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run mini-batch k-means seeded with the persona means. Each centre is the running mean of its assigned vectors."""
    results = ResultFolder.at(spark, out_dir, "stream_kmeans_centres")
    centres_table = results.keyed_table(
        "learned_centres", "cluster", LEARNED_CENTRES_SCHEMA
    )
    initial = _load_or_compute_persona_centres(results, data_dir).describe()
    initial_df = create_local_df(
        spark,
        zip(initial["clusters"], initial["vectors"], repeat(0)),
        LEARNED_CENTRES_SCHEMA,
    )
    means_sql = ", ".join(
        f"sum(centre[{i}] * customers) / sum(customers)" for i in range(VECTOR_WIDTH)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = (
            centres_table.read() if centres_table.version() >= 0 else initial_df
        )
        assigned_df = assign_clusters(
            batch_df.where(is_valid_vector(col("vector"), VECTOR_WIDTH)),
            collect_centres(previous_df, VECTOR_WIDTH),
        )
        grouped = previous_df.union(
            assigned_df.where("cluster >= 0").selectExpr("cluster", "vector", "1L")
        ).groupBy("cluster")
        centre = expr(
            f"IF(sum(customers) > 0, array({means_sql}), any_value(centre)) AS centre"
        )
        centres_table.replace(
            grouped.agg(centre, expr("sum(customers) AS customers")), batch_id
        )

    drain(
        results,
        centres=foreach_batch_writer(
            stream_table(spark, data_dir, "shopper_vectors", files_per_batch),
            process_batch,
        ),
    )
    return centres_table.read()
