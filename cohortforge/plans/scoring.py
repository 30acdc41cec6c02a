"""Jobs that fit segments on one customer cohort or snapshot and use them to score another."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cohortforge.config import ClusterOptions, FeatureOptions
from cohortforge.models.selection import fit_centres
from cohortforge.operators import snapshots
from cohortforge.operators.centres import (
    assign_clusters,
    centres_from_vectors,
    centres_from_dict,
)
from cohortforge.operators.feature_table import FeatureTable
from cohortforge.operators.preparation import log_scale_sql
from cohortforge.operators.scaling import Scaler, fit_standard_scaler
from cohortforge.plans.clustering import KMEANS, NUM_SEGMENTS
from cohortforge.plans.inputs import (
    load_baskets_with_reference_date,
    default_model_input,
)
from cohortforge.session import materialize
from cohortforge.sources.results import ResultFolder

# A customer counts as new for this many days after their first visit.
NEW_CUSTOMER_DAYS = 90
MIGRATION_FEATURES = ("recency_days", "frequency", "monetary")


def score_with_model(model: dict, customers: FeatureTable) -> DataFrame:
    """Compute each customer's ``cluster`` and ``distance`` with a saved model. Missing feature columns default to 0."""
    scaler = Scaler(**model["scaler"])
    feature_exprs = {
        name: customers.column(name) if name in customers.names else "0"
        for name in scaler.names
    }
    return assign_clusters(
        scaler.vectors(FeatureTable.select(customers.frame, feature_exprs)),
        centres_from_dict(model["centres"]),
    )


def score_new_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = NUM_SEGMENTS,
    options: ClusterOptions = KMEANS,
) -> DataFrame:
    """Fit and save the scaler and segments on established customers, then score new customers with the saved model."""
    results = ResultFolder.at(spark, out_dir, "score_new_customers")
    customers = default_model_input(spark, data_dir)
    is_new = col("tenure_days") <= NEW_CUSTOMER_DAYS
    scaler = fit_standard_scaler(customers.where(~is_new))
    training_points = scaler.points(customers.where(~is_new))
    fit = fit_centres(training_points, [k], options)[k].require_filled()
    results.write_document(
        "model",
        {
            "scaler": asdict(scaler),
            "centres": centres_from_vectors(fit.means).describe(),
        },
    )

    established_labels = assign_clusters(
        training_points.frame, centres_from_vectors(fit.centres), measured_to=fit.means
    )
    new_labels = score_with_model(
        results.read_document("model"), customers.where(is_new)
    )
    labels = established_labels.withColumn("is_new", lit(False)).unionByName(
        new_labels.withColumn("is_new", lit(True))
    )
    return results.write_table(
        "labels", labels.select("customer_id", "is_new", "cluster", "distance")
    )


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: int = 6,
    k: int = NUM_SEGMENTS,
    options: ClusterOptions = KMEANS,
) -> DataFrame:
    """Fit RFM segments as of ``months`` months ago, score the latest snapshot, and write segment transition counts."""
    invoices, reference_date = load_baskets_with_reference_date(spark, data_dir)
    snapshot_dates = snapshots.month_ends(reference_date, months + 1)[::months]
    if not snapshot_dates:
        raise ValueError("there are no valid invoices to take snapshots of")
    history = materialize(
        snapshots.rfm_snapshots(invoices, snapshot_dates, FeatureOptions.recent_days)
    )
    feature_exprs = {name: log_scale_sql(name) for name in MIGRATION_FEATURES}
    earlier, later = (
        FeatureTable.select(history.where(col("snapshot_date") == day), feature_exprs)
        for day in snapshot_dates
    )

    scaler = fit_standard_scaler(earlier)
    points = scaler.points(earlier)
    fit = fit_centres(points, [k], options)[k].require_filled()
    earlier_labels = assign_clusters(
        points.frame, centres_from_vectors(fit.centres)
    ).selectExpr("customer_id", "cluster AS earlier_cluster")
    later_labels = assign_clusters(
        scaler.vectors(later), centres_from_vectors(fit.means)
    ).selectExpr("customer_id", "cluster AS later_cluster")
    transitions = materialize(earlier_labels.join(later_labels, "customer_id", "right"))
    transition_counts = transitions.groupBy("earlier_cluster", "later_cluster").agg(
        count("*").alias("customers")
    )
    ResultFolder.at(spark, out_dir, "segment_migration").write_table(
        "migration", transition_counts
    )
    return transitions
