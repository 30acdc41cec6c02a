"""Jobs that cluster the customer vectors, one per algorithm and method of selecting K."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, posexplode

from cohortforge.config import ClusterOptions
from cohortforge.models import selection, spectral
from cohortforge.models.density import density_labels
from cohortforge.models.mixture import Mixture, fit_mixtures
from cohortforge.models.selection import component_weights
from cohortforge.operators.centres import (
    Centres,
    assign_clusters,
    fill_labels,
    label_means,
    centres_from_vectors,
    run_lloyd_iterations,
)
from cohortforge.operators.points import Points, uniform_sample
from cohortforge.plans.inputs import read_points, read_vectors
from cohortforge.session import create_local_df
from cohortforge.sources.results import ResultFolder
from cohortforge.sources.tables import VECTOR_WIDTH

NUM_SEGMENTS = 5
SEARCH_SAMPLE_SIZE = 5000

KMEANS = ClusterOptions()
KMEANS_SEARCH = ClusterOptions(kmin=4)
MINIBATCH = ClusterOptions("minibatch")
MIXTURE = ClusterOptions("mixture", kmin=4)
DIAGONAL_MIXTURE = ClusterOptions(
    "mixture", kmin=4, mixture_covariance="diag", mixture_criterion="silhouette"
)
SPECTRAL = ClusterOptions("spectral")
DENSITY = ClusterOptions("density")

_MATRIX_TYPE = "array<array<double>>"


def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_SEGMENTS,
    options: ClusterOptions = KMEANS,
) -> DataFrame:
    """Return each customer's k-means cluster and distance to the cluster mean."""
    points = read_points(spark, data_dir)
    model = selection.fit_centres(points, [k], options)[k].require_filled()
    assignments = assign_clusters(
        points.frame, centres_from_vectors(model.centres), measured_to=model.means
    )
    return assignments.select("customer_id", "cluster", "distance")


def minibatch_kmeans_centres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = NUM_SEGMENTS,
    options: ClusterOptions = MINIBATCH,
) -> DataFrame:
    """Fit mini-batch k-means, write each customer's cluster, and return the centres."""
    points = read_points(spark, data_dir)
    model = selection.fit_centres(points, [k], options)[k].require_filled()
    labels = assign_clusters(points.frame, centres_from_vectors(model.centres)).select(
        "customer_id", "cluster"
    )
    ResultFolder.at(spark, out_dir, "minibatch_kmeans_centres").write_table(
        "labels", labels
    )
    rows = zip(range(k), model.centres, model.sizes, model.errors)
    return create_local_df(
        spark, rows, "cluster int, centre array<double>, customers bigint, sse double"
    )


def kmeans_k_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ClusterOptions = KMEANS_SEARCH,
) -> DataFrame:
    """Return the k-means centres, SSE and silhouette for each K. Write the scores and the best model's labels."""
    search = selection.search_centres(read_points(spark, data_dir), options)
    tables = {"k_scores": search.score_table(), "labels": search.labels}
    ResultFolder.at(spark, out_dir, "kmeans_k_search").write_tables(tables)
    rows = (
        (k, model.centres.tolist(), *search.outcome(k, "sse", "silhouette"))
        for k, model in search.models.items()
    )
    return create_local_df(
        spark,
        rows,
        f"k int, centres {_MATRIX_TYPE}, sse double, silhouette double, chosen boolean",
    )


def kmeans_sample_search_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sample_size: int = SEARCH_SAMPLE_SIZE,
    options: ClusterOptions = KMEANS,
) -> DataFrame:
    """Select K by exact silhouette on a random sample, refit on all customers, and return their clusters."""
    points = read_points(spark, data_dir)
    sample_df = uniform_sample(points.frame, points.count, sample_size, options.seed)
    sample = Points.of(sample_df, points.width, min(points.count, sample_size))
    search = selection.search_centres(sample, replace(options, silhouette="exact"))
    ResultFolder.at(spark, out_dir, "kmeans_sample_search_refit").write_document(
        "sample_search", search.describe()
    )

    model = selection.fit_centres(points, [search.best_k], options)[
        search.best_k
    ].require_filled()
    sample_flags = sample.frame.selectExpr("customer_id", "true AS drawn")
    labels = assign_clusters(points.frame, centres_from_vectors(model.centres)).join(
        sample_flags, "customer_id", "left"
    )
    return labels.selectExpr("customer_id", "drawn IS TRUE AS in_sample", "cluster")


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, max_iterations: int = KMEANS.max_iterations
) -> DataFrame:
    """Run k-means initialised from the persona means, so that clusters keep the existing persona ids."""
    points = read_points(spark, data_dir)
    initial_centres = label_means(points.frame, "persona", points.width)
    if not len(initial_centres):
        return create_local_df(
            spark, [], "customer_id string, persona int, cluster int, distance double"
        )
    model = run_lloyd_iterations(points, initial_centres.vectors, max_iterations)
    assignments = assign_clusters(
        points.frame,
        Centres(initial_centres.clusters, model.centres),
        measured_to=model.means,
    )
    return assignments.select("customer_id", "persona", "cluster", "distance")


def assign_noise_to_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer without a persona to the persona with the nearest mean, preserving existing labels."""
    assignments = fill_labels(read_vectors(spark, data_dir), "persona", VECTOR_WIDTH)
    assigned_expr = "cluster >= 0 AND cluster IS DISTINCT FROM persona AS assigned"
    return assignments.selectExpr("customer_id", "cluster", assigned_expr, "distance")


def _parameters(mixture: Mixture) -> tuple[list, list, list]:
    return (
        mixture.weights.tolist(),
        mixture.means.tolist(),
        mixture.covariances.tolist(),
    )


def mixture_components(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = NUM_SEGMENTS,
) -> DataFrame:
    """Fit a full-covariance Gaussian mixture, write its weights and labels, and return the components."""
    points = read_points(spark, data_dir)
    mixture = fit_mixtures(points, [k], MIXTURE)[k]
    tables = {
        "labels": selection.mixture_memberships(points, mixture).select(
            "customer_id", "cluster"
        ),
        "mixture_components": component_weights(spark, mixture),
    }
    labels = ResultFolder.at(spark, out_dir, "mixture_components").write_tables(tables)[
        "labels"
    ]
    sizes = dict(labels.groupBy("cluster").count().collect())
    rows = (
        (i, *component, sizes.get(i, 0))
        for i, component in enumerate(zip(*_parameters(mixture)))
    )
    schema = f"component int, weight double, mean array<double>, covariance {_MATRIX_TYPE}, customers bigint"
    return create_local_df(spark, rows, schema)


def mixture_bic_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a full-covariance mixture and its BIC for each K. Write the scores and the best model's weights."""
    search = selection.search_mixtures(read_points(spark, data_dir), MIXTURE)
    weights = component_weights(spark, search.models[search.best_k])
    tables = {"k_scores": search.score_table(), "mixture_components": weights}
    ResultFolder.at(spark, out_dir, "mixture_bic_search").write_tables(tables)
    return create_local_df(
        spark,
        (
            (k, *_parameters(model), *search.outcome(k, "log_likelihood", "bic"))
            for k, model in search.models.items()
        ),
        f"k int, weights array<double>, means {_MATRIX_TYPE}, covariances array<{_MATRIX_TYPE}>, "
        "log_likelihood double, bic double, chosen boolean",
    )


def mixture_silhouette_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a diagonal mixture and its silhouette for each K. Write the scores and the best model's labels."""
    search = selection.search_mixtures(read_points(spark, data_dir), DIAGONAL_MIXTURE)
    tables = {"k_scores": search.score_table(), "labels": search.labels}
    ResultFolder.at(spark, out_dir, "mixture_silhouette_search").write_tables(tables)
    return create_local_df(
        spark,
        (
            (k, *_parameters(model), *search.outcome(k, "silhouette"))
            for k, model in search.models.items()
        ),
        f"k int, weights array<double>, means {_MATRIX_TYPE}, variances {_MATRIX_TYPE}, silhouette double, chosen boolean",
    )


def spectral_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_SEGMENTS,
    options: ClusterOptions = SPECTRAL,
) -> DataFrame:
    """Return each customer's spectral cluster and the affinity bandwidth parameter ``gamma``."""
    points = read_points(spark, data_dir)
    gamma = selection.spectral_gamma(points, options)
    labelled, _ = spectral.spectral_labellings(points, [k], gamma, options)
    return labelled.select(
        "customer_id", col("labels")[0].alias("cluster"), lit(gamma).alias("gamma")
    )


def spectral_k_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ClusterOptions = SPECTRAL,
) -> DataFrame:
    """Return spectral labels and silhouette for each K. Write the affinity statistics and the best model's labels."""
    search = selection.search_spectral(read_points(spark, data_dir), options)
    results = ResultFolder.at(spark, out_dir, "spectral_k_search")
    results.write_table("labels", search.labels)
    results.write_document("spectral_affinity", search.describe())
    labels = search.frame.select(
        "customer_id", posexplode("labels").alias("place", "cluster")
    )
    # The score table has one row per K, so it is small enough to broadcast.
    scored_df = labels.withColumn("k", col("place") + options.ks[0]).join(
        broadcast(search.score_table()), "k"
    )
    gamma = lit(search.settings["gamma"]).alias("gamma")
    return scored_df.select(
        "k", "customer_id", "cluster", gamma, "silhouette", "chosen"
    )


def density_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ClusterOptions = DENSITY,
) -> DataFrame:
    """Write each customer's density-based cluster, before and after assigning noise points to the nearest cluster."""
    clustering = selection.find_dense_groups(read_points(spark, data_dir), options)
    results = ResultFolder.at(spark, out_dir, "density_clusters")
    labels = results.write_table(
        "labels", clustering.frame.select("customer_id", "density_cluster", "cluster")
    )
    results.write_document("clustering", clustering.settings)
    return labels


def density_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finer-grained density clusters and noise, projected onto two principal components for exploration."""
    projected_df = selection.explore_density(read_points(spark, data_dir))
    return projected_df.select("customer_id", "label", "x", "y", "persona")


def density_membership_strength(
    spark: SparkSession, data_dir: str, options: ClusterOptions = DENSITY
) -> DataFrame:
    """Return each customer's density-based cluster and membership strength: 1 at the cluster core, 0 for noise."""
    points = read_points(spark, data_dir)
    labels = density_labels(
        points, options.min_cluster_size, options.min_samples, options.density_metric
    )
    return labels.withColumnRenamed("density_cluster", "cluster")
