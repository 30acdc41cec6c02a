"""Model selection for segmentation: fit the configured algorithm for each K, score the fits and select the best."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortforge.config import ClusterOptions
from cohortforge.models import spectral
from cohortforge.models.density import density_labels
from cohortforge.models.kmeans import fit_kmeans
from cohortforge.models.minibatch import fit_minibatch
from cohortforge.models.mixture import Mixture, fit_mixtures
from cohortforge.models.pca import project_to_2d
from cohortforge.operators.centres import CentresFit, fill_labels
from cohortforge.operators.points import Points
from cohortforge.operators.silhouette import mean_silhouettes
from cohortforge.session import materialize, create_local_df

EXPLORATION_CLUSTER_SIZE = 20

Scores = Mapping[int, Mapping[str, float | None]]
_SCORE_TYPES = {"scored_customers": "bigint", "converged": "boolean"}


@dataclass(frozen=True)
class Segmentation:
    """``frame`` is the points DataFrame with each customer's ``cluster``. ``scores`` and ``models`` are keyed by K."""

    frame: DataFrame
    settings: dict
    best_k: int | None = None
    scores: Scores = field(default_factory=dict)
    models: Mapping[int, CentresFit | Mixture] = field(default_factory=dict)

    @property
    def labels(self) -> DataFrame:
        return self.frame.select("customer_id", "cluster")

    def score_table(self) -> DataFrame:
        """Return one row per K with its scores and a ``chosen`` flag."""
        score_schema = "".join(
            f"{name} {_SCORE_TYPES.get(name, 'double')}, "
            for name in self.scores[self.best_k]
        )
        rows = (
            (k, *scores.values(), k == self.best_k) for k, scores in self.scores.items()
        )
        return create_local_df(
            self.frame.sparkSession, rows, f"k int, {score_schema}chosen boolean"
        ).coalesce(1)

    def outcome(self, k: int, *score_names: str) -> tuple:
        """Return the requested scores for one K, followed by whether it was chosen."""
        return *(self.scores[k][name] for name in score_names), k == self.best_k

    def describe(self) -> dict:
        return self.settings | {
            "best_k": self.best_k,
            "scores": [{"k": k, **s} for k, s in self.scores.items()],
        }


def _predict_labels(
    points: Points, models: Iterable[CentresFit | Mixture]
) -> DataFrame:
    models = list(models)

    def predict_batch(vectors: np.ndarray) -> dict:
        return {"labels": np.column_stack([model.labels(vectors) for model in models])}

    return materialize(points.extend(predict_batch, "labels array<int>"))


def _compute_silhouette_scores(
    labelled_df: DataFrame, n_points: int, ks: Iterable[int], options: ClusterOptions
) -> Scores:
    silhouettes = mean_silhouettes(
        labelled_df, n_points, options.silhouette, options.seed
    )
    return {k: silhouettes[i]._asdict() for i, k in enumerate(ks)}


def best_by_silhouette(scores: Scores) -> int:
    """Return the K with the highest silhouette score, breaking ties by the smallest K."""
    scored_ks = [k for k in sorted(scores) if scores[k]["silhouette"] is not None]
    if not scored_ks:
        raise ValueError(
            "no K has a silhouette: too few customers differ from each other"
        )
    return max(scored_ks, key=lambda k: scores[k]["silhouette"])


def fit_centres(
    points: Points, ks: Iterable[int], options: ClusterOptions
) -> dict[int, CentresFit]:
    """Fit full-batch or mini-batch k-means for each K."""
    fit_fn = fit_minibatch if options.algorithm == "minibatch" else fit_kmeans
    return fit_fn(points, ks, options)


def score_centres(
    points: Points, fits: Mapping[int, CentresFit], options: ClusterOptions
) -> Scores:
    """Return the SSE and silhouette score of each fit."""
    silhouettes = _compute_silhouette_scores(
        _predict_labels(points, fits.values()), points.count, fits, options
    )
    return {k: {"sse": fit.sse, **silhouettes[k]} for k, fit in fits.items()}


def best_k_without_empty_clusters(
    fits: Mapping[int, CentresFit], scores: Scores
) -> int:
    """Return the K with the highest silhouette score among fits with no empty clusters."""
    return best_by_silhouette(
        {k: scores[k] for k, fit in fits.items() if fit.sizes.all()}
    )


def choose_centres(
    points: Points,
    fits: Mapping[int, CentresFit],
    scores: Scores,
    options: ClusterOptions,
) -> Segmentation:
    k = best_k_without_empty_clusters(fits, scores)
    best_fit = fits[k]
    labelled_df = points.extend(
        lambda vectors: {"cluster": best_fit.labels(vectors)}, "cluster int"
    )
    settings = {"algorithm": options.algorithm, "silhouette_mode": options.silhouette}
    return Segmentation(materialize(labelled_df), settings, k, scores, fits)


def search_centres(points: Points, options: ClusterOptions) -> Segmentation:
    """Select the k-means fit with the highest silhouette score."""
    fits = fit_centres(points, options.ks, options)
    return choose_centres(points, fits, score_centres(points, fits, options), options)


def mixture_memberships(points: Points, mixture: Mixture) -> DataFrame:
    """Add ``memberships`` (component posteriors) and ``cluster`` (the most likely one) to the points DataFrame."""

    def predict_batch(vectors: np.ndarray) -> dict:
        memberships, _ = mixture.posteriors(vectors)
        return {"cluster": memberships.argmax(axis=1), "memberships": memberships}

    return points.extend(predict_batch, "cluster int, memberships array<double>")


def component_weights(spark: SparkSession, mixture: Mixture) -> DataFrame:
    return create_local_df(
        spark, enumerate(mixture.weights), "component int, weight double"
    ).coalesce(1)


def search_mixtures(points: Points, options: ClusterOptions) -> Segmentation:
    """Select the mixture by lowest BIC or highest silhouette score, using the smallest K if no silhouette is defined."""
    fits = fit_mixtures(points, options.ks, options)
    settings = {"algorithm": "mixture", "criterion": options.mixture_criterion}
    scores = {
        k: {
            "log_likelihood": fit.log_likelihood,
            "bic": fit.bic(points.count),
            "converged": fit.converged,
        }
        for k, fit in fits.items()
    }
    if options.mixture_criterion == "bic":
        best_k = min(scores, key=lambda k: scores[k]["bic"])
    else:
        silhouettes = _compute_silhouette_scores(
            _predict_labels(points, fits.values()), points.count, fits, options
        )
        settings["silhouette_mode"] = options.silhouette
        scores = {k: scores[k] | silhouettes[k] for k in fits}
        all_unscored = all(score["silhouette"] is None for score in scores.values())
        best_k = options.kmin if all_unscored else best_by_silhouette(scores)
    best_fit = fits[best_k]
    settings["weights"] = best_fit.weights.tolist()
    return Segmentation(
        materialize(mixture_memberships(points, best_fit)),
        settings,
        best_k,
        scores,
        fits,
    )


def spectral_gamma(points: Points, options: ClusterOptions) -> float:
    return options.spectral_gamma or spectral.automatic_gamma(
        spectral.median_distance(points, options.seed)
    )


def search_spectral(points: Points, options: ClusterOptions) -> Segmentation:
    """Select the spectral clustering with the highest silhouette score. Its frame retains ``labels`` for every K."""
    gamma = spectral_gamma(points, options)
    labelled_df, report = spectral.spectral_labellings(
        points, options.ks, gamma, options
    )
    labelled_df = materialize(labelled_df)
    scores = _compute_silhouette_scores(labelled_df, points.count, options.ks, options)
    k = best_by_silhouette(scores)
    clustered_df = labelled_df.withColumn("cluster", col("labels")[options.ks.index(k)])
    settings = {
        "algorithm": "spectral",
        "gamma": gamma,
        **report,
        "silhouette_mode": options.silhouette,
    }
    return Segmentation(clustered_df, settings, k, scores)


def find_dense_groups(points: Points, options: ClusterOptions) -> Segmentation:
    """Run density-based clustering. Unless ``keep_noise`` is set, assign noise points to the nearest cluster mean."""
    settings = {
        "min_cluster_size": options.min_cluster_size,
        "min_samples": options.min_samples,
        "metric": options.density_metric,
    }
    density_df = materialize(
        points.frame.join(density_labels(points, **settings), "customer_id")
    )
    if options.keep_noise:
        labelled_df = density_df.withColumn("cluster", col("density_cluster"))
    else:
        labelled_df = materialize(
            fill_labels(density_df, "density_cluster", points.width)
        )
    return Segmentation(labelled_df, {"algorithm": "density", **settings})


def explore_density(points: Points) -> DataFrame:
    """Add a finer-grained density cluster ``label`` and ``x``/``y`` plot coordinates to the points DataFrame."""
    labels_df = density_labels(
        points, EXPLORATION_CLUSTER_SIZE, ClusterOptions.min_samples
    )
    return project_to_2d(points).join(
        labels_df.selectExpr("customer_id", "density_cluster AS label"), "customer_id"
    )


def segment(points: Points, options: ClusterOptions) -> Segmentation:
    """Segment the points using ``options.algorithm``."""
    search_by_algorithm = {
        "kmeans": search_centres,
        "minibatch": search_centres,
        "mixture": search_mixtures,
        "spectral": search_spectral,
        "density": find_dense_groups,
    }
    return search_by_algorithm[options.algorithm](points, options)
