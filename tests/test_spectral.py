"""Tests for spectral clustering against an exact eigendecomposition of the full affinity matrix."""

import math

import numpy as np
import pytest

from cohortforge.config import ClusterOptions
from cohortforge.models.kmeans import fit_kmeans
from cohortforge.models.selection import search_spectral
from cohortforge.plans import clustering
from cohortforge.plans.preparation_sql import DEFAULT_FEATURES
from cohortforge.sources.results import ResultFolder
from tests import brute_force
from tests.builders import (
    make_blobs,
    collect_columns,
    make_points,
    load_valid_vectors,
    vector_rows,
    write_tables,
)
from tests.sql_support import feature_matrix

parametrize_solvers = pytest.mark.parametrize("solver", ["exact", "landmarks"])


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_spectral_clusters_match_exact_method(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result = collect_columns(clustering.spectral_clusters(spark, input_dir))
    exact_labels = brute_force.spectral_labels(
        brute_force.euclidean_matrix(load_valid_vectors(input_dir)[1]),
        result["gamma"][0],
        5,
    )
    assert brute_force.adjusted_rand_index(result["cluster"], exact_labels) >= 0.9


@pytest.mark.parametrize("source", ["vectors", "odd vectors", "scaled features"])
def test_k_search_matches_exact_method_for_every_k(spark, data_dir, odd_dir, source):
    if source == "scaled features":
        vectors = brute_force.standardise(feature_matrix(data_dir, DEFAULT_FEATURES))
    else:
        vectors = load_valid_vectors(data_dir if source == "vectors" else odd_dir)[1]
    result = search_spectral(make_points(spark, vectors), ClusterOptions("spectral"))
    assert result.describe()["converged"] and result.describe()["residual"] <= 1e-5
    exact_embedding = brute_force.spectral_coordinates(
        brute_force.euclidean_matrix(vectors), result.settings["gamma"], 8
    )
    # At larger k, k-means has many near-equal local optima, so labels are only comparable with the same initialisation.
    fits = fit_kmeans(
        make_points(spark, exact_embedding),
        range(3, 9),
        ClusterOptions(starts=20, tolerance=0.0),
        nested=True,
    )
    for (k, fit), labels in zip(
        fits.items(), collect_columns(result.frame)["labels"].T, strict=True
    ):
        assert (
            brute_force.adjusted_rand_index(labels, fit.labels(exact_embedding)) >= 0.9
        ), k
        brute_force.assert_good_kmeans(exact_embedding[:, :k], labels, k)


def test_spectral_k_range_override_applies_only_to_spectral():
    assert ClusterOptions("spectral", spectral_kmin=5).ks == range(5, 9)
    assert ClusterOptions("spectral", spectral_kmin=9, spectral_kmax=10).ks == range(
        9, 11
    )
    assert ClusterOptions("kmeans", spectral_kmin=5).ks == range(3, 9)


def test_k_search_reports_every_k(spark, tiny_dir, out_dir):
    distances = brute_force.euclidean_matrix(load_valid_vectors(tiny_dir)[1])
    result = collect_columns(
        clustering.spectral_k_search(spark, tiny_dir, out_dir), "k", "customer_id"
    )
    labels_by_k = result["cluster"].reshape(6, -1)
    scores = result["silhouette"].reshape(6, -1)[:, 0]
    assert scores == pytest.approx(
        [brute_force.mean_silhouette(distances, labels) for labels in labels_by_k]
    )
    best_k = 3 + scores.argmax()
    assert result["chosen"].tolist() == (result["k"] == best_k).tolist()
    exact_labels = brute_force.spectral_labels(distances, result["gamma"][0], best_k)
    assert brute_force.adjusted_rand_index(labels_by_k[best_k - 3], exact_labels) >= 0.9
    assert (
        ResultFolder(spark, out_dir).read_document("spectral_affinity")["gamma"]
        == result["gamma"][0]
    )


def test_raises_on_too_few_points(spark, tmp_path):
    with pytest.raises(ValueError, match="at least 6 customers"):
        clustering.spectral_clusters(
            spark,
            write_tables(tmp_path, shopper_vectors=vector_rows(make_blobs([5])[0])),
        )
