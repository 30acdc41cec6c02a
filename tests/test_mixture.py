"""Tests for Gaussian mixtures against a reference expectation-maximisation (EM) implementation."""

import math
from types import SimpleNamespace

import numpy as np
import pytest

from cohortforge.models import mixture
from cohortforge.plans import clustering
from cohortforge.sources.results import ResultFolder
from tests import brute_force
from tests.builders import (
    make_blobs,
    collect_columns,
    load_valid_vectors,
    vector_rows,
    write_tables,
)


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_components_form_converged_mixture(spark, request, out_dir, tables):
    input_dir = request.getfixturevalue(tables)
    _, vectors, _ = load_valid_vectors(input_dir)
    result = collect_columns(
        clustering.mixture_components(spark, input_dir, out_dir), "component"
    )
    posteriors, _ = brute_force.assert_converged_mixture(
        vectors, result["weight"], result["mean"], result["covariance"]
    )
    assert result["weight"] @ result["mean"] == pytest.approx(vectors.mean(axis=0))
    assert np.array_equal(result["covariance"], result["covariance"].transpose(0, 2, 1))
    assert (
        result["customers"].tolist()
        == np.bincount(posteriors.argmax(axis=1), minlength=5).tolist()
    )
    saved_labels = collect_columns(ResultFolder(spark, out_dir).read_table("labels"))
    assert saved_labels["cluster"].tolist() == posteriors.argmax(axis=1).tolist()


def test_bic_search_recovers_true_components(spark, tmp_path, out_dir):
    vectors, _ = make_blobs([500, 400, 400, 300, 300])
    input_dir = write_tables(tmp_path, shopper_vectors=vector_rows(vectors))
    rows = clustering.mixture_bic_search(spark, input_dir, out_dir).collect()
    assert [row.k for row in rows if row.chosen] == [5]
    for row in rows:
        _, log_likelihood = brute_force.assert_converged_mixture(
            vectors, row.weights, row.means, row.covariances
        )
        assert row.log_likelihood == pytest.approx(log_likelihood)
        assert row.bic == pytest.approx(
            -2 * log_likelihood + (231 * row.k - 1) * math.log(len(vectors))
        )
    weights = collect_columns(
        ResultFolder(spark, out_dir).read_table("mixture_components"), "weight"
    )["weight"]
    assert weights * len(vectors) == pytest.approx([300, 300, 400, 400, 500])


def test_diagonal_mixture_silhouette_uses_hard_labels(spark, odd_dir):
    _, vectors, _ = load_valid_vectors(odd_dir)
    distances = brute_force.euclidean_matrix(vectors)
    rows = clustering.mixture_silhouette_search(spark, odd_dir).collect()
    for row in rows:
        mixture_params = (
            row.weights,
            row.means,
            [np.diag(variances) for variances in row.variances],
        )
        posteriors, _ = brute_force.assert_converged_mixture(
            vectors, *mixture_params, diagonal=True
        )
        assert row.silhouette == pytest.approx(
            brute_force.mean_silhouette(distances, posteriors.argmax(axis=1))
        )
        assert row.chosen == (
            row is max(rows, key=lambda candidate: candidate.silhouette)
        )


def test_fits_five_points_with_duplicates(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, shopper_vectors=vector_rows(make_blobs([2])[0][[0, 0, 0, 1, 1]])
    )
    result = collect_columns(
        clustering.mixture_components(spark, input_dir), "component"
    )
    assert (result["weight"] > 0).all() and result["weight"].sum() == pytest.approx(1)
    assert (np.linalg.eigvalsh(result["covariance"]) > 0).all()


def test_raises_on_fewer_points_than_components(spark, tmp_path):
    with pytest.raises(ValueError, match="at least 5 customers"):
        clustering.mixture_components(
            spark,
            write_tables(tmp_path, shopper_vectors=vector_rows(make_blobs([4])[0])),
        )


@pytest.mark.parametrize("diagonal", [False, True])
def test_only_outliers_fall_back_to_per_component_moments(monkeypatch, diagonal):
    vectors = 1e6 + np.vstack(
        [make_blobs([700, 500], width=4, spread=1)[0], np.full((1, 4), 1e7)]
    )
    covariance = np.ones(4) if diagonal else np.eye(4) + 0.5
    initial_models = [
        mixture.Mixture(
            np.full(len(indices), 1 / len(indices)),
            vectors[indices],
            np.array([covariance] * len(indices)),
        )
        for indices in ([0, -1], [1, 800, -1])
    ]
    fallback_counts = []
    original_fn = mixture._moments
    monkeypatch.setattr(
        mixture,
        "_moments",
        lambda batch, *args: fallback_counts.append(len(batch))
        or original_fn(batch, *args),
    )
    em_results = mixture._run_em_iteration(
        SimpleNamespace(total=lambda kernel: kernel(vectors)), initial_models, 1e-6
    )
    assert fallback_counts == [1, 1]
    for model, (scored_model, updated_model) in zip(initial_models, em_results):
        posteriors, log_densities = model.posteriors(vectors)
        expected = mixture._m_step(
            model.means, *original_fn(vectors, posteriors, model.means, diagonal), 1e-6
        )
        assert scored_model.log_likelihood == pytest.approx(
            log_densities.sum(), rel=1e-12
        )
        for name in ("weights", "means", "covariances"):
            assert getattr(updated_model, name) == pytest.approx(
                getattr(expected, name), abs=1e-9
            )
