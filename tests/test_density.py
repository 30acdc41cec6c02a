"""Test the reachability tree and density clusters against Prim's algorithm and a full dendrogram traversal."""

import numpy as np
import pytest
from cohortforge.operators import centres
from cohortforge.plans import clustering
from cohortforge.plans.vectors_sql import FILLED_PERSONAS
from cohortforge.sources.results import ResultFolder
from tests import brute_force
from tests.builders import collect_columns, load_valid_vectors
from tests.sql_support import assert_matches_sql


def assert_minimum_spanning_tree(tree, ids, weights):
    a = np.searchsorted(ids, tree["customer_a"])
    b = np.searchsorted(ids, tree["customer_b"])
    assert (a < b).all()
    assert tree["weight"] == pytest.approx(weights[a, b], abs=1e-9)
    assert tree["weight"] == pytest.approx(
        [edge[0] for edge in brute_force.minimum_spanning_tree(weights)], abs=1e-9
    )
    components = np.arange(len(ids))
    for left, right in zip(a, b):
        components[components == components[left]] = components[right]
    assert len(set(components)) == 1


def test_centroids_are_searched_in_blocks_when_over_task_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(centres, "MOST_CENTRES", 2)
    assert_matches_sql(
        clustering.assign_noise_to_nearest(spark, odd_dir), odd_dir, FILLED_PERSONAS
    )


def test_noise_is_assigned_to_nearest_centroid(spark, odd_dir, out_dir):
    _, vectors, _ = load_valid_vectors(odd_dir)
    actual = collect_columns(clustering.density_clusters(spark, odd_dir, out_dir))
    is_clustered = actual["density_cluster"] >= 0
    labels = actual["density_cluster"]
    expected_labels = brute_force.density_labels(
        brute_force.euclidean_matrix(vectors), 30, 10
    )
    assert brute_force.adjusted_rand_index(labels, expected_labels) >= 0.95
    nearest_labels, _ = brute_force.nearest_centres(
        vectors, brute_force.cluster_means(vectors[is_clustered], labels[is_clustered])
    )
    assert not is_clustered.all()
    assert (
        actual["cluster"].tolist()
        == np.where(is_clustered, labels, nearest_labels).tolist()
    )
    assert (
        ResultFolder(spark, out_dir).read_document("clustering")["min_cluster_size"]
        == 30
    )


def test_density_exploration_projects_finer_clusters_onto_two_principal_components(
    spark, data_dir
):
    _, vectors, personas = load_valid_vectors(data_dir)
    actual = collect_columns(clustering.density_exploration(spark, data_dir))
    expected_labels = brute_force.density_labels(
        brute_force.euclidean_matrix(vectors), 20, 10
    )
    assert brute_force.adjusted_rand_index(actual["label"], expected_labels) >= 0.95
    assert actual["persona"].tolist() == personas.tolist()
    variances = np.linalg.eigvalsh(np.cov(vectors.T))[-2:]
    assert np.cov(actual["y"], actual["x"]) == pytest.approx(
        np.diag(variances), abs=1e-9
    )


def test_membership_strength_peaks_at_one_per_cluster_and_is_zero_for_noise(
    spark, tiny_dir
):
    actual = collect_columns(clustering.density_membership_strength(spark, tiny_dir))
    assert ((actual["strength"] == 0) == (actual["cluster"] == -1)).all()
    assert {
        actual["strength"][actual["cluster"] == label].max()
        for label in set(actual["cluster"]) - {-1}
    } == {1}
