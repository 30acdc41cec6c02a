"""Tests for the k-means variants against an independent reference implementation."""

from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortforge.config import ClusterOptions
from cohortforge.functions import arrays
from cohortforge.functions.arrays import find_nearest_centres
from cohortforge.models import kmeans, minibatch
from cohortforge.models.kmeans import (
    evaluate_restarts,
    run_restarts_to_convergence,
    fit_kmeans,
)
from cohortforge.models.starts import Tally
from cohortforge.plans import clustering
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

_GRID_POINTS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=12
)


@given(_GRID_POINTS, _GRID_POINTS, st.sampled_from([0, 1e3, 1e9]))
@settings(database=None, deadline=None)
def test_ties_resolve_to_first_centre_at_any_offset(vectors, centres, shift):
    vectors = np.array(vectors, float) + shift
    centres = np.array(centres, float) + shift
    assert (
        find_nearest_centres(vectors, centres)[0].tolist()
        == brute_force.nearest_centres(vectors, centres)[0].tolist()
    )


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_kmeans_quality_matches_reference_fit(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    _, vectors, _ = load_valid_vectors(input_dir)
    result = collect_columns(clustering.kmeans_clusters(spark, input_dir))
    brute_force.assert_good_kmeans(vectors, result["cluster"], k=5)
    means = brute_force.cluster_means(vectors, result["cluster"])
    assert result["distance"] == pytest.approx(
        np.linalg.norm(vectors - means[result["cluster"]], axis=1), abs=1e-9
    )


def test_best_restart_is_selected_after_convergence(spark):
    vectors = np.random.default_rng(0).normal(np.repeat([0, 11, 20], 200), 1)[:, None]
    points = make_points(spark, vectors)
    initial_centres = {2: np.array([[[5.0], [20.0]], [[-3.0], [-2.0]]])}
    initial = evaluate_restarts(points, initial_centres)[2]
    converged = run_restarts_to_convergence(
        points, initial_centres, ClusterOptions(tolerance=0.0)
    )[2]
    assert (initial.best, converged.best) == (0, 1)
    for centres, means, sse in zip(
        initial_centres[2], converged.means, converged.errors
    ):
        expected_sse, _, expected_means = brute_force.lloyd_kmeans(vectors, centres)
        assert (sse, means) == (
            pytest.approx(expected_sse),
            pytest.approx(expected_means),
        )


def test_fit_with_empty_cluster_is_never_selected(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, shopper_vectors=vector_rows(np.repeat(make_blobs([2])[0], 20, axis=0))
    )
    with pytest.raises(ValueError, match="too few customers differ"):
        clustering.kmeans_sample_search_refit(
            spark, input_dir, options=ClusterOptions(kmax=4)
        )
    result = collect_columns(
        clustering.kmeans_sample_search_refit(
            spark, input_dir, options=ClusterOptions(kmin=2, kmax=3)
        )
    )
    assert np.bincount(result["cluster"]).tolist() == [20, 20]


def test_minibatch_recovers_clusters_across_partition_groups(spark, monkeypatch):
    monkeypatch.setattr(minibatch, "PARTITIONS_PER_JOB", 2)
    vectors, true_labels = make_blobs([1500, 1000, 700])
    points = make_points(spark, vectors)
    assert [partition_group.count() for partition_group in points.portions(2)] == [
        2
    ] * 4
    fit = minibatch.fit_minibatch(points, [3], ClusterOptions(starts=4, batch_size=64))[
        3
    ]
    assert brute_force.adjusted_rand_index(fit.labels(vectors), true_labels) == 1


def test_single_outlier_gets_its_own_cluster(spark):
    vectors = np.vstack([make_blobs([15_000, 15_000], width=4)[0], [[900.0] * 4]])
    assert (
        fit_kmeans(make_points(spark, vectors), [3], ClusterOptions(starts=8))[3].sizes[
            -1
        ]
        == 1
    )


def test_single_near_duplicate_vector_fills_last_cluster(spark):
    vectors = [[0.0]] * 30_000 + [[10.0]] * 30_000 + [[0.001]]
    fit = fit_kmeans(make_points(spark, vectors), [3], ClusterOptions(starts=1))[3]
    assert fit.sizes.tolist() == [30_000, 30_000, 1]


@pytest.mark.parametrize(
    "job", [clustering.kmeans_clusters, clustering.minibatch_kmeans_centres]
)
def test_raises_on_too_few_distinct_vectors(spark, tmp_path, job):
    input_dir = write_tables(
        tmp_path, shopper_vectors=vector_rows(np.repeat(make_blobs([4])[0], 30, axis=0))
    )
    with pytest.raises(ValueError, match="5 distinct vectors"):
        job(spark, input_dir)


def test_k_search_raises_on_identical_vectors(spark, tmp_path):
    with pytest.raises(ValueError, match="no K has a silhouette"):
        clustering.kmeans_k_search(
            spark,
            write_tables(tmp_path, shopper_vectors=vector_rows([[0.3] * 20] * 40)),
        )


def test_minibatch_sizes_sse_and_labels_match_centres(spark, data_dir, out_dir):
    _, vectors, _ = load_valid_vectors(data_dir)
    result = collect_columns(
        clustering.minibatch_kmeans_centres(spark, data_dir, out_dir), "cluster"
    )
    labels, sq_distances = brute_force.nearest_centres(vectors, result["centre"])
    assert result["customers"].tolist() == np.bincount(labels).tolist()
    assert result["sse"] == pytest.approx(np.bincount(labels, sq_distances))
    assert sq_distances.sum() <= 1.1 * brute_force.kmeans(vectors, 5)[0]
    assert (
        collect_columns(ResultFolder(spark, out_dir).read_table("labels"))[
            "cluster"
        ].tolist()
        == labels.tolist()
    )


def test_k_search_scores_every_k_and_writes_best_labels(spark, odd_dir, out_dir):
    _, vectors, _ = load_valid_vectors(odd_dir)
    distances = brute_force.euclidean_matrix(vectors)
    rows = clustering.kmeans_k_search(spark, odd_dir, out_dir).collect()
    assert (
        [len(row.centres) for row in rows] == [row.k for row in rows] == [4, 5, 6, 7, 8]
    )
    for row in rows:
        labels, sq_distances = brute_force.nearest_centres(vectors, row.centres)
        assert row.sse == pytest.approx(sq_distances.sum())
        assert row.sse <= 1.05 * brute_force.kmeans(vectors, row.k)[0]
        assert row.silhouette == pytest.approx(
            brute_force.mean_silhouette(distances, labels)
        )
        assert row.chosen == (
            row is max(rows, key=lambda candidate: candidate.silhouette)
        )
        if row.chosen:
            assert (
                collect_columns(ResultFolder(spark, out_dir).read_table("labels"))[
                    "cluster"
                ].tolist()
                == labels.tolist()
            )
    assert rows == clustering.kmeans_k_search(spark, odd_dir).collect()


def test_k_selected_on_sample_is_refitted_on_full_dataset(spark, tmp_path, out_dir):
    vectors, true_labels = make_blobs([700, 500, 400, 200])
    input_dir = write_tables(tmp_path, shopper_vectors=vector_rows(vectors))
    result = collect_columns(
        clustering.kmeans_sample_search_refit(
            spark, input_dir, out_dir, sample_size=300
        )
    )
    assert result["in_sample"].sum() == 300
    assert brute_force.adjusted_rand_index(result["cluster"], true_labels) == 1
    assert (
        len(ResultFolder(spark, out_dir).read_document("sample_search")["scores"]) == 6
    )


def test_warm_start_matches_lloyd_kmeans(spark, odd_dir):
    _, vectors, personas = load_valid_vectors(odd_dir)
    persona_ids = np.array(sorted(set(personas) - {None, -1}))
    _, labels, centres = brute_force.lloyd_kmeans(
        vectors, [vectors[personas == persona].mean(axis=0) for persona in persona_ids]
    )
    result = collect_columns(clustering.kmeans_warm_start(spark, odd_dir))
    assert result["cluster"].tolist() == persona_ids[labels].tolist()
    assert result["distance"] == pytest.approx(
        np.linalg.norm(vectors - centres[labels], axis=1), abs=1e-9
    )


def test_no_clusters_are_assigned_without_personas(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, shopper_vectors=vector_rows(make_blobs([2])[0], [None, -1])
    )
    assert clustering.kmeans_warm_start(spark, input_dir).isEmpty()
    assert [
        row[1:]
        for row in clustering.assign_noise_to_nearest(spark, input_dir).collect()
    ] == [(-1, False, None)] * 2


@pytest.mark.parametrize(
    "scale, shift", [(1, 0), (1, 1e9), (2.0**300, 0), (2.0**-300, 0)]
)
def test_only_near_ties_use_double_precision_with_many_centres(
    monkeypatch, scale, shift
):
    rng = np.random.default_rng(0)
    recomputed_counts = []
    original_fn = arrays.distance_chunks
    centres = rng.integers(-99, 99, (300, 5)).astype(float)
    centres[200:210], centres[210:220] = centres[:10], centres[10:20] + 2.0**-20
    vectors, centres = (
        shift + scale * matrix
        for matrix in (rng.integers(-99, 99, (1000, 5)) + 0.0, centres)
    )
    monkeypatch.setattr(
        arrays,
        "distance_chunks",
        lambda left, right: recomputed_counts.append(len(left))
        or original_fn(left, right),
    )
    assert (
        find_nearest_centres(vectors, centres)[0].tolist()
        == brute_force.nearest_centres(vectors, centres)[0].tolist()
    )
    assert 0 < sum(recomputed_counts) < 150


@pytest.mark.parametrize(
    "scale, shift, remote",
    [(1, 0, 9), (1, 1e6, 9), (1e-80, 0, 9), (1e80, 0, 9), (1, 0, 1e25)],
)
def test_single_precision_preserves_cluster_assignments(scale, shift, remote):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 5))
    initial_centres = rng.normal(size=(20, 3, 5))
    vectors[:2000, 0] *= 1e-7
    initial_centres[0], initial_centres[1, 2] = (
        np.outer([-1, 1, remote], np.eye(5)[0]),
        initial_centres[1, 0],
    )
    vectors = shift + scale * vectors
    initial_centres = shift + scale * initial_centres
    for centres, totals, sse in zip(
        initial_centres, *Tally(vectors).sums(initial_centres, np.full(5, shift))
    ):
        sq_distances = arrays.squared_norms(vectors[:, None] - centres)
        labels = sq_distances.argmin(axis=1)
        assert totals[:, -1].tolist() == np.bincount(labels, minlength=3).tolist()
        assert totals[:, :-1] / scale == pytest.approx(
            arrays.sum_by_label(labels, vectors - shift, 3) / scale, abs=1e-8
        )
        assert sse / scale**2 == pytest.approx(
            sq_distances.min(axis=1).sum() / scale**2, rel=1e-10
        )


def test_block_is_preprocessed_once_per_pass_for_all_k(monkeypatch):
    vectors, block_sizes = make_blobs([60, 60])[0], []
    monkeypatch.setattr(
        kmeans, "Tally", lambda block: block_sizes.append(len(block)) or Tally(block)
    )
    points_stub = SimpleNamespace(total=lambda kernel: kernel(vectors))
    result = evaluate_restarts(points_stub, {k: vectors[None, :k] for k in (3, 4, 5)})
    assert (list(result), block_sizes) == ([3, 4, 5], [120])
