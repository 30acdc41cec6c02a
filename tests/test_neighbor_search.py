"""Tests for the neighbour search's shuffle volume and the correctness of its candidate pruning."""

import numpy as np
import pytest

from cohortforge.functions.metrics import Metric
from cohortforge.operators import cells, neighbors, screening
from cohortforge.operators.cells import build_search_space
from cohortforge.operators.screening import Region, CandidateFilter
from tests import brute_force
from tests.builders import collect_columns, customer_ids, make_points


@pytest.mark.parametrize("fewest_regions", [2, 64])
def test_each_point_is_shuffled_once_regardless_of_shard_fanout(
    spark, monkeypatch, dealt_rows, fewest_regions
):
    monkeypatch.setattr(screening, "FEWEST_REGIONS", fewest_regions)
    vectors = np.random.default_rng(0).normal(size=(1700, 20))
    result = collect_columns(
        neighbors.find_nearest_neighbors(make_points(spark, vectors), "euclidean", 9),
        "customer_id",
        "rank",
    )
    assert dealt_rows == [len(vectors)]
    expected_indices = brute_force.neighbor_order(
        brute_force.euclidean_matrix(vectors)
    )[:, :9]
    assert (
        result["neighbor_id"].tolist()
        == np.array(customer_ids(len(vectors)))[expected_indices].ravel().tolist()
    )


@pytest.mark.parametrize("scale, shift", [(1, 0), (1e-6, 1e3), (1e100, 0), (1e-100, 0)])
def test_candidate_filter_keeps_boundary_pairs_with_few_false_positives(scale, shift):
    point_sets = shift + scale * np.random.default_rng(1).normal(size=(2, 300, 6))
    patches = [slice(start, start + 3) for start in range(0, 300, 3)]
    query_region, target_region = (
        Region(None, vectors, patches, vectors.reshape(100, 3, 6).mean(axis=1))
        for vectors in point_sets
    )
    sq_distances = ((point_sets[0][:, None] - point_sets[1]) ** 2).sum(axis=2)
    sq_radii = np.sort(sq_distances)[:, 4]
    candidate_filter = CandidateFilter(query_region, sq_radii, 20 * scale)
    is_candidate = np.zeros(sq_distances.shape, bool)
    for patch, query_indices in candidate_filter.callers(target_region):
        for query_idx, target_idx in candidate_filter.hits(
            query_indices, target_region.vectors[patch]
        ):
            is_candidate[query_idx, patch.start + target_idx] = True
    assert is_candidate[sq_distances <= sq_radii[:, None]].all()
    assert is_candidate.sum() < 1.1 * 5 * len(sq_radii)


def test_distant_patch_is_pruned_before_projection(monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(60, 6))
    patches = [slice(0, 20), slice(20, 60)]
    vectors[20:] += 100
    target_region = Region(
        None,
        vectors,
        patches,
        np.array([vectors[patch].mean(axis=0) for patch in patches]),
    )
    candidate_filter = CandidateFilter(
        Region(None, vectors[:20], patches[:1], target_region.means[:1]),
        np.ones(20),
        500,
    )
    projected_counts = []
    original_fn = candidate_filter._placed
    monkeypatch.setattr(
        candidate_filter,
        "_placed",
        lambda batch: projected_counts.append(len(batch)) or original_fn(batch),
    )
    assert [
        (patch, len(query_indices))
        for patch, query_indices in candidate_filter.callers(target_region)
    ] == [(patches[0], 20)]
    assert projected_counts == [20]


def test_few_duplicates_get_neighbors_without_extra_checkpoint(spark, checkpoints):
    vectors = np.vstack(
        [np.ones((20, 4)), np.random.default_rng(3).normal(size=(60, 4))]
    )
    space = build_search_space(make_points(spark, vectors), Metric("euclidean"), 3)
    neighbors_df = neighbors.find_member_neighbors(space)
    checkpoints_before = checkpoints()
    result = collect_columns(
        space.with_copies(neighbors_df).select("customer_id", "neighbors.distance")
    )
    assert checkpoints() <= checkpoints_before
    assert result["distance"] == pytest.approx(
        np.sort(brute_force.euclidean_matrix(vectors))[:, 1:4]
    )
