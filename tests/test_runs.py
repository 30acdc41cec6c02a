"""End-to-end tests for recipes, published results, resumed runs and saved models."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from cohortforge.config import RECIPES, ClusterOptions, RunOptions
from cohortforge.plans import scoring
from cohortforge.plans.features_sql import MONTHLY_RFM_SNAPSHOTS
from cohortforge.plans.inputs import read_retail, retail_paths
from cohortforge.plans.preparation_sql import (
    DEFAULT_FEATURES,
    LOG_SMOOTHED_FEATURES,
    WEIGHTED_FEATURES,
)
from cohortforge.plans.resumable import Attempt
from cohortforge.sources.results import ResultFolder
from tests import brute_force
from tests.builders import (
    collect_columns,
    make_edge_case_deliveries,
    make_edge_case_retail_tables,
    write_tables,
)
from tests.sql_support import feature_matrix, run_sql


def assert_best_kmeans(vectors, labels, **bounds):
    brute_force.assert_good_kmeans(vectors, labels, labels.max() + 1, **bounds)
    distances = brute_force.euclidean_matrix(vectors)
    best_score = max(
        brute_force.mean_silhouette(distances, brute_force.kmeans(vectors, k)[1])
        for k in range(3, 9)
    )
    assert brute_force.mean_silhouette(distances, labels) >= best_score - 0.05


def assert_trustworthy_embedding(result, features):
    assert result["customer_id"].tolist() == features.index.tolist()
    assert result["monetary"] == pytest.approx(features["monetary"].to_numpy())
    distances = brute_force.cosine_matrix(brute_force.standardise(features))
    assert brute_force.trustworthiness(distances, result["embedding"]) >= 0.9


def test_resume_reuses_only_complete_fits_with_same_inputs_and_options(
    spark, tmp_path, out_dir
):
    tables = make_edge_case_retail_tables()
    input_dir = write_tables(tmp_path, **tables)
    results = ResultFolder(spark, out_dir)
    options = RunOptions(
        embedding=RECIPES["pca_mixture"].embedding, clustering=ClusterOptions(kmax=5)
    )

    def begin_attempt(options=options):
        return Attempt.begin(
            read_retail(spark, input_dir), retail_paths(input_dir), results, options
        )

    first_attempt = begin_attempt()
    first_attempt.step()
    assert results.latest_run() is None
    # Truncate one fit's metadata to simulate an interrupted write.
    corrupt_path = Path(first_attempt.work.path("meta/fit_4.json"))
    corrupt_path.write_text(corrupt_path.read_text()[:40])
    assert {k: fit["attempt"] for k, fit in begin_attempt().finish().items()} == {
        3: 1,
        4: 2,
        5: 1,
    }

    published_run = results.latest_run()
    begin_attempt().finish()
    assert results.latest_run() == published_run

    assert not begin_attempt(
        replace(options, clustering=ClusterOptions(kmax=5, seed=1))
    ).finished_fits()
    write_tables(tmp_path, **tables | {"invoices": tables["invoices"][1:]})
    assert not begin_attempt().finished_fits()


def test_new_customers_are_scored_with_model_fitted_on_existing_customers(
    spark, data_dir, out_dir
):
    features = feature_matrix(data_dir, DEFAULT_FEATURES)
    result = collect_columns(scoring.score_new_customers(spark, data_dir, out_dir))
    is_new = (features["tenure_days"] <= 90).to_numpy()
    assert is_new.any() and result["is_new"].tolist() == is_new.tolist()
    vectors = brute_force.standardise(features, by=features[~is_new])
    brute_force.assert_good_kmeans(vectors[~is_new], result["cluster"][~is_new], 5)
    means = brute_force.cluster_means(vectors[~is_new], result["cluster"][~is_new])
    assert (
        result["cluster"][is_new].tolist()
        == brute_force.nearest_centres(vectors[is_new], means)[0].tolist()
    )
    assert result["distance"] == pytest.approx(
        np.linalg.norm(vectors - means[result["cluster"]], axis=1), abs=1e-6
    )


def test_segment_migration_uses_clusters_from_earlier_snapshot(
    spark, tiny_dir, out_dir
):
    snapshots = (
        run_sql(tiny_dir, MONTHLY_RFM_SNAPSHOTS)
        .to_pandas()
        .set_index(["snapshot_date", "customer_id"])
    )
    log_features = np.log1p(
        snapshots[list(scoring.MIGRATION_FEATURES)].clip(lower=0)
    ).sort_index()
    earlier, later = (
        log_features.loc[snapshot_date]
        for snapshot_date in log_features.index.levels[0][[-7, -1]]
    )
    result = collect_columns(scoring.segment_migration(spark, tiny_dir, out_dir))
    in_earlier_snapshot = later.index.isin(earlier.index)
    assert [
        cluster is not None for cluster in result["earlier_cluster"]
    ] == in_earlier_snapshot.tolist()
    vectors = brute_force.standardise(earlier)
    labels = result["earlier_cluster"][in_earlier_snapshot].astype(int)
    brute_force.assert_good_kmeans(vectors, labels, 5)
    means = brute_force.cluster_means(vectors, labels)
    expected, _ = brute_force.nearest_centres(
        brute_force.standardise(later, by=earlier), means
    )
    assert result["later_cluster"].tolist() == expected.tolist()
    assert sum(
        row.customers
        for row in ResultFolder(spark, out_dir).read_table("migration").collect()
    ) == len(later)
