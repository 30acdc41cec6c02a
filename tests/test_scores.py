"""Tests for silhouette and agreement scores against brute-force reference implementations."""

import numpy as np
import pytest

from cohortforge.operators import silhouette
from cohortforge.operators.silhouette import mean_silhouette
from tests import brute_force
from tests.builders import make_blobs, make_points, write_tables


@pytest.mark.parametrize("count", [900, 4500])
def test_exact_and_estimate_modes_report_sample_size_and_standard_error(spark, count):
    vectors, labels = make_blobs([count // 3] * 3, width=4)
    label_expr = f"int(int(substr(customer_id, 2)) DIV {count // 3}) AS label"
    labelled_df = make_points(spark, vectors).frame.selectExpr("*", label_expr)
    expected = brute_force.mean_silhouette(
        brute_force.euclidean_matrix(vectors), labels
    )
    assert mean_silhouette(labelled_df, "label", count, "exact", 1) == (
        pytest.approx(expected),
        count,
        0,
    )
    estimate = mean_silhouette(labelled_df, "label", count, "estimate", 1)
    assert (
        (estimate.scored_customers < count)
        == (estimate.standard_error > 0)
        == (count == 4500)
    )
    assert (
        abs(estimate.silhouette - expected) <= 4 * estimate.standard_error + 1e-9 < 0.02
    )


def test_mean_silhouette_packs_customers_once_across_samples_and_releases_checkpoints(
    spark, monkeypatch, checkpoints
):
    labelled_df = spark.range(300).selectExpr(
        "string(id) AS customer_id", "array(sqrt(id)) AS vector", "int(id % 3) AS g"
    )
    packer_names = []
    original_fn = silhouette.pack_parts
    monkeypatch.setattr(silhouette, "FEWEST_SCORED", 20)
    monkeypatch.setattr(silhouette, "STANDARD_ERROR", 1e-9)
    monkeypatch.setattr(
        silhouette,
        "pack_parts",
        lambda *args: packer_names.append(args[-1].__name__) or original_fn(*args),
    )
    result = silhouette.mean_silhouette(labelled_df, "g", 300, "estimate", 0)
    assert sorted(packer_names) == ["_block", "_strip", "_strip"]
    assert not checkpoints()
    distances = brute_force.euclidean_matrix(np.sqrt(np.arange(300))[:, None])
    assert result.silhouette == pytest.approx(
        brute_force.mean_silhouette(distances, np.arange(300) % 3), abs=1e-9
    )
