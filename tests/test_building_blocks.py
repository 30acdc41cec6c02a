"""Tests for joins, ordering, task helpers and the shared directory."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc

from cohortforge import session
from cohortforge.operators.ordering import grouped_quantiles
from cohortforge.operators.points import Points, uniform_sample
from cohortforge.operators.tasks import map_streamed_cogroups, reduce_partitions
from cohortforge.plans import cleaning, features
from cohortforge.sources.deliveries import read_lines
from tests.builders import make_blobs, collect_columns, make_points


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_grouped_quantiles_across_partitions(spark):
    values_df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, 0, id % 7) AS key", "double(hash(id) % 400) AS value"
    )
    probabilities = [0, 0.1, 0.5, 0.985, 1]
    actual = dict(
        grouped_quantiles(
            values_df, "key", "value", probabilities, most_distinct=10**9
        ).collect()
    )
    columns = collect_columns(values_df, "key")
    assert len(actual) == 7
    for key, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.quantile(columns["value"][columns["key"] == key], probabilities)
        )


def test_cogroup_loads_full_build_side_before_streaming(spark):
    build_df = spark.range(25_000).selectExpr("int(id % 2) AS room", "id AS host")
    stream_df = spark.range(75_000).selectExpr(
        "int(id % 3) AS room", "string(id) AS guest"
    )

    def count_rows(build_table, stream_batches):
        yield {
            "hosts": build_table.num_rows,
            "guests": sum(batch.num_rows for batch in stream_batches),
        }

    assert (
        map_streamed_cogroups(
            build_df, stream_df, "room", 3, count_rows, "hosts int, guests int"
        ).collect()
        == [(12_500, 25_000)] * 2
    )


def test_point_samples_and_moments_are_independent_of_input_order(spark):
    points = make_points(spark, make_blobs([900, 900])[0])
    shuffled = Points.of(
        points.frame.repartition(3).sortWithinPartitions(desc("customer_id")),
        points.width,
    )
    assert np.array_equal(points.sample(40, 1), shuffled.sample(40, 1))
    assert np.array_equal(points.moments[1], shuffled.moments[1])
    assert not np.array_equal(points.sample(40, 1), points.sample(40, 2))


def test_task_retry_does_not_change_sums_or_samples(spark):
    points = make_points(spark, make_blobs([500])[0])

    def fail_once_then_return_ones(vectors):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up executor failure")
        return np.ones(len(vectors))

    assert points.total(
        lambda vectors: (fail_once_then_return_ones(vectors).sum(),)
    ) == (500,)
    assert np.array_equal(
        points.sample(30, 5, weight=fail_once_then_return_ones), points.sample(30, 5)
    )


def test_uniform_sample_returns_exact_requested_size(spark):
    customers_df = spark.range(20_000).selectExpr("string(id) AS customer_id", "id")
    sampled_ids = collect_columns(uniform_sample(customers_df, 20_000, 1000, seed=3))[
        "id"
    ]
    assert len(set(sampled_ids)) == 1000
    assert abs(sampled_ids.mean() - 10_000) < 700


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{line_number}\r\n" for line_number in range(1, 2001))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 4000
    assert all(text == f"{name[-5]}{line_number}" for name, line_number, text in lines)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.unset.for.this.test")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_shared_dir(spark)


def test_invoice_totals_use_one_shuffle_and_no_python_udfs(spark, tiny_dir, capsys):
    plan = get_query_plan(cleaning.invoice_totals(spark, tiny_dir), capsys)
    assert plan.count("hashpartitioning(") == 1
    assert "row_number(), 1, Partial" in plan
    assert not any(
        keyword in plan
        for keyword in (
            "Python",
            "Arrow",
            "Cartesian",
            "NestedLoop",
            "received_at",
            "category",
        )
    )


def test_basket_features_use_partial_aggregation_before_shuffle(
    spark, tiny_dir, capsys
):
    plan = get_query_plan(features.basket_features(spark, tiny_dir), capsys)
    assert plan.count("hashpartitioning(") == 2
    assert plan.index("partial_stddev_samp") < plan.index(
        "hashpartitioning(customer_id"
    )


def test_reduce_partitions_collects_one_row_from_dozens_of_partitions(
    spark, monkeypatch
):
    numbers_df = spark.range(240, numPartitions=24)
    collected = []
    original_collect = type(numbers_df).collect
    monkeypatch.setattr(
        type(numbers_df),
        "collect",
        lambda df: collected.extend(original_collect(df)) or collected,
    )
    total = reduce_partitions(
        numbers_df,
        24,
        lambda batches: ((batch["id"].to_numpy().sum(),) for batch in batches),
    )
    assert (total, len(collected)) == ((sum(range(240)),), 1)
