"""Tests for partitioning and join strategies on large feeds, using synthetic sales and lowered size thresholds."""

import re
from dataclasses import replace

import pytest

from cohortforge.operators import ordering, retail
from cohortforge.plans import features
from cohortforge.plans.inputs import read_retail
from tests.builders import feed, write_tables


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    sales = [
        (
            f"I{n // 4}" if n % 2 else None,
            f"C{n % 5}",
            f"{n % 33}/{1 + n % 12}/2024",
            "MK",
            f"P{n % 7},P{n % 3}",
        )
        for n in range(400)
    ]
    return write_tables(
        tmp_path_factory.mktemp("feed"),
        invoices=feed(*sales),
        shoppers=[(f"C{n}", "F", 30, "Cash") for n in range(4)],
        products=[(f"P{n}", ["Toys", "Books"][n % 2], 1.0 + n) for n in range(6)],
    )


@pytest.fixture
def shuffles_when_large(spark, feed_dir, monkeypatch, capsys):
    """Provide a runner that asserts a job's output is unchanged when its feed is treated as large.

    The runner returns the keys and partition count of each hash shuffle in the plan.
    """

    def run(job):
        expected = sorted(job(spark, feed_dir).collect())
        monkeypatch.setattr(retail, "task_slots", lambda _: 2)
        monkeypatch.setattr(
            retail, "estimated_bytes", lambda _: 23 * retail.FEED_BYTES_PER_TASK
        )
        (result_df := job(spark, feed_dir)).explain()
        assert sorted(map(tuple, result_df.collect())) == [
            pytest.approx(tuple(row), abs=1e-12) for row in expected
        ]
        plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        return re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)

    return run


def test_invoice_cleaning_and_aggregation_share_one_size_based_shuffle(
    shuffles_when_large,
):
    shuffles = shuffles_when_large(features.category_preferences)
    assert shuffles.count("invoice_no, 23") == 1


def test_skewed_keys_are_deduplicated_before_shuffle(spark, monkeypatch):
    skewed_df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 50 THEN id WHEN id % 2 = 0 THEN -1 END AS key"
    )
    sort_inputs = []
    original_fn = ordering.first_per_key
    monkeypatch.setattr(
        ordering,
        "first_per_key",
        lambda df, *args: sort_inputs.append(df) or original_fn(df, *args),
    )
    deduplicated_df = ordering.first_per_key_partitioned(skewed_df, "key", 23, "id")
    assert sorted(row.id for row in deduplicated_df.collect()) == list(range(52))
    assert (sort_inputs[0].count(), deduplicated_df.rdd.getNumPartitions()) == (52, 23)


def test_catalogue_over_row_limit_is_not_broadcast_despite_small_files(
    shuffles_when_large, monkeypatch
):
    monkeypatch.setattr(retail, "SMALL_MASTER_BYTES", 0)
    monkeypatch.setattr(retail, "MOST_BROADCAST_ROWS", 5)
    assert "product_id, _salt, 23" in shuffles_when_large(features.basket_features)


def test_large_customer_master_joins_only_missing_or_duplicate_ids(
    spark, feed_dir, monkeypatch
):
    inputs = read_retail(spark, feed_dir)
    sales_with_nulls_df = inputs.sales.replace("C0", None, "customer_id")
    inputs = replace(
        inputs,
        sales=sales_with_nulls_df,
        shoppers=inputs.shoppers.union(inputs.shoppers.where("customer_id = 'C1'")),
    )
    inputs = replace(inputs, repeated_ids=True)
    expected = retail.baskets(inputs).orderBy("row_seq").collect()
    monkeypatch.setattr(retail, "SMALL_MASTER_BYTES", 0)
    monkeypatch.setattr(retail, "FEW_CUSTOMERS", 3)
    result_df = retail.baskets(inputs)
    assert result_df.orderBy("row_seq").collect() == expected
    profile_counts = {row.customer_id: row.profile_copies for row in expected}
    assert profile_counts == {None: None, "C1": 2, "C2": 1, "C3": 1, "C4": None}
    assert not any("shoppers" in path for path in result_df.inputFiles())
