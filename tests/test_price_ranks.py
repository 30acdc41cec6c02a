"""Tests for price rank quartiles on synthetic baskets that are heavily skewed by customer."""

import numpy as np
import pytest

from cohortforge.operators import ordering, pricing


def test_only_high_volume_customers_use_distributed_sort(spark, monkeypatch):
    baskets_df = spark.range(100).selectExpr(
        "string(id) AS invoice_no",
        "IF(id < 30, string(int(sqrt(id))), 'walk-in') AS customer_id",
        "true AS counted",
        "1L AS item_count",
        "1L AS profile_copies",
        "double(id * 7 % 13) AS median_price",
        "array(named_struct('price', double(id * 7 % 13), 'units', 1L)) AS sold",
    )
    sort_inputs = []
    original_fn = pricing.grouped_quantiles
    monkeypatch.setattr(ordering, "MOST_BUFFERED_VALUES", 10)
    monkeypatch.setattr(
        pricing,
        "grouped_quantiles",
        lambda df, *args: sort_inputs.append(df) or original_fn(df, *args),
    )
    result = pricing.price_rank_features(baskets_df, products=13).collect()
    assert [df.count() for df in sort_inputs] == [70]
    customers, prices = map(
        np.array, zip(*baskets_df.select("customer_id", "median_price").collect())
    )
    ranks = (prices <= prices[:, None]).mean(axis=1)
    assert sorted(row.customer_id for row in result) == sorted(set(customers))
    for customer, *values in result:
        q1, median, q3 = np.quantile(ranks[customers == customer], [0.25, 0.5, 0.75])
        assert values == pytest.approx([median, q3 - q1], abs=1e-12)
