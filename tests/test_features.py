"""Tests for the feature rules, using synthetic data small enough to verify by hand."""

import math
from dataclasses import replace
from datetime import date

import pytest

from cohortforge.config import FeatureOptions
from cohortforge.functions.text import parse_date, parse_number
from cohortforge.operators import retail as retail_operators
from cohortforge.operators.feature_table import column_names
from cohortforge.operators.features import build_features
from cohortforge.operators.joins import estimated_bytes
from cohortforge.operators.retail import baskets, explode_invoice_lines
from cohortforge.plans import cleaning, features, preparation
from cohortforge.plans.inputs import read_retail
from cohortforge.plans.preparation_sql import CAPPED_SPEND
from cohortforge.session import create_local_df, task_slots
from cohortforge.sources.results import ISSUE_LOG_PATH, ResultFolder
from tests.builders import feed, write_tables
from tests.sql_support import run_sql

SHOPPERS = [
    ("A", "F", 30, "Cash"),
    ("B", "M", 41, "Gift Voucher"),
    ("N", "F", 52, "Credit Card"),
    ("U", "F", None, "Cash"),
]
PRODUCTS = [
    ("book", "Books", 10.0),
    ("toy", "Toys", 20.0),
    ("rake", "Garden", 30.0),
    ("tv", "Electronics", 40.0),
]
SALES = feed(
    ("1", "A", "31/02/2025", "MK", "tv"),
    ("1", "A", "01/04/2025", "MK", "'book', toy"),
    ("1", "A", "02/04/2025", "MK", "tv"),
    ("2", "A", "31/3/2025", "WEB", "book,,unknown"),
    ("3", "A", "28/3/2025", "ST", "toy"),
    ("4", "B", "1/6/2025", "WEB", "rake"),
    ("5", "N", "1/6/2025", None, "tv"),
    ("6", "U", "1/6/2025", "MK", "tv"),
    ("7", "A", "30/6/2025", "MK", "unknown"),
)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        invoices=SALES,
        shoppers=SHOPPERS,
        products=PRODUCTS,
    )


@pytest.fixture(scope="module")
def build(spark, shop_dir):
    return build_features(read_retail(spark, shop_dir))


@pytest.fixture(scope="module")
def customers(build):
    return {row.customer_id: row for row in build.table.frame.collect()}


def assert_row_values(row, **expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def parse_texts(spark, parser, texts):
    return dict(
        create_local_df(spark, zip(texts), "text string")
        .select("text", parser("text"))
        .collect()
    )


def test_parse_date_accepts_only_valid_day_month_year(spark):
    valid = {
        "01/02/2025": date(2025, 2, 1),
        "\u30005/12/2025\t": date(2025, 12, 5),
        "29/2/2024": date(2024, 2, 29),
    }
    valid |= {"1/1/1678": date(1678, 1, 1), "31/12/2261": date(2261, 12, 31)}
    invalid = [
        "29/2/2025",
        "13/13/2025",
        "0/1/2025",
        "2025-01-02",
        "05/12/25",
        "5/12/2025 10:00",
    ]
    invalid += [
        "1/1/1677",
        "1/1/2262",
        "\u0661/1/2025",
        "1/ 1/2025",
        "001/1/2025",
        "",
        None,
    ]
    assert parse_texts(spark, parse_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"7": 7.0, " -.5 ": -0.5, "+3.": 3.0, "1E2": 100.0}
    invalid = ["1d", "0x10", "inf", "NaN", "1e999", "1,5", "$4", ".", ""]
    assert parse_texts(
        spark, parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_invoice_without_known_products_still_sets_reference_date(build):
    assert build.reference_date == date(2025, 6, 30)


def test_deduplication_keeps_first_invoice_with_valid_date(customers):
    assert_row_values(
        customers["A"],
        frequency=3,
        monetary=60,
        recency_days=90,
        tenure_days=94,
        avg_items=4 / 3,
    )


def test_recent_window_includes_day_90(customers):
    assert_row_values(
        customers["A"],
        recent_90d_monetary=30,
        monetary_recent_ratio=0.5,
        freq_recent_ratio=1 / 3,
    )


def test_amounts_use_sample_stddev_and_gaps_use_population_stddev(customers):
    assert_row_values(
        customers["A"],
        invoice_amount_std=10,
        mean_gap_days=2,
        std_gap_days=1,
        cv_gap=0.5,
    )
    assert_row_values(
        customers["B"], invoice_amount_std=0, mean_gap_days=0, std_gap_days=0, cv_gap=0
    )


def test_shares_exclude_unlisted_values_from_numerator_and_denominator(customers):
    assert_row_values(
        customers["A"],
        MK=0.5,
        ST=0.5,
        category_entropy=math.log(2),
        topcat_Books=1,
        pay_cash_share=1,
    )
    assert_row_values(
        customers["B"],
        MK=0,
        top_category_share=0,
        topcat_Electronics=1,
        pay_cash_share=0,
        noncash_share=1,
    )


def test_invoice_with_null_mall_contributes_lines_but_no_visit(customers):
    assert_row_values(
        customers["N"],
        frequency=0,
        recency_days=0,
        price_quantile_median=0,
        durable_share=1,
        price_bin_3=1,
    )


def test_price_ranks_use_all_retained_lines(customers):
    assert_row_values(
        customers["A"], price_quantile_median=2 / 6, price_quantile_iqr=1 / 6
    )
    assert_row_values(customers["B"], price_quantile_median=5 / 6)


def test_customer_with_incomplete_profile_is_dropped_and_reported(build, customers):
    assert set(customers) == {"A", "B", "N"}
    assert sorted(build.issues().collect()) == [
        ("duplicate_invoice", 1, []),
        ("invalid_date", 1, []),
        ("invalid_product", 3, ["", "unknown"]),
        ("missing_profile", 1, ["U"]),
    ]


def test_custom_taxonomy_changes_features(spark, shop_dir):
    options = FeatureOptions(
        malls=("WEB", "O'Hare"), categories=("Garden",), recent_days=91, price_bins=2
    )
    table = build_features(read_retail(spark, shop_dir), options).table
    values = {
        row.feature: row.value
        for row in table.long().where("customer_id = 'A'").collect()
    }
    assert "price_bin_2" not in values and "MK" not in values
    assert_row_values(
        values,
        WEB=1,
        recent_90d_monetary=40,
        topcat_Garden=1,
        price_bin_0=1,
        **{"O'Hare": 0}
    )


def test_per_sale_payment_shares_are_weighted_by_line_count(spark, shop_dir):
    retail = read_retail(spark, shop_dir)
    payment_expr = "map('1', 'Credit Card', '2', 'Cash', '3', 'Barter', '4', 'Cash')[invoice_no] AS payment_method"
    retail = replace(retail, sales=retail.sales.selectExpr("*", payment_expr))
    table = build_features(retail, FeatureOptions(payment_per_sale=True)).table
    customers = {row.customer_id: row for row in table.frame.collect()}
    assert set(customers) == {"A", "B"}
    assert_row_values(
        customers["A"],
        pay_cash_share=1 / 3,
        pay_credit_share=2 / 3,
        noncash_share=2 / 3,
        monetary=60,
    )
    assert_row_values(customers["B"], pay_cash_share=1, noncash_share=0)


def test_transaction_lines_log_issues_and_use_single_shuffle(
    spark, shop_dir, out_dir, build, capsys
):
    assert cleaning.transaction_lines(spark, shop_dir, out_dir).count() == 6
    issue_log_df = (
        ResultFolder(spark, out_dir).read_table(ISSUE_LOG_PATH).drop("logged_at")
    )
    assert sorted(issue_log_df.collect()) == sorted(build.issues().collect())
    explode_invoice_lines(read_retail(spark, shop_dir)).explain()
    assert capsys.readouterr().out.count("hashpartitioning(") == 1


def test_feature_scans_prune_unused_invoice_columns(build, capsys):
    build.baskets.select("invoice_amount").explain()
    assert "ReadSchema: struct<invoice_amount:double>" in capsys.readouterr().out


def test_feature_column_names_are_unique_valid_identifiers():
    columns = column_names(
        ["age", "gender_F", "gender_f", "gender_a.b", "gender_a b", "Customer_ID"]
    )
    assert columns[:2] == ["age", "gender_F"]
    assert len({name.lower() for name in [*columns, "customer_id"]}) == 7
    assert all(name.isidentifier() for name in columns)


def test_issue_log_is_append_only(spark, shop_dir, out_dir):
    cleaning.etl_issue_log(spark, shop_dir, out_dir)
    cleaning.clean_invoices(spark, shop_dir, out_dir)
    issue_log_df = ResultFolder(spark, out_dir).read_table(ISSUE_LOG_PATH)
    assert [
        row["count"]
        for row in issue_log_df.groupBy("logged_at")
        .count()
        .orderBy("logged_at")
        .collect()
    ] == [4, 2]


def test_rerunning_one_month_preserves_other_snapshots(spark, shop_dir, out_dir):
    year_rows = sorted(
        features.monthly_rfm_snapshots(spark, shop_dir, out_dir).collect()
    )
    june_df = features.monthly_rfm_snapshots(spark, shop_dir, out_dir, months=1)
    assert {row.snapshot_date for row in june_df.collect()} == {date(2025, 6, 30)}
    assert (
        sorted(
            ResultFolder(spark, out_dir)
            .read_table("rfm_snapshots")
            .select(june_df.columns)
            .collect()
        )
        == year_rows
    )


def test_filtered_out_customers_are_written_with_raw_features(spark, shop_dir, out_dir):
    preparation.filter_customers(spark, shop_dir, out_dir)
    results = ResultFolder(spark, out_dir)
    filtered_out_df = results.read_table("filtered_out").select(
        "customer_id", "monetary"
    )
    assert sorted(filtered_out_df.collect()) == [("B", 30), ("N", 0)]
    assert results.read_document("customer_filter")["filtered_out_count"] == 2


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = run_sql(data_dir, CAPPED_SPEND)
    rows = preparation.approx_spend_quantiles(spark, data_dir).collect()
    assert len(rows) == 12
    for feature, probability, count, value in rows:
        values = sorted(exact[feature].to_pylist())
        min_rank = math.floor((probability - 0.001) * count)
        max_rank = math.ceil((probability + 0.001) * count)
        assert count == len(values)
        assert values[min_rank - 1] - 1e-9 <= value <= values[max_rank] + 1e-9


@pytest.mark.parametrize("small_catalogue", [True, False])
def test_larger_feed_is_aggregated_in_more_partitions_with_same_result(
    spark, shop_dir, monkeypatch, small_catalogue
):
    retail = read_retail(spark, shop_dir)
    num_tasks = 3 * task_slots(spark)
    expected = sorted(baskets(retail).collect(), key=lambda row: row.row_seq)
    monkeypatch.setattr(
        retail_operators,
        "FEED_BYTES_PER_TASK",
        estimated_bytes(retail.sales) // num_tasks,
    )
    monkeypatch.setattr(retail_operators, "fits_broadcast", lambda _: small_catalogue)
    baskets_df = baskets(retail)
    assert sorted(baskets_df.collect(), key=lambda row: row.row_seq) == expected
    assert baskets_df.rdd.getNumPartitions() >= num_tasks
