"""Data-quality reports on records dropped during cleaning and on missing or incomplete master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    when,
    zeroifnull,
)

from cohortforge.functions.text import is_finite, parse_date
from cohortforge.operators import cleaning
from cohortforge.operators.retail import PROFILE_COLUMNS, Retail
from cohortforge.session import (
    run_concurrently,
    materialize_with_metrics,
    create_local_df,
)

MAX_SAMPLE_IDS = 10
ISSUE_SCHEMA = "rule string, dropped bigint, sample_ids array<string>"
DAILY_COUNT_COLUMNS = (
    "rows_received",
    "invalid_dates",
    "late_rows",
    "invalid_products",
    "missing_profiles",
)

# Basket aggregate required by ``build_issue_report``: the invoice's items that match no priced product.
ISSUE_AGGREGATES = {
    "unpriced": "collect_list(struct(position, product_id)) FILTER (WHERE price IS NULL)"
}
_SINGLE_LINE_EXPRS = ("1L AS lines", "struct(row_seq, position) AS place")


def _count_feed_issues(sales: DataFrame, invoices: DataFrame) -> list[tuple]:
    """Count invalid dates and duplicates. Grouping by date string reads only one column and parses each value once."""
    date_counts = sales.groupBy("invoice_date").count()
    count_if_valid = when(parse_date("invoice_date").isNotNull(), col("count"))
    total_count, valid_count = date_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.sum(count_if_valid))
    ).first()
    return [
        ("invalid_date", total_count - valid_count, []),
        ("duplicate_invoice", valid_count - invoices.count(), []),
    ]


def _create_issue_df(source_df: DataFrame, issues: list[tuple]) -> DataFrame:
    return create_local_df(
        source_df.sparkSession, (issue for issue in issues if issue[1]), ISSUE_SCHEMA
    )


def build_feed_report(sales: DataFrame, invoices: DataFrame) -> DataFrame:
    """Report how many feed rows were dropped for invalid dates or as duplicates, given the cleaned ``invoices``."""
    return _create_issue_df(sales, _count_feed_issues(sales, invoices))


def _summarise_dropped_lines(lines: DataFrame, rule: str, id_col: str) -> tuple:
    """Return the rule, the dropped line count and a sample of the first ``id_col`` values in feed order."""
    per_id = lines.groupBy(id_col).agg(
        F.sum("lines").alias("lines"), F.min("place").alias("place")
    )
    summary, metrics = materialize_with_metrics(per_id, lines=F.sum("lines"))
    return (
        rule,
        metrics["lines"],
        [
            row[id_col]
            for row in summary.dropna(subset=id_col)
            .orderBy("place")
            .take(MAX_SAMPLE_IDS)
        ],
    )


def _build_report(
    sales: DataFrame,
    invoices: DataFrame,
    unpriced: DataFrame,
    missing_profile: DataFrame,
) -> DataFrame:
    feed_issues, *line_issues = run_concurrently(
        sales.sparkSession,
        lambda: _count_feed_issues(sales, invoices),
        lambda: _summarise_dropped_lines(unpriced, "invalid_product", "product_id"),
        lambda: _summarise_dropped_lines(
            missing_profile, "missing_profile", "customer_id"
        ),
    )
    return _create_issue_df(sales, feed_issues + line_issues)


def build_issue_report(sales: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return one row per cleaning rule that dropped records, with a sample of the first ids dropped.

    ``baskets`` must be materialized and include the ``ISSUE_AGGREGATES`` columns.
    """
    unpriced = baskets.select("row_seq", inline("unpriced")).selectExpr(
        "product_id", *_SINGLE_LINE_EXPRS
    )
    missing_profile = baskets.where("profile_copies IS NULL AND priced_units > 0")
    missing_profile = missing_profile.selectExpr(
        "customer_id", "priced_units AS lines", "row_seq AS place"
    )
    return _build_report(sales, baskets, unpriced, missing_profile)


def build_issue_report_from_lines(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the issue report from materialized ``explode_invoice_lines`` output.

    Every invoice has a line at position 0, so those lines are used to count invoices.
    """
    rules = ("invalid_product", "missing_profile")
    dropped_dfs = (
        lines.where(col("status") == rule).selectExpr("*", *_SINGLE_LINE_EXPRS)
        for rule in rules
    )
    return _build_report(sales, lines.where("position = 0"), *dropped_dfs)


def unmatched_ids(retail: Retail) -> DataFrame:
    """Return each product and customer id that caused dropped lines, with the reason and line and invoice counts."""
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in PROFILE_COLUMNS))
    customers = retail.shoppers.select("customer_id", is_complete.alias("complete"))
    products = retail.products.select(
        "product_id", coalesce(is_finite("price"), lit(False)).alias("priced")
    )
    invoices = cleaning.clean_invoices(retail.sales).select(
        "invoice_no", "row_seq", "customer_id", "product_id_list"
    )
    items = cleaning.explode_product_lists(
        retail.with_customers(invoices, customers, "left")
    )
    dropped_lines = (
        retail.with_products(items, products, "left")
        .where("(priced AND complete) IS NOT TRUE")
        .selectExpr(
            "IF(priced, 'customer', 'product') AS kind",
            "IF(priced, customer_id, product_id) AS id",
            "IF(IF(priced, complete, priced) IS NULL, 'unknown', 'incomplete') AS reason",
            "invoice_no",
            "row_seq",
        )
        .where("id IS NOT NULL")
    )
    per_invoice = dropped_lines.groupBy(
        "kind", "id", "reason", "invoice_no", "row_seq"
    ).count()
    return per_invoice.groupBy("kind", "id", "reason").agg(
        F.sum("count").alias("lines"),
        count("*").alias("invoices"),
        F.min("row_seq").alias("first_row_seq"),
    )


def daily_issue_counts(retail: Retail) -> DataFrame:
    """Compute ``DAILY_COUNT_COLUMNS`` per UTC arrival date. Resent rows are included, so batch counts are additive."""
    sales = retail.sales.select(
        "row_seq",
        "customer_id",
        "product_id_list",
        parse_date("invoice_date").alias("sale_day"),
        expr(
            "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400))) AS arrival_day"
        ),
    )
    items = cleaning.explode_product_lists(
        retail.with_customers(sales, retail.known_customers, "left")
    )
    # Every feed row has exactly one item at position 0, so filtering on it counts each row once.
    conditions = (
        "position = 0",
        "position = 0 AND sale_day IS NULL",
        "position = 0 AND datediff(arrival_day, sale_day) > 1",
        "sale_day IS NOT NULL AND price IS NULL",
        "position = 0 AND sale_day IS NOT NULL AND profile_copies IS NULL",
    )
    count_exprs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in zip(DAILY_COUNT_COLUMNS, conditions)
    )
    return (
        retail.with_products(items, retail.catalogue, "left")
        .groupBy("arrival_day")
        .agg(*count_exprs)
    )
