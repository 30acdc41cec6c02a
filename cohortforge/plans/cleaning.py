"""Jobs that clean the sales feed and report on its data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.operators import cleaning, quality, retail
from cohortforge.plans.inputs import read_retail
from cohortforge.session import store
from cohortforge.sources.results import ResultFolder
from cohortforge.sources.tables import read_table


def clean_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated invoices, keeping the first row with a valid date, and log the dropped row counts."""
    results = ResultFolder.at(spark, out_dir, "clean_invoices")
    sales = read_table(spark, data_dir, "invoices").select(*cleaning.INVOICE_COLUMNS)
    invoices = results.write_table("clean_invoices", cleaning.clean_invoices(sales))
    results.log_issues(quality.build_feed_report(sales, invoices))
    return invoices


def rejected_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the feed rows that cleaning drops, each with its rejection reason."""
    rejected_df = cleaning.rejected_invoices(read_table(spark, data_dir, "invoices"))
    return ResultFolder.at(spark, out_dir, "rejected_invoices").write_table(
        "quarantine/invoices", rejected_df
    )


def explode_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each clean invoice's product list into one row per element, including unknown products."""
    invoices = cleaning.clean_invoices(read_table(spark, data_dir, "invoices"))
    return cleaning.explode_product_lists(invoices).select(
        "row_seq", "position", "invoice_no", "product_id"
    )


def etl_issue_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the number of rows dropped by each cleaning rule, with sample ids, to the issue log."""
    inputs = read_retail(spark, data_dir)
    baskets = retail.baskets(inputs, quality.ISSUE_AGGREGATES)
    report_input_df = baskets.select(
        "row_seq", "customer_id", "priced_units", "profile_copies", "unpriced"
    )
    issues = quality.build_issue_report(inputs.sales, store(report_input_df))
    ResultFolder.at(spark, out_dir, "etl_issue_log").log_issues(issues)
    return issues


def transaction_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per unit sold, with product and customer attributes, and log the lines that were dropped.

    Valid and dropped lines are written in one pass, partitioned by ``status``. Units sold go to the ``kept`` partition.
    """
    results = ResultFolder.at(spark, out_dir, "transaction_lines")
    inputs = read_retail(spark, data_dir)
    lines = results.write_table(
        "transaction_lines", retail.explode_invoice_lines(inputs), partition_by="status"
    )
    results.log_issues(quality.build_issue_report_from_lines(inputs.sales, lines))
    return lines.where("status = 'kept'").drop("status")


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and customer ids whose missing or incomplete master data caused sales lines to be dropped."""
    return quality.unmatched_ids(read_retail(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount and item count of every invoice that counts as a visit."""
    visits = retail.baskets(read_retail(spark, data_dir)).where("counted")
    return visits.select(
        "invoice_no",
        "customer_id",
        "invoice_date",
        "shopping_mall",
        "invoice_amount",
        "item_count",
    )
