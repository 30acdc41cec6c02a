"""Streaming jobs over the sales feed.

None uses a watermark: a sale counts however late it arrives, and duplicates must be detected with no time limit.
They don't use Spark's state store either; each micro-batch looks up its state in the stored tables' buckets.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortforge.config import FeatureOptions
from cohortforge.operators import cleaning, ledger, quality
from cohortforge.plans.inputs import read_retail
from cohortforge.sources.results import ResultFolder
from cohortforge.sources.tables import SCHEMAS, stream_table
from cohortforge.streaming.batches import (
    FILES_PER_BATCH,
    add_to_totals,
    drain,
    foreach_batch_writer,
)

CLEAN_SCHEMA = SCHEMAS["invoices"].replace("invoice_date string", "invoice_date date")
DAILY_ISSUES_SCHEMA = ", ".join(
    ["arrival_day date", *(f"{name} bigint" for name in quality.DAILY_COUNT_COLUMNS)]
)


def stream_clean_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate invoices, keeping the first row with a valid date, and quarantine rows without a valid date."""
    results = ResultFolder.at(spark, out_dir, "stream_clean_invoices")
    invoices = ledger.invoice_table(results, "clean_invoices", CLEAN_SCHEMA)
    feed = stream_table(spark, data_dir, "invoices", files_per_batch)
    quarantine_path = results.path("quarantine/undated")
    quarantine_writer = (
        cleaning.filter_invalid_dates(feed)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > invoices.version():
            invoices.upsert(
                ledger.get_invoice_upserts(invoices, cleaning.clean_invoices(batch_df)),
                batch_id,
            )

    drain(
        results,
        clean_invoices=foreach_batch_writer(feed, process_batch),
        undated_rows=quarantine_writer,
    )
    return invoices.read()


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each customer's first and last purchase date, visit count and total spend."""
    results = ResultFolder.at(spark, out_dir, "stream_customer_rfm")
    ledger_table = ledger.ledger_table(results)
    value_table = ledger.customer_value_table(results)
    retail = read_retail(spark, data_dir)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ledger.refresh_customer_values(
            value_table, ledger_table, replace(retail, sales=batch_df)
        )

    drain(
        results,
        customer_values=foreach_batch_writer(
            stream_table(spark, data_dir, "invoices", files_per_batch), process_batch
        ),
    )
    return value_table.read().drop("days")


def stream_recent_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    days: int = FeatureOptions.recent_days,
) -> DataFrame:
    """Maintain each customer's visits and spend over a rolling ``days``-day window ending at the latest sales date."""
    results = ResultFolder.at(spark, out_dir, "stream_recent_spend")
    ledger_table = ledger.ledger_table(results)
    daily_spend = ledger.daily_spend_table(results)
    recent_spend = ledger.recent_spend_table(results)
    retail = read_retail(spark, data_dir)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ledger.refresh_recent_spend(
            recent_spend,
            daily_spend,
            ledger_table,
            replace(retail, sales=batch_df),
            days,
        )

    drain(
        results,
        recent_spend=foreach_batch_writer(
            stream_table(spark, data_dir, "invoices", files_per_batch), process_batch
        ),
    )
    return recent_spend.read()


def stream_issue_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count received rows, invalid dates, late rows, unknown products and missing profiles per arrival day."""
    results = ResultFolder.at(spark, out_dir, "stream_issue_counts")
    daily_issues = results.keyed_table(
        "daily_issues", "arrival_day", DAILY_ISSUES_SCHEMA
    )
    retail = read_retail(spark, data_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_to_totals(
            daily_issues,
            quality.daily_issue_counts(replace(retail, sales=batch_df)),
            batch_id,
        )

    drain(
        results,
        daily_issues=foreach_batch_writer(
            stream_table(spark, data_dir, "invoices", files_per_batch), process_batch
        ),
    )
    return daily_issues.read()
