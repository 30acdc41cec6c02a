"""Incremental update jobs for stored tables. Each is idempotent and safe to interrupt."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from cohortforge.operators import cleaning, ledger, quality
from cohortforge.operators.ordering import first_per_key
from cohortforge.operators.retail import PROFILE_COLUMNS, get_latest_date
from cohortforge.plans.deliveries import parse_delivery
from cohortforge.plans.inputs import read_retail
from cohortforge.session import run_concurrently, materialize
from cohortforge.sources.deliveries import with_row_seq, get_valid_rows
from cohortforge.sources.results import ResultFolder
from cohortforge.sources.stored import hash_bucket_sql
from cohortforge.sources.tables import read_table

MERGED_SCHEMA = (
    "invoice_no string, customer_id string, invoice_date date, shopping_mall string, product_id_list string, "
    "source string"
)
PROFILE_SCHEMA = "customer_id string, gender string, age double, payment_method string"
LAST_REFRESH = datetime(2025, 6, 1, tzinfo=timezone.utc)


def _read_delivered_rows(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return with_row_seq(
        get_valid_rows(materialize(parse_delivery(spark, data_dir, kind)))
    )


def merge_sales_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert delivered invoices with a new ``invoice_no`` into the clean invoices table and return the table."""
    results = ResultFolder.at(spark, out_dir, "merge_sales_delivery")
    invoices = ledger.invoice_table(results, "invoices", MERGED_SCHEMA)
    clean = cleaning.clean_invoices(read_table(spark, data_dir, "invoices")).withColumn(
        "source", lit("stored")
    )
    delivery, _ = run_concurrently(
        spark,
        lambda: _read_delivered_rows(spark, data_dir, "sales"),
        lambda: invoices.replace(clean, version=0),
    )
    existing_keys = invoices.read(invoices.buckets_of(delivery)).selectExpr(
        "invoice_no AS known_no"
    )
    inserts = materialize(
        cleaning.clean_invoices(delivery).join(
            existing_keys, expr("invoice_no <=> known_no"), "anti"
        )
    )
    run_concurrently(
        spark,
        lambda: invoices.upsert(
            inserts.withColumn("source", lit("delivery")), invoices.version() + 1
        ),
        lambda: results.log_issues(quality.build_feed_report(delivery, inserts)),
    )
    return invoices.read()


def upsert_customer_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest delivered row into the stored profiles.

    Returns all profiles with a ``change`` column relative to the shoppers table, so a rerun gives the same result.
    """
    results = ResultFolder.at(spark, out_dir, "upsert_customer_profiles")
    target = results.keyed_table(
        "customers",
        "customer_id",
        PROFILE_SCHEMA,
        hash_bucket_sql(spark, "customer_id"),
    )
    shoppers = read_table(spark, data_dir, "shoppers").withColumn(
        "age", col("age").cast("double")
    )
    delivery, _ = run_concurrently(
        spark,
        lambda: _read_delivered_rows(spark, data_dir, "customers"),
        lambda: target.replace(shoppers, version=0),
    )
    profile_sql = f"struct({', '.join(PROFILE_COLUMNS)})"

    def join_previous(profiles: DataFrame, previous: DataFrame) -> DataFrame:
        return profiles.join(
            previous.selectExpr("customer_id", f"{profile_sql} AS earlier"),
            "customer_id",
            "left",
        )

    latest = first_per_key(
        delivery.dropna(subset="customer_id"), "customer_id", desc("row_seq")
    )
    changes = join_previous(latest, target.read(target.buckets_of(delivery))).where(
        f"NOT earlier <=> {profile_sql}"
    )
    target.upsert(changes, target.version() + 1)
    change_sql = f"CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = {profile_sql} THEN 'unchanged' ELSE 'updated' END"
    return join_previous(target.read(), shoppers).selectExpr(
        "customer_id", *PROFILE_COLUMNS, f"{change_sql} AS change"
    )


def refresh_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = LAST_REFRESH,
) -> DataFrame:
    """Update the stored customer values with rows received at or after ``since``, backfilling on the first run.

    Returns recency, tenure, frequency and spend, and each customer's frequency before the update. The baseline
    version for each ``since`` is recorded, so a rerun returns the same rows.
    """
    results = ResultFolder.at(spark, out_dir, "refresh_customer_rfm")
    ledger_table = ledger.ledger_table(results)
    value_table = ledger.customer_value_table(results)
    retail = read_retail(spark, data_dir)
    is_new = col("received_at") >= since
    if value_table.version() < 0:
        ledger.refresh_customer_values(
            value_table,
            ledger_table,
            replace(retail, sales=retail.sales.where(~is_new)),
        )
    baseline_name = f"before_{since.astimezone(timezone.utc):%Y%m%dT%H%M%S%f}"
    if results.read_document(baseline_name) is None:
        results.write_document(baseline_name, {"version": value_table.version()})
    baseline = value_table.read(version=results.read_document(baseline_name)["version"])
    previous = baseline.selectExpr("customer_id", "frequency AS earlier_frequency")
    ledger.refresh_customer_values(
        value_table, ledger_table, replace(retail, sales=retail.sales.where(is_new))
    )
    return ledger.to_rfm(value_table.read(), get_latest_date(ledger_table.read())).join(
        previous, "customer_id", "left"
    )
