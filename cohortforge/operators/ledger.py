"""Incremental customer value updates that tolerate out-of-order and duplicate feed rows.

The ledger stores the priced, deduplicated record of every invoice, along with the record it replaced. Each ledger
version therefore yields deltas to the totals per customer and day, which downstream tables apply version by version.
An update reads only the buckets of the affected invoices, customers or days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, inline, lit, struct

from cohortforge.functions.literals import date_literal
from cohortforge.operators.joins import join_dimension
from cohortforge.operators.retail import Retail, baskets, get_latest_date
from cohortforge.session import store
from cohortforge.sources.results import ResultFolder
from cohortforge.sources.stored import KeyedTable, hash_bucket_sql

DAYS_PER_BUCKET = 32
# Trailing invoice number characters ignored for bucketing, because a till's latest invoices arrive together.
INVOICE_SEQUENCE_DIGITS = 4

# customer_id is null for an invoice that doesn't count as a visit. Such an invoice can still set the latest date.
_SALE_SCHEMA = "customer_id string, invoice_date date, amount double"
_DAILY_TOTALS_SCHEMA = "invoice_date date, visits bigint, amount double"


def invoice_table(results: ResultFolder, name: str, schema: str) -> KeyedTable:
    prefix_sql = f"left(invoice_no, length(invoice_no) - {INVOICE_SEQUENCE_DIGITS})"
    return results.keyed_table(
        name, "invoice_no", schema, hash_bucket_sql(results.spark, prefix_sql)
    )


def ledger_table(results: ResultFolder) -> KeyedTable:
    return invoice_table(
        results,
        "ledger",
        f"invoice_no string, row_seq bigint, {_SALE_SCHEMA}, displaced struct<{_SALE_SCHEMA}>",
    )


def customer_value_table(results: ResultFolder) -> KeyedTable:
    """Return the table of customer totals. ``days`` holds the daily totals, bounded at one entry per calendar day."""
    totals_schema = "customer_id string, first_date date, last_date date, frequency bigint, monetary double"
    bucket_sql = hash_bucket_sql(results.spark, "customer_id")
    return results.keyed_table(
        "customer_values",
        "customer_id",
        f"{totals_schema}, days array<struct<{_DAILY_TOTALS_SCHEMA}>>",
        bucket_sql,
    )


def daily_spend_table(results: ResultFolder) -> KeyedTable:
    bucket_sql = f"floor(unix_date(invoice_date) / {DAYS_PER_BUCKET})"
    return results.keyed_table(
        "daily_spend",
        "customer_id, invoice_date",
        f"customer_id string, {_DAILY_TOTALS_SCHEMA}",
        bucket_sql,
    )


def recent_spend_table(results: ResultFolder) -> KeyedTable:
    schema = "customer_id string, reference_date date, recent_frequency bigint, recent_90d_monetary double"
    return results.keyed_table(
        "recent_spend",
        "customer_id",
        schema,
        hash_bucket_sql(results.spark, "customer_id"),
    )


def get_invoice_upserts(
    invoices: KeyedTable, incoming: DataFrame, *tracked_cols: str
) -> DataFrame:
    """Return the incoming invoices that are new or that precede the stored record in the feed.

    ``displaced`` holds the ``tracked_cols`` of the record being replaced.
    """
    if invoices.version() < 0:
        return incoming.withColumn("displaced", lit(None))
    # Wrap the invoice number in a struct to make the join null-safe.
    incoming = store(incoming.withColumn("number", struct("invoice_no")))
    existing = invoices.read(invoices.buckets_of(incoming)).selectExpr(
        "struct(invoice_no) AS number",
        "row_seq AS rival",
        f"struct({', '.join(tracked_cols)}) AS displaced",
    )
    matched = existing.join(incoming, "number", "semi")
    return incoming.join(matched, "number", "left").where(
        "rival IS NULL OR row_seq < rival"
    )


def upsert_ledger(ledger: KeyedTable, incoming: Retail) -> None:
    """Upsert the incoming invoices as the ledger's next version. Replayed rows have no effect."""
    customer_sql = "IF(counted, customer_id, NULL) AS customer_id"
    sales = baskets(incoming).selectExpr(
        "invoice_no",
        "row_seq",
        customer_sql,
        "invoice_date",
        "invoice_amount AS amount",
    )
    ledger.upsert(
        get_invoice_upserts(ledger, sales, "customer_id", "invoice_date", "amount"),
        ledger.version() + 1,
    )


def _aggregate_by_day(frame: DataFrame) -> DataFrame:
    return frame.groupBy("customer_id", "invoice_date").agg(
        *(F.sum(name).alias(name) for name in ("visits", "amount"))
    )


def _compute_daily_deltas(ledger: KeyedTable, version: int) -> DataFrame:
    addition_sql = "struct(customer_id, invoice_date, 1L AS visits, amount)"
    retraction_sql = "struct(displaced.customer_id, displaced.invoice_date, -1L AS visits, -displaced.amount AS amount)"
    deltas = ledger.written_at(version).selectExpr(
        f"inline(array({addition_sql}, {retraction_sql}))"
    )
    return _aggregate_by_day(deltas.dropna(subset="invoice_date"))


def refresh_customer_values(
    values: KeyedTable, ledger: KeyedTable, incoming: Retail
) -> None:
    """Upsert ``incoming`` into the ledger and update the affected customers' purchase dates, visits and spend."""
    upsert_ledger(ledger, incoming)
    for version in range(values.version() + 1, ledger.version() + 1):
        daily = _compute_daily_deltas(ledger, version).dropna(subset="customer_id")
        if version:
            daily = store(daily)
            existing = values.read(values.buckets_of(daily)).join(
                daily, "customer_id", "semi"
            )
            daily = _aggregate_by_day(
                daily.unionByName(existing.select("customer_id", inline("days")))
            )
        totals = daily.groupBy("customer_id").agg(
            expr("min(invoice_date) FILTER (WHERE visits > 0) AS first_date"),
            expr("max(invoice_date) FILTER (WHERE visits > 0) AS last_date"),
            expr("sum(visits) AS frequency"),
            expr("sum(amount) FILTER (WHERE visits > 0) AS monetary"),
            expr(
                "collect_list(struct(invoice_date, visits, amount)) FILTER (WHERE visits > 0) AS days"
            ),
        )
        values.upsert(totals.withColumn("deleted", col("frequency") == 0), version)


def to_rfm(values: DataFrame, reference_date: date | None) -> DataFrame:
    """Convert stored customer values to RFM metrics as of ``reference_date``. Storing dates avoids a daily rewrite."""
    as_of = lit(reference_date).cast("date")
    age_cols = (
        datediff(as_of, "last_date").alias("recency_days"),
        datediff(as_of, "first_date").alias("tenure_days"),
    )
    return values.select("customer_id", *age_cols, "frequency", "monetary")


def _read_recent_window(daily: KeyedTable, days: int) -> tuple[DataFrame, date | None]:
    """Return the visits within ``days`` days of the latest date, along with that date. Older buckets are pruned."""
    latest_date = next(
        filter(
            None,
            (
                get_latest_date(daily.read([bucket]))
                for bucket in reversed(daily.buckets())
            ),
        ),
        None,
    )
    if latest_date is None:
        return daily.read([]), None
    first_bucket, last_bucket = (
        (day - date(1970, 1, 1)).days // DAYS_PER_BUCKET
        for day in (latest_date - timedelta(days), latest_date)
    )
    predicate = f"customer_id IS NOT NULL AND invoice_date >= date_sub({date_literal(latest_date)}, {days})"
    return (
        daily.read(range(first_bucket, last_bucket + 1)).where(predicate),
        latest_date,
    )


def refresh_recent_spend(
    recent: KeyedTable,
    daily: KeyedTable,
    ledger: KeyedTable,
    incoming: Retail,
    days: int,
) -> None:
    """Upsert ``incoming`` into the ledger and update visits and spend over the last ``days`` days.

    The whole table is rewritten when the latest date changes. Otherwise only the affected customers are upserted.
    """
    upsert_ledger(ledger, incoming)
    for version in range(daily.version() + 1, ledger.version() + 1):
        deltas = store(_compute_daily_deltas(ledger, version))
        key = struct("customer_id", "invoice_date")
        changed_keys = deltas.select(key.alias("touched"))
        existing = daily.read(daily.buckets_of(deltas)).join(
            changed_keys, key == col("touched"), "semi"
        )
        daily.upsert(
            _aggregate_by_day(deltas.unionByName(existing)).withColumn(
                "deleted", col("visits") == 0
            ),
            version,
        )

    window, latest_date = _read_recent_window(daily, days)
    stored_date_row = (
        recent.read().select("reference_date").first()
        if recent.version() == version - 1
        else None
    )
    if stored_date_row == (latest_date,):
        customers = store(deltas.select("customer_id").dropna().distinct())
        window = join_dimension(window, customers, "customer_id", "semi").unionByName(
            customers, allowMissingColumns=True
        )
    totals = window.groupBy("customer_id").agg(
        expr(f"{date_literal(latest_date)} AS reference_date"),
        expr("sum(visits) AS recent_frequency"),
        expr("sum(amount) AS recent_90d_monetary"),
        expr("count(visits) = 0 AS deleted"),
    )
    (recent.upsert if stored_date_row == (latest_date,) else recent.replace)(
        totals, version
    )
