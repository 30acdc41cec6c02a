"""Clean the raw sales feed: validate dates, deduplicate invoices, then explode product lists.

The feed has the same columns as the invoices table. ``row_seq`` can be any sortable type; lower values are earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lit, posexplode_outer, struct

from cohortforge.functions.text import parse_date, split_list, trim
from cohortforge.operators.joins import join_dimension
from cohortforge.operators.ordering import first_per_key, first_per_key_partitioned
from cohortforge.session import materialize_with_count, store

INVOICE_COLUMNS = (
    "row_seq",
    "invoice_no",
    "customer_id",
    "invoice_date",
    "shopping_mall",
    "product_id_list",
)


def filter_valid_dates(sales: DataFrame) -> DataFrame:
    """Parse ``invoice_date`` and keep the rows with a valid date."""
    return sales.withColumn("invoice_date", parse_date("invoice_date")).where(
        "invoice_date IS NOT NULL"
    )


def filter_invalid_dates(sales: DataFrame) -> DataFrame:
    """Return the rows with a missing or invalid date, unchanged."""
    return sales.where(parse_date("invoice_date").isNull())


def clean_invoices(sales: DataFrame, num_partitions: int = 0) -> DataFrame:
    """Deduplicate invoices, keeping the first record with a valid date even if an invalid one precedes it.

    Rows are partitioned by invoice number into ``num_partitions``, which defaults to the session's partition count.
    """
    # Sort invalid dates last and drop them afterwards; filtering first would parse every date twice.
    parsed = sales.withColumn("invoice_date", parse_date("invoice_date"))
    order = (isnull("invoice_date"), "row_seq")
    if num_partitions:
        deduplicated = first_per_key_partitioned(
            parsed, "invoice_no", num_partitions, *order
        )
    else:
        deduplicated = first_per_key(parsed, "invoice_no", *order)
    return deduplicated.where("invoice_date IS NOT NULL")


def rejected_invoices(sales: DataFrame) -> DataFrame:
    """Return the rows dropped by cleaning, with a reason and whether each duplicate conflicts with the kept record."""
    # Wrap the invoice number in a struct to make the join key null-safe.
    keyed = sales.withColumn("number", struct("invoice_no"))
    valid_sales = keyed.withColumn("day", parse_date("invoice_date")).dropna(
        subset="day"
    )
    key_counts = valid_sales.groupBy("number").agg(
        F.min("row_seq").alias("kept_row_seq"), count("*").alias("sent")
    )
    duplicate_keys, row_count = materialize_with_count(key_counts.where("sent > 1"))
    content_expr = "struct(day, customer_id, shopping_mall, product_id_list) AS content"
    records = valid_sales.selectExpr("number", "row_seq", "invoice_date", content_expr)
    versions = store(join_dimension(records, duplicate_keys, "number", rows=row_count))

    originals = versions.where("row_seq = kept_row_seq").selectExpr(
        "kept_row_seq", "content AS kept_content"
    )
    duplicates = join_dimension(
        versions.where("row_seq != kept_row_seq"), originals, "kept_row_seq"
    ).selectExpr(
        "row_seq",
        "number.invoice_no",
        "invoice_date",
        "'duplicate_invoice' AS reason",
        "kept_row_seq",
        "NOT content <=> kept_content AS conflicts",
    )
    invalid_sales = filter_invalid_dates(sales).selectExpr(
        "row_seq", "invoice_no", "invoice_date", "'invalid_date' AS reason"
    )
    return duplicates.unionByName(invalid_sales, allowMissingColumns=True)


def explode_product_lists(invoices: DataFrame) -> DataFrame:
    """Explode product lists into ``position`` and trimmed ``product_id``. A null list yields one null element."""
    elements = posexplode_outer(split_list("product_id_list")).alias(
        "position", "product_id"
    )
    return (
        invoices.select("*", elements)
        .withColumns(
            {"position": coalesce("position", lit(0)), "product_id": trim("product_id")}
        )
        .drop("product_id_list")
    )
