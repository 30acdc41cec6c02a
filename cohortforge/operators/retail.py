"""Join the sales feed to the customer and product master tables, at line and invoice grain."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from cohortforge.functions.text import is_finite
from cohortforge.operators import cleaning
from cohortforge.operators.joins import (
    estimated_bytes,
    fits_broadcast,
    join_dimension,
    salted_join,
)
from cohortforge.session import materialize_with_count, store_with_metrics, task_slots

PROFILE_COLUMNS = ("gender", "age", "payment_method")
BASKET_KEYS = ("row_seq", "invoice_no", "customer_id", "invoice_date", "shopping_mall")
# Each task sorts and aggregates all its invoices at once, using about 40x their Parquet size in memory.
FEED_BYTES_PER_TASK = 4 << 20
# An estimated task count above this means Spark doesn't know the feed's size.
MAX_FEED_TASKS = 100_000
# A row takes over 100 bytes when broadcast but as few as two in Parquet, so file size alone is not a safe limit.
MOST_BROADCAST_ROWS = 4_000_000
# Skip the row count check for master tables whose files are no larger than this.
SMALL_MASTER_BYTES = 1 << 19
# Above this customer count, join only the ids without exactly one profile, broadcasting up to the byte limit below.
FEW_CUSTOMERS = 500_000
IRREGULAR_CUSTOMER_BYTES = 64 << 20


def _is_small(master: DataFrame, max_rows: int) -> bool:
    return fits_broadcast(master) and (
        estimated_bytes(master) <= SMALL_MASTER_BYTES or master.count() <= max_rows
    )


def _with_row_counts(
    master: DataFrame, columns: list[str], name: str, repeated_ids: bool
) -> DataFrame:
    if repeated_ids:
        return master.groupBy(columns).agg(count("*").alias(name))
    return master.select(*columns, lit(1).cast("long").alias(name))


def build_catalogue(products: DataFrame, repeated_ids: bool = False) -> DataFrame:
    """Return products with a finite price. ``units`` is the number of lines each matching invoice item represents."""
    return _with_row_counts(
        products.where(is_finite("price")),
        ["product_id", "category", "price"],
        "units",
        repeated_ids,
    )


@dataclass(frozen=True)
class Retail:
    """The sales, customer and product inputs to the feature build.

    Source master tables may contain duplicate ids (``repeated_ids``). Every duplicate then matches, and ``shoppers``
    needs a ``row_seq``. Identical records are aggregated into a count before joining, which acts as a weight and
    avoids join fan-out. With ``payment_per_sale``, the feed's ``payment_method`` overrides the customer's.
    """

    sales: DataFrame
    shoppers: DataFrame
    products: DataFrame
    repeated_ids: bool = False
    payment_per_sale: bool = False

    @property
    def catalogue(self) -> DataFrame:
        return build_catalogue(self.products, self.repeated_ids)

    @property
    def sale_attributes(self) -> tuple[str, ...]:
        return ("payment_method",) if self.payment_per_sale else ()

    @property
    def profiles(self) -> DataFrame:
        """Customer records with no nulls in the required columns."""
        required_cols = [
            name for name in PROFILE_COLUMNS if name not in self.sale_attributes
        ]
        return self.shoppers.dropna(subset=["customer_id", *required_cols])

    @property
    def known_customers(self) -> DataFrame:
        return _with_row_counts(
            self.profiles, ["customer_id"], "profile_copies", self.repeated_ids
        )

    @property
    def feed_tasks(self) -> int:
        """Task count that bounds the invoices per task, or 0 if the feed is small or its size is unknown."""
        num_tasks = math.ceil(estimated_bytes(self.sales) / FEED_BYTES_PER_TASK)
        return (
            num_tasks
            if task_slots(self.sales.sparkSession) < num_tasks <= MAX_FEED_TASKS
            else 0
        )

    def _with_master(
        self, rows: DataFrame, master: DataFrame, key: str, how: str, like: DataFrame
    ) -> DataFrame:
        if _is_small(master, MOST_BROADCAST_ROWS):
            return rows.join(broadcast(master), key, how)
        return salted_join(rows, master, key, how, like, self.feed_tasks)

    def with_products(
        self, lines: DataFrame, products: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return self._with_master(
            lines,
            products,
            "product_id",
            how,
            cleaning.explode_product_lists(self.sales),
        )

    def with_customers(
        self, rows: DataFrame, customers: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return self._with_master(rows, customers, "customer_id", how, self.sales)

    def with_profile_copies(self, invoices: DataFrame) -> DataFrame:
        """Add ``profile_copies`` to the feed's invoices: the customer's number of complete profiles, or null if none.

        Most customers have exactly one. For a large master table, only the feed's customers with a different count
        are joined to the invoices, which usually avoids a shuffle.
        """
        if _is_small(profile_counts := self.known_customers, FEW_CUSTOMERS):
            return invoices.join(broadcast(profile_counts), "customer_id", "left")
        customers = (
            self.sales.select("customer_id")
            .distinct()
            .join(profile_counts.hint("merge"), "customer_id", "left")
        )
        anomalies, row_count = materialize_with_count(
            customers.fillna({"profile_copies": 0}).where("profile_copies != 1")
        )
        joined = join_dimension(
            invoices,
            anomalies,
            "customer_id",
            "left",
            row_count,
            self.sales,
            self.feed_tasks,
            IRREGULAR_CUSTOMER_BYTES,
        )
        profile_count_sql = (
            "IF(customer_id IS NULL, NULL, nullif(coalesce(profile_copies, 1), 0))"
        )
        return joined.withColumn("profile_copies", expr(profile_count_sql))


def transaction_lines(retail: Retail, how: str = "inner") -> DataFrame:
    """Return one row per unit sold, with product and customer attributes. A ``left`` join keeps unmatched items."""
    invoices = cleaning.clean_invoices(retail.sales).select(*cleaning.INVOICE_COLUMNS)
    enriched = retail.with_customers(
        invoices, retail.profiles.select("customer_id", *PROFILE_COLUMNS), how
    )
    priced_products = retail.products.where(is_finite("price")).select(
        "product_id", "category", "price"
    )
    lines = retail.with_products(
        cleaning.explode_product_lists(enriched), priced_products, how
    )
    return lines.select(
        "row_seq",
        "position",
        *BASKET_KEYS[1:],
        "product_id",
        "category",
        "price",
        *PROFILE_COLUMNS,
    )


def explode_invoice_lines(retail: Retail) -> DataFrame:
    """Explode invoices into lines, each with a ``status`` of ``kept`` or the cleaning rule that drops it."""
    status = "CASE WHEN price IS NULL THEN 'invalid_product' WHEN gender IS NULL THEN 'missing_profile' ELSE 'kept' END"
    return transaction_lines(retail, "left").withColumn("status", expr(status))


def baskets(retail: Retail, aggregates: Mapping[str, str] | None = None) -> DataFrame:
    """Return one row per cleaned invoice, including invoices with no valid lines.

    ``item_count`` and ``invoice_amount`` cover valid lines: those with a priced product and a complete customer profile.
    An invoice is ``counted`` towards visits and spending if it has a valid line, an invoice number and a mall.
    ``aggregates`` are additional SQL aggregates over the invoice's items, which include the catalogue columns
    (null for an unknown product).
    """
    num_tasks = retail.feed_tasks
    invoices = cleaning.clean_invoices(retail.sales, num_tasks).select(
        *cleaning.INVOICE_COLUMNS, *retail.sale_attributes
    )
    items = retail.with_products(
        cleaning.explode_product_lists(invoices), retail.catalogue, "left"
    )
    # Only a broadcast join preserves the partitioning by invoice from the cleaning step.
    if num_tasks and not _is_small(retail.catalogue, MOST_BROADCAST_ROWS):
        items = items.repartition(num_tasks, "invoice_no")
    totals = items.groupBy(*BASKET_KEYS, *retail.sale_attributes).agg(
        expr("coalesce(sum(units), 0) AS priced_units"),
        expr("sum(price * units) AS priced_amount"),
        *(expr(f"{sql} AS {name}") for name, sql in (aggregates or {}).items()),
    )
    enriched = retail.with_profile_copies(totals)
    if retail.payment_per_sale:
        enriched = enriched.withColumn(
            "profile_copies", expr("IF(payment_method IS NULL, NULL, profile_copies)")
        )
    return enriched.selectExpr(
        "* EXCEPT (priced_amount)",
        "coalesce(priced_units * profile_copies, 0) AS item_count",
        "priced_amount * profile_copies AS invoice_amount",
    ).selectExpr(
        "*",
        "item_count > 0 AND invoice_no IS NOT NULL AND shopping_mall IS NOT NULL AS counted",
    )


def get_latest_date(invoices: DataFrame) -> date | None:
    """Return the reference date for recency: the latest date of any cleaned invoice, ``counted`` or not."""
    return invoices.agg(F.max("invoice_date")).first()[0]


def store_with_latest_date(invoices: DataFrame) -> tuple[DataFrame, date | None]:
    """Store invoices as Parquet to allow column pruning, computing the latest invoice date in the same pass."""
    stored, metrics = store_with_metrics(
        invoices, latest=F.max("invoice_date").cast("string")
    )
    return stored, metrics["latest"] and date.fromisoformat(metrics["latest"])
