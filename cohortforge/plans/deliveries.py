"""Jobs that validate and load delivered CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortforge.operators.retail import Retail
from cohortforge.session import run_concurrently, materialize, store
from cohortforge.sources import deliveries
from cohortforge.sources.results import ResultFolder
from cohortforge.sources.tables import read_table


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file's header has the required columns for its file type."""
    return deliveries.check_headers(read_table(spark, data_dir, "export_lines"))


def parse_delivery(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return deliveries.parse_lines(
        deliveries.filter_lines_by_kind(
            read_table(spark, data_dir, "export_lines"), kind
        ),
        kind,
    )


def _build_quarantine_tables(parsed_df: DataFrame, kind: str) -> dict[str, DataFrame]:
    return {
        f"quarantine/{kind}": deliveries.get_rejected_lines(parsed_df),
        f"quarantine/{kind}_files": deliveries.get_rejected_files(parsed_df),
    }


def _load_delivery(
    spark: SparkSession, data_dir: str, kind: str, out_dir: str | None
) -> DataFrame:
    parsed_df = materialize(parse_delivery(spark, data_dir, kind))
    tables = {
        kind: deliveries.get_valid_rows(parsed_df),
        **_build_quarantine_tables(parsed_df, kind),
    }
    ResultFolder.at(spark, out_dir, f"load_{kind}").write_tables(tables)
    return parsed_df.drop("rejected_text")


def retail_from_lines(
    lines: Mapping[str, DataFrame],
    results: ResultFolder,
    payment_per_sale: bool = False,
) -> Retail:
    """Parse the lines of each file type into the pipeline's input tables, quarantining unparseable lines and files."""

    def load_table(kind: str) -> DataFrame:
        if lines[kind].isEmpty():
            raise FileNotFoundError(f"the delivery has no {kind} file")
        parsed_df = materialize(
            deliveries.parse_lines(lines[kind], kind, payment_per_sale)
        )
        results.write_tables(_build_quarantine_tables(parsed_df, kind))
        return store(deliveries.with_row_seq(deliveries.get_valid_rows(parsed_df)))

    tables = run_concurrently(
        results.spark,
        *(partial(load_table, kind) for kind in ("sales", "customers", "products")),
    )
    return Retail(*tables, repeated_ids=True)


def load_sales_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the sales files into one table, quarantine unparseable lines, and return each line with its status."""
    return _load_delivery(spark, data_dir, "sales", out_dir)


def load_customers_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the customer files into one table, quarantine unparseable lines, and return each line with its status."""
    return _load_delivery(spark, data_dir, "customers", out_dir)


def load_products_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the product files into one table, quarantine unparseable lines, and return each line with its status."""
    return _load_delivery(spark, data_dir, "products", out_dir)
