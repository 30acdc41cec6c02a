"""Input loaders shared across jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortforge.functions.vectors import is_valid_vector
from cohortforge.operators.feature_table import FeatureTable
from cohortforge.operators.features import build_features
from cohortforge.operators.points import Points
from cohortforge.operators.preparation import prepare_model_input
from cohortforge.operators.retail import Retail, baskets, store_with_latest_date
from cohortforge.sources.tables import VECTOR_WIDTH, read_path, read_table, table_path

RETAIL_TABLES = ("invoices", "shoppers", "products")


def retail_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in RETAIL_TABLES]


def read_retail(
    spark: SparkSession, data_dir: str, payment_per_sale: bool = False
) -> Retail:
    return Retail(
        *(
            read_path(spark, table_path(data_dir, name), name, payment_per_sale)
            for name in RETAIL_TABLES
        )
    )


def load_baskets_with_reference_date(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, date | None]:
    """Materialize basket dates and amounts, and return them with the reference date."""
    columns = ("customer_id", "invoice_date", "invoice_amount", "item_count", "counted")
    return store_with_latest_date(
        baskets(read_retail(spark, data_dir)).select(*columns)
    )


def default_model_input(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Build the default unscaled model input: all customers, spend capped, dispersion features log-transformed."""
    return prepare_model_input(build_features(read_retail(spark, data_dir)).table).table


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``shopper_vectors`` rows whose vector is complete and finite."""
    return read_table(spark, data_dir, "shopper_vectors").where(
        is_valid_vector(col("vector"), VECTOR_WIDTH)
    )


def read_points(spark: SparkSession, data_dir: str) -> Points:
    return Points.of(read_vectors(spark, data_dir), VECTOR_WIDTH)


def read_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``persona`` of every labelled customer, including those with an invalid vector."""
    return (
        read_table(spark, data_dir, "shopper_vectors")
        .select("customer_id", "persona")
        .dropna()
    )
