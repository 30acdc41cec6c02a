"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "invoices": (
        "row_seq bigint, invoice_no string, customer_id string, invoice_date string, "
        "shopping_mall string, product_id_list string, received_at timestamp"
    ),
    "shoppers": "customer_id string, gender string, age int, payment_method string",
    "products": "product_id string, category string, price double",
    "export_lines": "file_name string, line_no bigint, line_text string",
    "shopper_vectors": "customer_id string, vector array<double>, persona int",
}

# The number of behaviour scores in a valid row of shopper_vectors.
VECTOR_WIDTH = 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_path(
    spark: SparkSession, path: str, name: str, payment_per_sale: bool = False
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of the table ``name``.

    With ``payment_per_sale``, the invoices schema also includes ``payment_method``.
    """
    schema = SCHEMAS[name] + (
        ", payment_method string" if payment_per_sale and name == "invoices" else ""
    )
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"the {name} table is missing: {path}") from None
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_path(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a streaming file source."""
    # The braces make the path a glob, which the file source accepts for a single file as well as for a directory.
    path = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
