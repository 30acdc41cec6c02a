"""Load CSV deliveries whose files differ in header spelling and column order.

All functions work on a table of text lines ``(file_name, line_no, line_text)``, so one huge file is processed with
the same parallelism as many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from cohortforge.functions import csv
from cohortforge.functions.text import parse_number
from cohortforge.operators.joins import join_dimension
from cohortforge.session import materialize

# Required columns for each kind of file. A file's kind is the prefix of its name.
REQUIRED_COLUMNS = {
    "sales": (
        "invoice_no",
        "customer_id",
        "invoice_date",
        "shopping_mall",
        "product_id_list",
    ),
    "customers": ("customer_id", "gender", "age", "payment_method"),
    "products": ("product_id", "category", "price"),
}
NUMERIC_COLUMNS = ("age", "price")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as numbered lines. ``path`` is a file, a directory or a glob.

    Lines are numbered within each file split, then offset by the line counts of the preceding splits.
    """
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = splits.select(
        "file_name", "split", (cumulative_lines - col("last")).alias("shift")
    )
    with_offsets = lines.join(offsets, ["file_name", "split"])
    return with_offsets.select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def _is_of_kind(kind: str) -> Column:
    return col("file_name").startswith(f"{kind}_")


def filter_lines_by_kind(lines: DataFrame, kind: str) -> DataFrame:
    return lines.where(_is_of_kind(kind))


def check_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its kind, header, missing and extra columns, and data line count."""
    is_header = col("line_no") == 1
    distinct_lines = lines.select(
        "file_name",
        "line_no",
        when(is_header, col("line_text")).alias("header_text"),
        ((col("line_no") > 1) & (col("line_text") != "")).alias("is_data"),
    ).distinct()
    per_file = distinct_lines.groupBy("file_name").agg(
        F.max("header_text").alias("header_text"),
        count_if("is_data").alias("data_lines"),
    )
    kind = coalesce(*(when(_is_of_kind(name), name) for name in REQUIRED_COLUMNS))
    required = coalesce(
        *(
            when(_is_of_kind(name), lit(list(columns)))
            for name, columns in REQUIRED_COLUMNS.items()
        ),
        array().cast("array<string>"),
    )
    missing = array_sort(array_except(required, "header"))
    return per_file.withColumn("header", csv.header_names(col("header_text"))).select(
        "file_name",
        kind.alias("kind"),
        "header",
        missing.alias("missing"),
        array_sort(array_except("header", required)).alias("extra"),
        (kind.isNotNull() & (size(missing) == 0)).alias("usable"),
        "data_lines",
    )


def _get_file_layouts(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return the field count and the 1-based positions of ``columns`` for each file that has all of them."""
    headers = lines.where("line_no = 1").select(
        "file_name", csv.header_names(col("line_text")).alias("header")
    )
    positions = transform(
        lit(list(columns)), lambda name: array_position("header", name).cast("int")
    )
    layouts = headers.select(
        "file_name", size("header").alias("width"), positions.alias("places")
    )
    return layouts.where(array_min("places") > 0).distinct()


def parse_lines(
    lines: DataFrame, kind: str, payment_per_sale: bool = False
) -> DataFrame:
    """Parse each distinct non-empty data line into a ``status`` and the typed columns for ``kind``.

    The status is ``bad_header`` if the file lacks a required column, ``malformed`` for extra fields or invalid
    quoting, else ``ok``. Rejected lines have null columns and keep their raw text in ``rejected_text``.
    With ``payment_per_sale``, sales files also require a ``payment_method`` column.
    """
    columns = REQUIRED_COLUMNS[kind] + (
        ("payment_method",) if payment_per_sale and kind == "sales" else ()
    )
    layouts = materialize(_get_file_layouts(lines, columns))
    data = lines.where("line_no > 1 AND line_text != ''")
    with_layout = join_dimension(
        data.distinct(), layouts, "file_name", "left", rows=layouts.count(), like=data
    )

    text = col("line_text")
    status = (
        when(col("width").isNull(), "bad_header")
        .when((size("fields") > col("width")) | ~csv.is_well_quoted(text), "malformed")
        .otherwise("ok")
    )
    tokenized = with_layout.withColumn("fields", csv.raw_fields(text)).withColumn(
        "status", status
    )
    is_ok = col("status") == "ok"
    extracted = tokenized.withColumns(
        {
            name: when(is_ok, try_element_at("fields", col("places")[i]))
            for i, name in enumerate(columns)
        }
    )

    def parse_column(name: str) -> Column:
        value = csv.field_value(col(name))
        return (parse_number(value) if name in NUMERIC_COLUMNS else value).alias(name)

    return extracted.select(
        "file_name",
        "line_no",
        "status",
        *map(parse_column, columns),
        when(~is_ok, text).alias("rejected_text"),
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("status = 'ok'").drop("status", "rejected_text")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("status != 'ok'").selectExpr(
        "file_name", "line_no", "status", "rejected_text AS line_text"
    )


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files whose header lacks a required column, with their rejected line counts."""
    return (
        parsed.where("status = 'bad_header'")
        .groupBy("file_name")
        .agg(count("*").alias("lines"))
    )


def with_row_seq(frame: DataFrame) -> DataFrame:
    """Replace file name and line number with the sortable ``row_seq`` that the cleaning operators expect."""
    return frame.withColumn("row_seq", struct("file_name", "line_no")).drop(
        "file_name", "line_no"
    )
