"""Column expressions shared by the corpus operators. All use native Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def held_out(num_folds: int) -> Column:
    """Flag one of ``num_folds`` deterministic folds as the holdout, by CRC32 of ``doc_id``. Null ids are excluded."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 1, lit(False))


def document_key() -> Column:
    """Build a composite key from the id and text hash to distinguish documents with null or duplicate ids.

    Keys sort by id, with nulls last.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that don't collide with the columns of ``df``."""
    existing, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + name in existing for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so later filters reuse the computed values.

    Spark pushes a filter below projections by inlining each column's full expression, which re-evaluates shared
    subexpressions. It doesn't push one below a generator, so the values go through a single-row ``explode``.
    """
    (values_col,) = unused_column_names(df, "values")
    record = struct(*(column.alias(name) for name, column in columns.items()))
    exploded_df = df.withColumn(values_col, explode(array(record)))
    return exploded_df.withColumns(
        {name: col(values_col)[name] for name in columns}
    ).drop(values_col)


def salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets needed to spread rows evenly, even if they all share one key."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
