"""Two-pass exact deduplication. The second pass shuffles only candidate duplicates."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from cohortforge.llm.batches import with_text_columns
from cohortforge.llm.bloom import MAX_FILTER_BYTES, build_duplicate_key_filter
from cohortforge.llm.columns import (
    ASCII_WHITESPACE,
    salt_count,
    unused_column_names,
    text_or_empty,
)
from cohortforge.session import store


def _digests(texts: pa.Array) -> list[bytes]:
    whitespace = ASCII_WHITESPACE.encode()
    return [
        sha256(text.translate(None, whitespace)).digest() for text in texts.to_pylist()
    ]


def _filter_keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digest[:8] for digest in digests), "<i8")


def mark_exact_copies(
    docs_df: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Flag duplicate texts, ignoring whitespace, by adding ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are hashed with ASCII whitespace removed. Each group keeps the text with the most code points, breaking ties
    by smallest id. The first pass builds a Bloom filter of duplicate digests, capped at ``max_filter_bytes``. In the
    second, rows not in the filter go straight to the output. The rest are grouped by full digest, so a false positive
    costs time but never drops a document.

    Null text is treated as empty, so it matches any blank text. Null ids lose ties. Exactly one of a set of identical
    rows is kept. Texts are hashed without truncation, and empty input produces empty output. Added columns overwrite
    input columns of the same name; all other columns pass through.
    """
    keys_df = with_text_columns(
        docs_df,
        lambda: lambda texts: {"key": _filter_keys(_digests(texts))},
        "key long",
    )
    bloom = build_duplicate_key_filter(
        keys_df.select("key"), docs_df.count(), max_filter_bytes
    )
    (hit_col,) = unused_column_names(docs_df, "suspect")

    def probe(texts: pa.Array) -> dict:
        digests = _digests(texts)
        return {
            "text_sha256": [digest.hex() for digest in digests],
            hit_col: bloom.may_hold(_filter_keys(digests)),
        }

    probed_df = with_text_columns(
        docs_df, lambda: probe, f"text_sha256 string, {hit_col} boolean"
    )
    singleton_cols = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    unique_df = probed_df.where(~col(hit_col)).withColumns(singleton_cols)
    return unique_df.unionByName(
        _select_canonical_documents(probed_df.where(col(hit_col)))
    ).drop(hit_col)


def drop_exact_copies(docs_df: DataFrame) -> DataFrame:
    """Return the rows kept by ``mark_exact_copies``, with their digest and duplicate group size."""
    return mark_exact_copies(docs_df).where("kept").drop("keep_id", "kept")


def _select_canonical_documents(df: DataFrame) -> DataFrame:
    """Mark the canonical row for each digest. The aggregation and join are salted to avoid skew from large groups."""
    rank, salt, best, size = unused_column_names(df, "rank", "salt", "best", "size")
    sort_key = struct(
        (-length(text_or_empty())).alias("shortness"),
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("spacing"),
        monotonically_increasing_id().alias("row"),
    )
    ranked_df = store(df.withColumn(rank, sort_key)).withColumn(
        salt, pmod(F.hash(rank), salt_count(df))
    )
    partial_agg_df = ranked_df.groupBy("text_sha256", salt).agg(
        F.min(rank).alias(best), count("*").alias(size)
    )
    window = Window.partitionBy("text_sha256")
    group_stats_df = partial_agg_df.withColumns(
        {best: F.min(best).over(window), size: F.sum(size).over(window)}
    )
    output_cols = {
        "keep_id": col(best)["doc_id"],
        "group_size": col(size),
        "kept": col(rank) == col(best),
    }
    return (
        ranked_df.join(group_stats_df, ["text_sha256", salt])
        .withColumns(output_cols)
        .drop(rank, salt, best, size)
    )
