"""Pipeline stages from raw documents to training sequences. Each takes a session, the documents and their directory.

All stages but the last return their input columns. Each inherits its operator's handling of nulls, duplicate rows
and empty DataFrames, and columns outside the document schema pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cohortforge.llm.columns import WORD_PATTERN
from cohortforge.llm.language_id import (
    fit_language_identifier,
    has_letter,
    identify_languages,
)
from cohortforge.llm.line_dedup import remove_repeated_lines
from cohortforge.llm.mixing import mix_sources
from cohortforge.llm.near_dedup import drop_near_duplicates
from cohortforge.llm.packing import pack_examples
from cohortforge.llm.queries import MIX, PACKING, tokenizer_file

MIN_LANGUAGE_SCORE = 0.5


def _apply_preserving_original(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator with the non-text columns saved in an ``original`` struct, so it cannot overwrite them."""
    return operator(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("original"))
    )


def _restore_original_columns(result_df: DataFrame, input_df: DataFrame) -> DataFrame:
    return result_df.select(
        *(
            col(name) if name == "text" else col("original")[name].alias(name)
            for name in input_df.columns
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no letters, and those where no language learned from ``lang`` gets at least half the votes.

    If no document is labelled there is no training data, so only documents with no letters are dropped.
    """
    identifier = fit_language_identifier(docs)
    if not identifier.languages:
        return docs.where(has_letter())
    predictions_df = _apply_preserving_original(
        docs, lambda df: identify_languages(df, identifier)
    )
    return _restore_original_columns(
        predictions_df.where(col("lang_score") >= MIN_LANGUAGE_SCORE), docs
    )


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate three-line spans, drop documents that become blank as a result, and update ``n_chars``."""
    cleaned_df = _apply_preserving_original(docs, remove_repeated_lines).where(
        (col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return _restore_original_columns(cleaned_df, docs)
    n_chars = when(col("n_removed_lines") > 0, length("text")).otherwise(
        col("original.n_chars")
    )
    return _restore_original_columns(
        cleaned_df.withColumn(
            "original", col("original").withField("n_chars", n_chars)
        ),
        docs,
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity threshold 0.8), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source matches its production weight."""
    return mix_sources(docs, **MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into padded sequences of 2,048 token ids."""
    return pack_examples(docs, tokenizer_file(), **PACKING)
