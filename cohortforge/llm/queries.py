"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    expr,
    inline,
    length,
    lit,
    size,
    sort_array,
)

from cohortforge.llm.columns import held_out
from cohortforge.llm.exact_dedup import mark_exact_copies
from cohortforge.llm.html_extraction import extract_main_text, fit_block_labeller
from cohortforge.llm.language_id import fit_language_identifier, identify_languages
from cohortforge.llm.licenses import scan_licenses
from cohortforge.llm.line_dedup import remove_repeated_lines
from cohortforge.llm.lm_scoring import score_documents
from cohortforge.llm.mixing import plan_mix
from cohortforge.llm.near_dedup import NearDedupOptions, mark_near_duplicates
from cohortforge.llm.packing import pack_examples
from cohortforge.llm.quality_rules import apply_quality_rules
from cohortforge.sources.tables import table_path

MIX = {"weights": (5, 2, 1), "scale": 1.5, "most_passes": 2}
# Documents may be split when padding would otherwise exceed 1% of a sequence.
PACKING = {"end_id": 1, "most_padding": 20}
TOKENIZER = "word_bpe_49k.json"
# License phrases and quality rules that are also reported separately.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
BASE_RULES = ("too_short", "repeated_words")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder that holds {TOKENIZER}, or set TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, TOKENIZER)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, ignoring whitespace, and return the id of the retained copy for each document."""
    marked = mark_exact_copies(read_documents(spark, data_dir).select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans from each document and report what was removed."""
    cleaned = remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "removed_spans"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model and a token-count baseline (20% holdout)."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", held_out(5).alias("held_out")
    )
    scored = score_documents(
        docs, training=~col("held_out"), keep=("doc_id", "held_out")
    )
    return scored[
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(read_documents(spark, data_dir), **MIX).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, restriction score and base notice positions."""
    scanned = scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    return scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document segment's position in the packed sequences, with a checksum of its token ids."""
    sequences = pack_examples(
        read_documents(spark, data_dir), tokenizer_file(tokenizer_dir), **PACKING
    )
    segments = sequences.select("sequence_id", "ids", inline("segments"))
    checksum = expr("crc32(substring(ids, 4 * offset + 1, 4 * length)) AS ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, holding out a third from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out(3).alias("held_out")
    )
    predictions = identify_languages(
        docs.drop("lang"), fit_language_identifier(docs.where("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select(
        "page_id", "url", "html"
    )
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.85, and whether it is kept."""
    marked = mark_near_duplicates(
        read_documents(spark, data_dir), NearDedupOptions(threshold=0.85)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality counts, its failed rules, and whether it is kept."""
    base_failed = arrays_overlap("failed_rules", lit(list(BASE_RULES))).alias(
        "base_failed"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_quality_rules(read_documents(spark, data_dir))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, base_failed, "kept", failed_rules)
