"""Exact Jaccard similarity joins on shingle sets: candidate pair generation and verification.

``shingle_sets`` is a materialized DataFrame with columns ``node``, ``size``, ``shingles`` and ``parity``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    row_number,
    shiftright,
    when,
)

from cohortforge.llm.minhash import PARITY_WORDS
from cohortforge.operators.joins import join_dimension
from cohortforge.session import store


def meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with the given sizes and overlap meet the threshold, using integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (
        size_a + size_b - overlap
    )


def verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter the materialized ``pairs (a, b)`` to those whose full sets meet the threshold. Skewed nodes are salted."""
    joined = pairs
    for side in "ab":
        joined = join_dimension(
            joined,
            shingle_sets.select("node", "shingles").toDF(side, f"of_{side}"),
            side,
            like=pairs,
        )
    # Equivalent to ``meets_jaccard_threshold``, rearranged so that the intersection is computed only once.
    overlap = F.size(array_intersect("of_a", "of_b")).cast("long")
    total_size = F.size("of_a").cast("long") + F.size("of_b")
    return joined.where(
        (threshold.denominator + threshold.numerator) * overlap
        >= threshold.numerator * total_size
    )["a", "b"]


def _build_prefix_index(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set's prefix: enough of its rarest shingles that any match in another ``component`` must share one.

    ``onward`` is the suffix length, including the current shingle. Shingles found in only one component can't match
    across components. They sort first and are omitted from the index, so a mostly unique text produces no rows.
    """
    postings = shingle_sets.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    spans_components = (F.min("component") < F.max("component")).alias("contested")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), spans_components
    )
    shared_postings = postings.join(
        store(shingle_stats.where("contested").drop("contested")), "shingle"
    )
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), desc("shingle"))
    )
    ranked = shared_postings.withColumn("onward", suffix_length.cast("long")).drop(
        "holders"
    )
    in_prefix = meets_jaccard_threshold(
        col("onward"), col("size"), col("onward"), threshold
    )
    return store(
        ranked.where(in_prefix).join(shingle_sets.select("node", "parity"), "node")
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.select(
        "shingle",
        *(col(c).alias(f"{c}_{suffix}") for c in df.columns if c != "shingle"),
    )


def _may_meet_threshold(size_b: Column, threshold: Fraction) -> Column:
    """Check whether a pair can match, bounding its overlap by suffix lengths and, if both are known, parity bitmaps."""
    size_a = col("size_a")
    hamming_distance = sum(
        bit_count(col("parity_a")[i].bitwiseXOR(col("parity_b")[i]))
        for i in range(PARITY_WORDS)
    )
    return meets_jaccard_threshold(
        least(
            "onward_a", "onward_b", shiftright(size_a + size_b - hamming_distance, 1)
        ),
        size_a,
        size_b,
        threshold,
    )


def find_candidate_pairs(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Use prefix filtering to find candidate pairs ``(a, b)`` that include every match across components.

    As in Xiao et al. (2008), two similar sets must share one of their rarest shingles, and both suffixes from the first
    such shingle must be long enough. Shingles from common passages seldom appear in a prefix. Before pairing, an index
    entry is pruned if its suffix is too short to match even the smallest candidate, which removes the peripheral
    members of a large cluster. Sets are then joined to per-component aggregates first, so members of the same component
    are never paired.
    """
    suffix_length, size, size_a, size_b = map(
        col, ("onward", "size", "size_a", "size_b")
    )
    prefixes = _build_prefix_index(shingle_sets, threshold)
    # A shorter prefix is sufficient when the other set is at least as large.
    smaller_set_prefixes = prefixes.where(
        meets_jaccard_threshold(suffix_length, size, size, threshold)
    )
    min_sizes = store(
        smaller_set_prefixes.groupBy("shingle").agg(F.min("size").alias("smallest"))
    )
    can_match = (size >= col("smallest")) & meets_jaccard_threshold(
        suffix_length, col("smallest"), size, threshold
    )
    larger_set_prefixes = store(
        prefixes.join(min_sizes, "shingle").where(can_match).drop("smallest")
    )

    component_bounds = larger_set_prefixes.groupBy("shingle", "component").agg(
        F.max("onward").alias("onward"),
        F.min("size").alias("size"),
        when(count("*") == 1, first("parity")).alias("parity"),
    )
    component_matches = (
        _suffix_columns(smaller_set_prefixes, "a")
        .join(_suffix_columns(store(component_bounds), "b"), "shingle")
        .where("component_a != component_b")
    )
    component_matches = component_matches.where(
        _may_meet_threshold(greatest(size_a, size_b), threshold)
    ).drop("onward_b", "size_b", "parity_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (col("node_a") < col("node_b"))
    )
    pairs = component_matches.join(
        _suffix_columns(larger_set_prefixes, "b"), ["shingle", "component_b"]
    ).where(is_ordered & _may_meet_threshold(size_b, threshold))
    return pairs.selectExpr("node_a AS a", "node_b AS b").distinct()
