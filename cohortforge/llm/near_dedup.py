"""Near-duplicate detection using MinHash LSH with tensored banding, verified against the full shingle sets.

Documents with identical sets form one node. Buckets are never expanded into all pairs. Members are first compared with
their bucket's leader, which resolves a cluster of duplicates with one comparison each. Members of unresolved buckets,
such as those caused by a frequently quoted passage, then go through an exact prefix filter. Bucket size is not capped.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    explode,
    expr,
    first,
    getbit,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from cohortforge.functions.arrays import to_list_array
from cohortforge.llm.batches import list_column, with_text_columns
from cohortforge.llm.bloom import filter_of
from cohortforge.llm.columns import document_key, unused_column_names
from cohortforge.llm.connected import connected_components
from cohortforge.llm.minhash import ShingleSets, required_half_keys
from cohortforge.llm.set_links import (
    verify_candidate_pairs,
    find_candidate_pairs,
    meets_jaccard_threshold,
)
from cohortforge.operators.joins import join_dimension
from cohortforge.operators.ordering import first_per_key
from cohortforge.session import store, store_with_count

# Small enough that a chunk's shingles stay in the CPU cache across all hash functions.
SKETCH_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class NearDedupOptions:
    """Options for matching sets of ``shingle_words``-word shingles at a Jaccard similarity of at least ``threshold``.

    The number of LSH tables is chosen so that a pair exactly at the threshold has a false negative probability of at
    most ``most_misses``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    most_misses: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold lies in (0, 1], and a shingle has at least one word"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def _compute_sketches(docs: DataFrame, options: NearDedupOptions) -> DataFrame:
    num_half_keys = required_half_keys(options.threshold, options.most_misses)

    def sketch_texts(texts: pa.Array) -> dict:
        shingle_sets = ShingleSets(texts, options.shingle_words)
        return {
            "size": shingle_sets.sizes,
            "digest": shingle_sets.digests(),
            "halves": to_list_array(
                shingle_sets.half_keys(num_half_keys, options.seed)
            ),
        }

    schema = "size long, digest binary, halves array<long>"
    return with_text_columns(
        docs, lambda: sketch_texts, schema, chunk_bytes=SKETCH_CHUNK_BYTES
    ).drop("text")


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, size, crowd)`` for LSH buckets with multiple nodes; ``crowd`` is the bucket size.

    A bucket key can only collide if both its half keys do. Most nodes share no half key and so generate no bucket keys.
    Near duplicates collide in most tables, so buckets with identical members are deduplicated.
    """
    half_keys = nodes.select("node", posexplode("halves").alias("slot", "half"))
    half_key_counts = half_keys.groupBy("slot", "half").agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    )
    unshared_masks = (
        half_key_counts.where("holders = 1")
        .groupBy("node")
        .agg(expr("bit_or(shiftleft(1L, slot)) AS unshared"))
    )
    shared_half_keys = F.filter(
        "halves", lambda _, slot: getbit(zeroifnull("unshared"), slot) == 0
    )
    node_half_keys = nodes.join(unshared_masks, "node", "left").select(
        "node", "size", shared_half_keys.alias("halves")
    )

    first_half_keys = store(node_half_keys.where("size(halves) > 1")).select(
        "*", posexplode("halves").alias("slot", "first")
    )
    half_key_pairs = first_half_keys.withColumn(
        "second", explode(F.slice("halves", col("slot") + 2, size("halves")))
    )
    members = half_key_pairs.select(
        xxhash64("first", "second").alias("bucket"), "node", "size"
    )
    membership_fingerprint = struct(
        F.min("node").alias("least"), bit_xor(xxhash64("node")).alias("hash")
    ).alias("roll_call")
    bucket_stats = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("crowd"), membership_fingerprint)
        .where("crowd > 1")
    )
    distinct_buckets = bucket_stats.groupBy("crowd", "roll_call").agg(
        F.min("bucket").alias("bucket")
    )
    return join_dimension(members, store(distinct_buckets.drop("roll_call")), "bucket")


def _bloom_might_contain(doc_keys: DataFrame, count: int) -> Column:
    """Test ``document`` against a Bloom filter of the ``count`` rows in ``doc_keys``, with rare false positives."""
    return filter_of(doc_keys.select(xxhash64("document").alias("key")), count).passes(
        xxhash64("document")
    )


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, count: int, options: NearDedupOptions
) -> DataFrame:
    """Compute the shingle sets of ``candidates``. A Bloom filter keeps nearly all other texts out of the shuffle."""
    maybe_candidate = _bloom_might_contain(candidates, count)
    texts = (
        first_per_key(docs.where(maybe_candidate), "document", lit(0))
        .join(candidates, "document")
        .select("node", "text")
    )

    def shingle_texts(texts: pa.Array) -> dict:
        shingle_sets = ShingleSets(texts, options.shingle_words)
        shingles = list_column(shingle_sets.values.view(np.int64), shingle_sets.offsets)
        return {
            "size": shingle_sets.sizes,
            "shingles": shingles,
            "parity": to_list_array(shingle_sets.parities()),
        }

    return with_text_columns(
        texts,
        lambda: shingle_texts,
        "size long, shingles array<long>, parity array<long>",
    ).drop("text")


def _leader_pairs(
    members: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each member with its bucket's leader, unless their set sizes rule out a match.

    The leader is the node with the largest total bucket size (``company``), usually the cluster's original document.
    """
    scored_members = members.join(candidates.select("node", "company"), "node")
    leaders = store(
        scored_members.groupBy("bucket").agg(
            F.max(struct("company", "node", "size")).alias("leader")
        )
    )
    sizes = col("size"), col("leader.size")
    pairs = join_dimension(members, leaders, "bucket").where(
        meets_jaccard_threshold(least(*sizes), *sizes, threshold)
    )
    return pairs.selectExpr("node AS a", "leader.node AS b").where("a != b").distinct()


def _with_components(frame: DataFrame, components: DataFrame) -> DataFrame:
    return frame.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for buckets where an edge may still be missing between uncompared members."""
    labeled_members = _with_components(
        members.where("crowd > 2").select("bucket", "node"), components
    )
    unresolved_buckets = (
        labeled_members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .where("mixed")
    )
    return (
        join_dimension(
            labeled_members, store(unresolved_buckets), "bucket", "semi", like=members
        )
        .select("node", "component")
        .distinct()
    )


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, options: NearDedupOptions
) -> DataFrame:
    members = store(_bucket_members(nodes))
    bucket_size_totals = members.groupBy("node").agg(F.sum("crowd").alias("company"))
    candidates, count = store_with_count(
        bucket_size_totals.join(nodes.select("node", "document"), "node")
    )
    shingle_sets = store(_compute_shingle_sets(docs, candidates, count, options))

    components = connected_components(
        verify_candidate_pairs(
            store(_leader_pairs(members, candidates, options.ratio)),
            shingle_sets,
            options.ratio,
        )
    )
    unresolved_sets, count = store_with_count(
        shingle_sets.join(_find_unresolved_nodes(members, components), "node")
    )
    if not count:
        return components
    new_edges, count = store_with_count(
        verify_candidate_pairs(
            store(find_candidate_pairs(unresolved_sets, options.ratio)),
            unresolved_sets,
            options.ratio,
        )
    )
    return connected_components(new_edges.union(components)) if count else components


def _assign_duplicate_groups(docs: DataFrame, options: NearDedupOptions) -> DataFrame:
    """Return ``(document, size, keeper, rows)`` per distinct document key; ``keeper`` is its group's smallest key."""
    keyed_docs = docs.select(document_key().alias("document"), "text")
    sketches = store(_compute_sketches(keyed_docs, options))
    agg_exprs = (
        F.min("document").alias("document"),
        first("size").alias("size"),
        first("halves").alias("halves"),
    )
    distinct_sets = sketches.where("size > 0").groupBy("digest").agg(*agg_exprs)
    nodes = store(distinct_sets.withColumn("node", monotonically_increasing_id()))

    labeled_nodes = store(
        _with_components(
            nodes.select("node", "digest", "document"),
            _find_duplicate_components(keyed_docs, nodes, options),
        )
    )
    canonical_docs = store(
        labeled_nodes.groupBy("component").agg(F.min("document").alias("keeper"))
    )
    canonical_by_digest = store(
        join_dimension(labeled_nodes, canonical_docs, "component").select(
            "digest", "keeper"
        )
    )
    doc_counts = sketches.groupBy("document", "size", "digest").agg(
        F.count("*").alias("rows")
    )
    assignments = join_dimension(
        doc_counts, canonical_by_digest, "digest", "left", like=sketches
    )
    return assignments.select(
        "document", "size", coalesce("keeper", "document").alias("keeper"), "rows"
    )


def mark_near_duplicates(
    docs: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept`` for that document.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's set holds the 64-bit hashes of its distinct
    shingles, or a single shingle of all its words if it is too short. Every match is verified on the two full sets.

    Null and blank texts have empty sets, match nothing and are kept. Null ids sort last. Rows with the same id and text
    count as one document and get the same result; other rows that share an id are separate documents. Texts are never
    truncated, and empty input returns an empty result. Added columns overwrite input columns of the same name; all
    other columns pass through.
    """
    temp_cols = document_col, size_col, canonical_col = unused_column_names(
        docs, "document", "size", "keeper"
    )
    duplicate_groups = (
        _assign_duplicate_groups(docs, options).drop("rows").toDF(*temp_cols)
    )
    joined = docs.withColumn(document_col, document_key()).join(
        duplicate_groups, document_col, "left"
    )
    is_canonical = col(canonical_col) == col(document_col)
    output_cols = {
        "n_shingles": col(size_col),
        "component_id": col(canonical_col)["doc_id"],
        "kept": is_canonical,
    }
    return joined.withColumns(output_cols).drop(*temp_cols)


def drop_near_duplicates(
    docs: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` keeps, unchanged and deduplicated by id and text.

    Only potential duplicates are shuffled. All other rows pass straight through.
    """
    duplicates, count = store_with_count(
        _assign_duplicate_groups(docs, options).where("document != keeper OR rows > 1")
    )
    maybe_duplicate = _bloom_might_contain(duplicates, count)
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    distinct_candidates = first_per_key(
        keyed_docs.where(maybe_duplicate), "document", lit(0)
    )
    retained_candidates = distinct_candidates.join(
        duplicates.where("document != keeper"), "document", "anti"
    )
    return keyed_docs.where(~maybe_duplicate).union(retained_candidates).select("row.*")
