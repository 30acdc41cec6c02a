"""Bloom filters over 64-bit hashes, built by Spark and broadcast at a bounded size.

These are blocked Bloom filters: a key's upper bits select one 64-bit word, and its lower bits select one bit in each
16-bit quarter of that word. The word count is a power of two, so a filter can be shrunk by OR-folding its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col

from cohortforge.llm.batches import list_column
from cohortforge.operators.tasks import Batches, map_groups, map_partitions
from cohortforge.session import store_with_count

MAX_FILTER_BYTES = 1 << 27
WORDS_PER_SHARD = 1 << 20
QUARTERS = 4


def _next_power_of_two(n: int) -> int:
    return 1 << max(n - 1, 0).bit_length()


def _probes(keys: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and its bit positions within that word."""
    quarters = np.arange(QUARTERS)
    return (keys >> 16) & (num_words - 1), 16 * quarters + (
        (keys[:, None] >> 4 * quarters) & 15
    )


def _masks(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(np.int64(1) << bits, axis=1)


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter with no false negatives. Hitting the size limit only raises the false positive rate."""

    words: Broadcast

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        word_indices, bits = _probes(keys, len(self.words.value))
        masks = _masks(bits)
        return self.words.value[word_indices] & masks == masks

    def passes(self, key: Column) -> Column:
        def probe(keys: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(keys.to_numpy()))

        return arrow_udf(probe, "boolean")(key)


def _build_folded_filter(
    entries_df: DataFrame, count: int, max_words: int
) -> BloomFilter:
    """Build a filter of at most ``max_words`` words from ``count`` rows of ``word`` and ``bits``."""
    size = min(_next_power_of_two(count), _next_power_of_two(max_words + 1) // 2)
    merged = (
        entries_df.groupBy((col("word") % size).alias("word"))
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return BloomFilter(entries_df.sparkSession.sparkContext.broadcast(words))


def filter_of(
    keys: DataFrame, count: int, most_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a filter containing all ``count`` values of the ``key`` column."""

    def build_entries(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            word_indices, bits = _probes(
                batch["key"].to_numpy(), _next_power_of_two(count)
            )
            yield {"word": word_indices, "bits": _masks(bits)}

    return _build_folded_filter(
        map_partitions(keys, build_entries, "word long, bits long"),
        count,
        most_bytes // 8,
    )


def build_duplicate_key_filter(
    keys: DataFrame, count: int, most_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a filter containing every duplicate among the ``count`` values of the ``key`` column.

    All keys are inserted into a counting Bloom filter whose counters saturate at two. It has one word per key and is
    sharded across the executors. Only bits set at least twice are collected, so the result scales with the number of
    duplicates rather than the table size.
    """
    num_words = _next_power_of_two(count)
    shard_words = min(num_words, WORDS_PER_SHARD)
    shard_bits = 64 * shard_words

    def group_bits_by_shard(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            word_indices, bits = _probes(batch["key"].to_numpy(), num_words)
            unique_bits, counts = np.unique(
                64 * word_indices[:, None] + bits, return_counts=True
            )
            shard, bit = np.divmod(
                np.repeat(unique_bits, np.minimum(counts, 2)), shard_bits
            )
            shards, starts = np.unique(shard, return_index=True)
            yield {
                "shard": shards,
                "bits": list_column(bit.astype(np.int32), np.append(starts, len(bit))),
            }

    def find_duplicate_bits(shard: int, batches: Batches) -> Iterator[dict]:
        counters = np.zeros(shard_bits, np.uint8)
        for batch in batches:
            bits, counts = np.unique(
                batch["bits"].flatten().to_numpy(), return_counts=True
            )
            counters[bits] = np.minimum(counters[bits] + counts, 2)
        saturated = np.packbits(counters == 2, bitorder="little")
        word_indices = np.flatnonzero(
            saturated.view(np.uint16).reshape(-1, QUARTERS).all(axis=1)
        )
        yield {
            "word": shard * shard_words + word_indices,
            "bits": saturated.view("<i8")[word_indices],
        }

    bits_df = map_partitions(keys, group_bits_by_shard, "shard int, bits array<int>")
    entries_df = map_groups(
        bits_df,
        "shard",
        num_words // shard_words,
        find_duplicate_bits,
        "word long, bits long",
    )
    return _build_folded_filter(
        *store_with_count(entries_df), min(num_words, most_bytes // 8)
    )
