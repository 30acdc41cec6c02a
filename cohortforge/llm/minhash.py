"""Shingle sets and their MinHash values, grouped into half keys for tensored LSH banding.

Standard banding needs a separate band of hash functions per table. Following Andoni and Indyk (2006), each of ``m``
small groups of hash functions instead produces a half key, and each pair of half keys forms the key of one table.
This gives ``m (m - 1) / 2`` tables from only ``m`` groups.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from cohortforge.functions.arrays import seeded_rng
from cohortforge.llm.batches import Words, mix64, lengths_to_offsets, concat_ranges

HASHES_PER_HALF_KEY = 3
# A document's half keys are tracked in a single 64-bit mask.
MAX_HALF_KEYS = 63
PARITY_WORDS = 4

_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)


def false_negative_probability(similarity: float, n_half_keys: int) -> float:
    """Return the probability that two sets with this Jaccard similarity share under two half keys and never collide."""
    p_match = similarity**HASHES_PER_HALF_KEY
    return (1 - p_match) ** n_half_keys + n_half_keys * p_match * (1 - p_match) ** (
        n_half_keys - 1
    )


def required_half_keys(threshold: float, max_miss_rate: float) -> int:
    for n_half_keys in count(2):
        if false_negative_probability(threshold, n_half_keys) <= max_miss_rate:
            return n_half_keys
        if n_half_keys == MAX_HALF_KEYS:
            raise ValueError(
                f"{MAX_HALF_KEYS} half keys miss more than {max_miss_rate} of the pairs at {threshold}"
            )


class ShingleSets:
    """The distinct word shingles of each text in a chunk, as sorted 64-bit hashes. Set ``i`` starts at ``offsets[i]``.

    A text shorter than the shingle width has a single shingle of all its words; a text with no words has none.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(texts)
        lengths = np.diff(words.offsets)
        # Zero-pad each text to complete the shingle of a short text and stop shingles from spanning texts.
        starts = lengths_to_offsets(lengths + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * _HASH_BASE
                + padded[shift : shift + len(rolling_hashes)]
            )
        hashes = mix64(rolling_hashes)

        n_shingles = np.maximum(lengths - width + 1, lengths > 0)
        sorted_hashes = np.concatenate(
            [np.sort(hashes[start : start + n]) for start, n in zip(starts, n_shingles)]
        )
        shingle_offsets = lengths_to_offsets(n_shingles)
        distinct_mask = np.diff(sorted_hashes, prepend=sorted_hashes[:1]) != 0
        distinct_mask[shingle_offsets[:-1][n_shingles > 0]] = True
        self.values = sorted_hashes[distinct_mask]
        self.offsets = lengths_to_offsets(distinct_mask)[shingle_offsets]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Identical sets have identical digests."""
        return [
            blake2b(self.values[start:stop], digest_size=16).digest()
            for start, stop in pairwise(self.offsets)
        ]

    def half_keys(self, n_half_keys: int, seed: int) -> np.ndarray:
        """Return one row of half keys per set (zeros if empty). Odd multipliers act as the MinHash permutations."""
        non_empty = np.flatnonzero(self.sizes)
        keys = np.zeros((len(self.sizes), n_half_keys), np.uint64)
        multipliers = seeded_rng(seed).integers(
            2**64, size=(n_half_keys, HASHES_PER_HALF_KEY), dtype=np.uint64
        ) | np.uint64(1)
        for key_index, key_multipliers in enumerate(multipliers):
            for multiplier in key_multipliers:
                min_hashes = np.minimum.reduceat(
                    self.values * multiplier, self.offsets[non_empty]
                )
                keys[non_empty, key_index] = mix64(
                    keys[non_empty, key_index] + min_hashes
                )
        return keys.view(np.int64)

    def parities(self) -> np.ndarray:
        """Return a parity sketch per set: a row of 64-bit words in which each shingle flips one bit.

        Shared shingles cancel out, so the Hamming distance of two rows is a lower bound on the size of their sets'
        symmetric difference.
        """
        n_bits = 64 * PARITY_WORDS
        indices = np.repeat(np.arange(len(self.sizes)) * n_bits, self.sizes) + (
            self.values.view(np.int64) & n_bits - 1
        )
        flip_counts = np.bincount(indices, minlength=len(self.sizes) * n_bits)
        return np.packbits(flip_counts & 1).view(np.int64).reshape(-1, PARITY_WORDS)
