"""Helpers for processing text with numpy in size-bounded chunks and tokenising it into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type

from cohortforge.llm.columns import unused_column_names, text_or_empty
from cohortforge.session import struct_of

CHUNK_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_bytes(col_name: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty. Kernels use bytes so they don't fail on invalid UTF-8."""
    return text_or_empty(col_name).cast("binary")


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at a few megabytes, since each batch is buffered several times off-heap."""
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def chunk_bounds(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Return row bounds for chunks of about ``target_size``. A chunk exceeds it by less than its last row's size."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return list(
        pairwise(
            [
                *np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist(),
                len(sizes),
            ]
        )
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    for start, stop in chunk_bounds(pc.binary_length(texts).to_numpy(), chunk_bytes):
        yield texts[start:stop]


def rechunk_texts(batches: Iterable[pa.Array], chunk_bytes: int) -> Iterator[pa.Array]:
    """Regroup texts into chunks of roughly one to two times ``chunk_bytes``, regardless of input batch size."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        chunk for texts in batches for chunk in iter_text_chunks(texts, chunk_bytes)
    ):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= chunk_bytes:
            combined = pa.concat_arrays(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_arrays(buffer)


def with_text_columns(
    df: DataFrame,
    make_kernel: Callable[[], Callable[[pa.Array], dict]],
    schema: str,
    source: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying a kernel to chunks of the ``source`` column.

    Each task calls ``make_kernel`` once. Only ``source`` is serialised to Python; the other columns stay in the JVM.
    """
    struct = struct_of(schema)
    fields = list(to_arrow_type(struct))

    def to_struct_array(columns: dict) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(columns[f.name], f.type) for f in fields], fields=fields
        )

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in rechunk_texts(batches, chunk_bytes):
            kernel = kernel or make_kernel()
            yield to_struct_array(kernel(texts))

    limit_arrow_batch_bytes(df.sparkSession)
    (temp_col,) = unused_column_names(df, "found")
    # Mark the UDF nondeterministic, or Spark would inline it into downstream filters and evaluate it twice.
    result_df = df.withColumn(
        temp_col,
        arrow_udf(apply_kernel, struct).asNondeterministic()(to_utf8_bytes(source)),
    )
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in struct.names}
    ).drop(temp_col)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def to_lowercase_bytes(texts: pa.Array, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one ASCII-lowercased byte array, with ``gap`` spaces after each, and their offsets."""
    joined = (b" " * gap).join([*texts.to_pylist(), b""]).lower()
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + gap
    )


class Words:
    """Whitespace-delimited, ASCII-lowercased words in a chunk of texts. Text ``i`` starts at word ``offsets[i]``."""

    def __init__(self, texts: pa.Array):
        self._data, text_offsets = to_lowercase_bytes(texts, gap=8)
        is_whitespace = (self._data == 32) | (self._data - np.uint8(9) < 5)
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self._starts = boundaries[0::2].copy()
        self._ends = boundaries[1::2]
        self.offsets = np.searchsorted(self._starts, text_offsets)

    def last_bytes(self) -> np.ndarray:
        return self._data[self._ends - 1]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        starts = self._starts
        lengths = self._ends - self._starts
        hashes = mix64(
            (blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = blocks[starts[word_idx] + offsets] & _LOW_BYTE_MASKS.take(
            lengths[word_idx] - offsets, mode="clip"
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks - offsets.view(np.uint64) * _HASH_MULTIPLIER),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return hashes
