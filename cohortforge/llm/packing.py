"""Pack tokenized examples into training sequences, subject to limits on tokens, segments and loss tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortforge.llm.batches import limit_arrow_batch_bytes, chunk_bounds, to_utf8_bytes
from cohortforge.llm.tokens import Encoder, read_tokenizer_definition
from cohortforge.llm.vector_packing import SequenceLimits, Segment, pack
from cohortforge.operators.tasks import Batches, map_partitions

# A task buffers examples into a pool and packs it once either limit is reached.
POOL_EXAMPLES, POOL_TOKENS = 4096, 1 << 22
ENCODE_CHUNK_BYTES = 1 << 21
SEQUENCES_PER_BATCH = 256

_SEGMENT_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset", "loss_tokens")
_SCHEMA = (
    "sequence_id long, n_tokens long, loss_tokens long, ids binary, "
    f"segments array<struct<{', '.join(f'{name}: long' for name in _SEGMENT_FIELDS)}>>"
)


class _Example(NamedTuple):
    doc_id: int | None
    ids: np.ndarray
    loss_tokens: int


def _encode_examples(
    batches: Batches, tokenizer_definition: str, end_id: int
) -> Iterator[_Example]:
    encoder, end_token = None, np.array([end_id], np.uint32)
    for batch in batches:
        encoder = encoder or Encoder(tokenizer_definition)
        byte_sizes = pc.add(
            pc.binary_length(batch["prompt"]), pc.binary_length(batch["text"])
        ).to_numpy()
        for start, stop in chunk_bounds(byte_sizes, ENCODE_CHUNK_BYTES):
            encoded = (
                encoder.encode(batch[name][start:stop]) for name in ("prompt", "text")
            )
            prompts, texts = (np.split(ids, offsets[1:-1]) for ids, offsets in encoded)
            for doc_id, prompt_ids, text_ids in zip(
                batch["doc_id"][start:stop].to_pylist(), prompts, texts
            ):
                yield _Example(
                    doc_id,
                    np.concatenate([prompt_ids, text_ids, end_token]),
                    len(text_ids) + 1,
                )


def _iter_example_pools(examples: Iterable[_Example]) -> Iterator[list[_Example]]:
    pool, token_count = [], 0
    for example in examples:
        pool.append(example)
        token_count += len(example.ids)
        if len(pool) == POOL_EXAMPLES or token_count >= POOL_TOKENS:
            yield pool
            pool, token_count = [], 0
    yield pool


def _assemble_sequence(
    segments: list[Segment], pool: list[_Example], sequence_length: int, pad_id: int
) -> tuple:
    ids = np.full(sequence_length, pad_id, "<u4")
    segment_rows = []
    offsets = list(accumulate((segment.length for segment in segments), initial=0))
    for (example_index, start, length, loss_tokens), offset in zip(segments, offsets):
        example = pool[example_index]
        ids[offset : offset + length] = example.ids[start : start + length]
        segment_rows.append(
            (example.doc_id, start, length, len(example.ids), offset, loss_tokens)
        )
    return (
        offsets[-1],
        sum(segment.loss_tokens for segment in segments),
        ids.tobytes(),
        segment_rows,
    )


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    most_padding: int | None = None,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per training sequence: ``sequence_id``, ``n_tokens``, ``loss_tokens``, ``ids`` and ``segments``.

    An example concatenates the token ids of the optional ``prompt`` column, those of ``text``, and ``end_id``. All but
    the prompt tokens contribute to the loss. ``ids`` holds little-endian uint32 token ids, padded to the token limit.
    Each segment records its ``doc_id``, its ``start`` within the example's ``doc_tokens``, its ``length``, its
    ``offset`` in the sequence, and its number of trailing ``loss_tokens``. An example is only split if it exceeds a
    limit on its own, or if ``most_padding`` is set and the padding would otherwise exceed it. Every token belongs to
    exactly one segment.

    Each partition is packed independently in bounded pools, so there is no shuffle and a failed task recomputes only
    its own sequences. Sequence ids are unique but not consecutive.

    Null texts and prompts are treated as empty; ``end_id`` is still appended. Document ids may be null or duplicated,
    and duplicate rows are each packed. Other columns are ignored. Empty input returns no sequences.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    limit_arrow_batch_bytes(examples.sparkSession)
    tokenizer_broadcast = examples.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_file)
    )

    def iter_sequences(batches: Batches) -> Iterator[tuple]:
        for pool in _iter_example_pools(
            _encode_examples(batches, tokenizer_broadcast.value, end_id)
        ):
            lengths, loss_token_counts = (
                np.array([(len(e.ids), e.loss_tokens) for e in pool], np.int64)
                .reshape(-1, 2)
                .T
            )
            for segments in pack(lengths, loss_token_counts, limits, most_padding):
                yield _assemble_sequence(segments, pool, limits.tokens, pad_id)

    def pack_partition(batches: Batches) -> Iterator[dict]:
        rows_with_ids = (
            (sequence_id, *row)
            for sequence_id, row in enumerate(
                iter_sequences(batches), TaskContext.get().partitionId() << 32
            )
        )
        while rows := list(islice(rows_with_ids, SEQUENCES_PER_BATCH)):
            yield dict(
                zip(
                    ("sequence_id", "n_tokens", "loss_tokens", "ids", "segments"),
                    zip(*rows),
                )
            )

    prompt_bytes = to_utf8_bytes(prompt) if prompt else lit(b"")
    input_df = examples.select(
        col("doc_id").cast("long"),
        prompt_bytes.alias("prompt"),
        to_utf8_bytes().alias("text"),
    )
    return map_partitions(input_df, pack_partition, _SCHEMA)
