import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cohortforge.llm import queries, tokens
from cohortforge.llm.packing import pack_examples
from cohortforge.llm.vector_packing import SequenceLimits, pack
from tests.llm.corpus import (
    make_documents_df,
    make_documents_df_from_texts,
    make_edge_case_rows,
    prose,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MOST_REMEMBERED_WORDS", 30)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    encoder = tokens.Encoder(tokens.read_tokenizer_definition(path))
    edge_cases = [
        *" \n\t\x0b\x1c\x85\xa0\u2003\u0301\u030c\x00..,!7JAΣİé",
        "it",
        "'S",
        "\U0001f600",
        "ΟΔΟΣ",
    ]
    rng = np.random.default_rng(0)
    for trial, size in enumerate([0, 1, *[25] * 90]):
        fragments = edge_cases + [[], ["<|endoftext|>"], ["<|ENDOFTEXT|>"]][trial % 3]
        texts = [
            "".join(
                fragments[i]
                for i in rng.integers(len(fragments), size=rng.integers(size + 1))
            )
            for _ in range(9)
        ]
        token_ids, offsets = encoder.encode(
            pa.array([text.encode() for text in ["skipped", *texts]])[1:]
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40)), max_size=25),
    st.builds(
        SequenceLimits, st.integers(1, 32), st.integers(1, 5), st.integers(1, 32)
    ),
    st.none() | st.integers(0, 5),
)
def test_every_token_is_packed_exactly_once_within_limits(
    examples, limits, max_padding
):
    prompt_lengths, loss_lengths = np.array(examples, np.int64).reshape(-1, 2).T
    packed_tokens = []
    for sequence in pack(
        prompt_lengths + loss_lengths, loss_lengths, limits, max_padding
    ):
        sequence_tokens = [
            (p.example, position)
            for p in sequence
            for position in range(p.start, p.start + p.length)
        ]
        num_loss_tokens = sum(
            position >= prompt_lengths[example] for example, position in sequence_tokens
        )
        assert (
            len(sequence_tokens) <= limits.tokens
            and 0 < len(sequence) <= limits.segments
        )
        assert (
            sum(segment.loss_tokens for segment in sequence)
            == num_loss_tokens
            <= limits.loss_tokens
        )
        packed_tokens += sequence_tokens
    assert sorted(packed_tokens) == [
        (example, position)
        for example, sizes in enumerate(examples)
        for position in range(sum(sizes))
    ]


def test_pack_pairs_examples_with_high_and_low_loss_token_counts():
    sequences = list(
        pack(np.full(8, 50), np.repeat([45, 5], 4), SequenceLimits(100, 4, 50), None)
    )
    assert [
        [segment.loss_tokens for segment in sequence] for sequence in sequences
    ] == [[45, 5]] * 4


def test_packing_query_covers_all_tokens_with_low_padding(spark, tiny_dir, encode):
    token_ids_by_doc = {
        row.doc_id: [*encode(row.text), 1]
        for row in queries.read_documents(spark, tiny_dir).collect()
    }
    segments = queries.packed_pieces(spark, tiny_dir).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for segment in sorted(segments):
        token_ids = np.array(
            token_ids_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ],
            "<u4",
        )
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(token_ids_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(token_ids.tobytes())
        doc_offsets[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_instruction_examples_round_trip_without_splitting(spark, encode):
    # Synthetic prompts and answers.
    answers = [prose(i, 1 + i % 7) for i in range(40)]
    examples_df = make_documents_df_from_texts(spark, answers).withColumn(
        "question", lit("Say something, please.")
    )
    limits, actual = SequenceLimits(128, 4, 64), {}
    for row in pack_examples(
        examples_df, queries.tokenizer_file(), 1, limits, prompt="question", pad_id=7
    ).collect():
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (
            token_ids[row.n_tokens :] == [7] * (128 - row.n_tokens)
            and row.loss_tokens <= 64
            and len(row.segments) <= 4
        )
        for segment in row.segments:
            segment_tokens = token_ids[segment.offset : segment.offset + segment.length]
            actual[segment.doc_id] = (
                segment_tokens[: -segment.loss_tokens],
                segment_tokens[-segment.loss_tokens :],
            )
    assert actual == {
        n: (encode("Say something, please."), [*encode(answer), 1])
        for n, answer in enumerate(answers)
    }


def test_pack_examples_handles_edge_cases_and_empty_input(spark, encode):
    sequences = pack_examples(
        make_documents_df(spark, make_edge_case_rows(), ["prompt", "ids"]),
        queries.tokenizer_file(),
        1,
    ).collect()
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for row in sequences:
        for segment in row.segments:
            actual[segment.doc_id].update(
                np.frombuffer(
                    row.ids, "<u4", segment.length, 4 * segment.offset
                ).tolist()
            )
    for doc_id, text, *_ in make_edge_case_rows():
        expected[doc_id].update([*encode(text), 1])
    assert actual == expected
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert (
        pack_examples(make_documents_df(spark, []), queries.tokenizer_file(), 1).count()
        == 0
    )
