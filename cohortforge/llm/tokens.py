"""Encode texts as token ids with a ``tokenizers`` vocabulary, caching the ids of each distinct word where safe."""

from __future__ import annotations

import json
import os
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from cohortforge.llm.batches import lengths_to_offsets, concat_ranges

MOST_REMEMBERED_WORDS = 600_000
WORDS_PER_CALL = 256

_SEPARATOR = "\n"
# Covers each kind of ASCII whitespace, at both ends and next to letters, digits and punctuation.
_PROBE_TEXT = " It's 42,  or\tso.\r\n(ÉTÉ) \x0b -\x0c- 7 7 'll x\nE.g., McKay,who said: unforeseeable... OK.5 no!.\n"


def _encode_flat(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(encoded), np.uint32), np.array(
        [len(ids) for ids in encoded], np.int64
    )


def _normalize_texts(texts: pa.Array, special_tokens: list[bytes]) -> pa.Array:
    """Reduce distinct words by lowercasing and inserting a space between a letter and a following full stop or comma.

    Capitals that may precede a combining accent are preserved. The batch is returned unchanged if it may contain a
    special token.
    """
    joined = b" ".join([*texts.to_pylist(), b""])
    lowered = joined.lower()
    if any(token in lowered for token in special_tokens):
        return texts
    original = np.frombuffer(joined, np.uint8)
    data = np.frombuffer(lowered, np.uint8).copy()
    before_non_ascii = np.flatnonzero(original[1:] >= 128)
    data[before_non_ascii] = original[before_non_ascii]
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punct_indices = punct_indices[data[punct_indices - 1] - np.uint8(ord("a")) < 26]
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    buffers = (offsets + np.searchsorted(punct_indices, offsets)).astype(
        np.int32
    ), np.insert(data, punct_indices, ord(" "))
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )


class Encoder:
    """Produces the same ids as the tokenizer in the JSON ``definition``, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently, so each word's ids are stored in a bounded
    cache and reused. If it also lowercases and splits off punctuation, texts are normalised to match, and purely
    alphabetic words are passed directly to its model. A probe text detects which of these optimisations a tokenizer
    supports; if it supports neither, texts are encoded unmodified.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special_tokens = [
            token.content.encode().lower() for token in added_tokens
        ]
        expected_ids, _ = _encode_flat(self._tokenizer, [_PROBE_TEXT])
        self._by_word = self._respell = np.array_equal(
            _encode_flat(self._tokenizer, _PROBE_TEXT.split())[0], expected_ids
        )
        if self._by_word:
            self._tokenizer.add_special_tokens(
                [AddedToken(_SEPARATOR, normalized=False)]
            )
            self._forget()
            self._respell = np.array_equal(
                self.encode(pa.array([_PROBE_TEXT.encode()]))[0], expected_ids
            )
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _through_model(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the end offset of each word."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        end_offsets = []
        for word in words:
            ids += [token.id for token in tokenize(word.decode())]
            end_offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(end_offsets, np.int64)

    def _through_tokenizer(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        texts = [
            _SEPARATOR.encode().join([*batch, b""]).decode(errors="replace")
            for batch in batches
        ]
        ids, _ = _encode_flat(self._tokenizer, texts)
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        return ids[~is_separator], np.flatnonzero(is_separator) - np.arange(len(words))

    def _remember(self, words: np.ndarray) -> np.ndarray:
        """Encode and cache new words, and return their cache indices."""
        use_model = np.array(
            [self._respell and word.isalpha() and word.islower() for word in words],
            bool,
        )
        cache_indices = np.empty(len(words), np.int64)
        for mask, encode in (use_model, self._through_model), (
            ~use_model,
            self._through_tokenizer,
        ):
            ids, end_offsets = encode(words[mask].tolist())
            cache_indices[mask] = len(self._numbers) + np.arange(len(end_offsets))
            self._numbers.update(zip(words[mask], cache_indices[mask].tolist()))
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + end_offsets]
            )
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and each text's offset. Invalid bytes decode as U+FFFD."""
        if not self._by_word:
            ids, lengths = _encode_flat(
                self._tokenizer,
                [text.decode(errors="replace") for text in texts.to_pylist()],
            )
            return ids, lengths_to_offsets(lengths)

        if len(self._numbers) > MOST_REMEMBERED_WORDS:
            self._forget()
        texts = (
            _normalize_texts(texts, self._special_tokens) if self._respell else texts
        )
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        dict_encoded = word_lists.flatten().view(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._numbers.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = self._remember(distinct_words[cache_misses])

        word_indices = dict_encoded.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[word_indices]
        first_word_indices = lengths_to_offsets(
            pc.list_value_length(word_lists).to_numpy()
        )
        return (
            self._ids.take(concat_ranges(starts[word_indices], lengths)),
            lengths_to_offsets(lengths)[first_word_indices],
        )


def read_tokenizer_definition(path: str) -> str:
    """Return a tokenizer file's JSON. It is read on the driver and broadcast, so executors do not need the file."""
    with open(path, encoding="utf-8") as file:
        return json.dumps(json.load(file), separators=(",", ":"))
