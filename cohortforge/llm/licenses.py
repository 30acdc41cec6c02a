"""Detect licence notices and SPDX tags in a single pass over each text, using an Aho-Corasick automaton."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortforge.llm.batches import with_text_columns
from cohortforge.llm.license_expressions import RESTRICTION, UNKNOWN, evaluate

# Maps phrases from standard licence notices to their licence family.
NOTICES = {
    "public domain": "public-domain",
    "cc0": "public-domain",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "apache license": "apache",
    "cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "all rights reserved": "reserved",
}
SPDX_TAG = "spdx license identifier"

_SCHEMA = (
    "n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "licenses array<string>, restriction double"
)
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


class Notice(NamedTuple):
    word: int
    phrase: str
    label: str | None

    @property
    def end(self) -> int:
        return self.word + self.phrase.count(" ") + 1


def _normalize_words(text: bytes) -> tuple[str, np.ndarray]:
    """Return the lowercased words as Latin-1 with one space around each, and their end byte offsets in ``text``."""
    data = np.frombuffer(text.lower().translate(_TO_SPACES) + b" ", np.uint8)
    word_mask = data != ord(" ")
    word_ends = np.flatnonzero(word_mask[:-1] & ~word_mask[1:]) + 1
    word_mask[word_ends] = True
    return " " + data[word_mask].tobytes().decode("latin-1"), word_ends


def _drop_nested_notices(notices: list[Notice]) -> Iterator[Notice]:
    """Drop notices contained in a longer one, so that "lesser general public license" doesn't also score as GPL."""
    max_end = 0
    for notice in sorted(notices, key=lambda notice: (notice.word, -notice.end)):
        if notice.end > max_end:
            max_end = notice.end
            yield notice


class LicenseScanner:
    def __init__(self, notices: Mapping[str, str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, SPDX_TAG: None}.items():
            pattern, _ = _normalize_words(phrase.encode())
            self._automaton.add_word(
                pattern, (pattern.strip(" ").encode("latin-1").decode(), label)
            )
        self._automaton.make_automaton()

    def _matches(self, normalized: str) -> Iterator[Notice]:
        prev_end = n_spaces = 0
        for match_end, (phrase, label) in self._automaton.iter(normalized):
            n_spaces += normalized.count(" ", prev_end, match_end)
            prev_end = match_end
            yield Notice(n_spaces - phrase.count(" ") - 1, phrase, label)

    def scan(self, text: bytes) -> tuple[int, list[Notice], list[str], float]:
        normalized, word_ends = _normalize_words(text)
        matches = list(self._matches(normalized))
        notices = sorted(match for match in matches if match.label)
        labels = {notice.label for notice in notices}
        restrictions = [
            RESTRICTION.get(notice.label, RESTRICTION[UNKNOWN])
            for notice in _drop_nested_notices(notices)
        ]
        if tag_ends := [
            word_ends[match.end - 1] for match in matches if not match.label
        ]:
            lowercased = text.lower().decode("latin-1")
            for terms in (
                evaluate(lowercased, end + 1)
                for end in tag_ends
                if lowercased.startswith(":", end)
            ):
                labels |= terms.families
                restrictions.append(terms.restriction)
        return len(word_ends), notices, sorted(labels), max(restrictions, default=0.0)

    def __call__(self, texts: pa.Array) -> dict:
        return dict(
            zip(
                ("n_words", "notices", "licenses", "restriction"),
                zip(*map(self.scan, texts.to_pylist())),
            )
        )


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add ``n_words``, ``notices``, ``licenses`` and ``restriction``, without a shuffle.

    A word is a run of digits, letters and non-ASCII characters. Matching is ASCII case-insensitive, so "CC-BY" matches
    "cc by". ``notices`` lists every phrase match with the zero-based index of its first word. The expression after each
    ``SPDX-License-Identifier:`` is evaluated. ``licenses`` holds the sorted labels from both sources. All licence
    statements in a text apply together, so ``restriction`` is the score of the strictest, from 0 to 1.

    Texts with no licence statement, including null and empty texts, get empty lists and restriction 0, which does not
    imply a grant of rights. A malformed expression is treated as an unknown licence. Texts are never truncated,
    duplicate rows get identical results, and empty input gives empty output. Added columns overwrite input columns of
    the same name; all other columns pass through.
    """
    return with_text_columns(docs, lambda: LicenseScanner(notices), _SCHEMA)
