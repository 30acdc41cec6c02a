"""Synthetic test documents and pure-Python text helpers used as a reference for the operators."""

import random
import re
import string
from collections import Counter

from cohortforge.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ki ku ta ti tu ma mi mu na",
    "bb": "sch öst ung erz ber heit lich ü",
    "cc": "да но при сто вер ник ой",
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_rows():
    """Build rows with nulls in every column, blank and very long texts, unusual whitespace, and duplicate rows and IDs."""
    duplicate_row = make_document(8, "\n".join(prose(line, 20) for line in range(4)))
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\x0b\x0c\r\n", None, None),
        make_document(4, "One"),
        make_document(
            5, "\n".join(prose(100 + line, 30) for line in range(1200)), source="books"
        ),
        make_document(6, "x" * 70_000 + " É É \U0001f600\x00 tail", None),
        make_document(7, "12 34 -- !?", source=None),
        duplicate_row,
        duplicate_row,
        make_document(9, prose(9, 60, "bb"), "bb"),
        make_document(9, prose(10, 70, "bb"), "bb"),
        make_document(None, prose(11, 80)),
        (None, None, None, None, None),
    ]


def make_documents_df(spark, rows, extra_columns=()):
    """Create a DataFrame with three partitions. Each column in ``extra_columns`` is filled with its own name."""
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in extra_columns)]
    )
    return create_local_df(
        spark, [(*row, *extra_columns) for row in rows], schema
    ).repartition(3)


def make_documents_df_from_texts(spark, texts):
    return make_documents_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def assert_rows_preserved(actual, input_rows, passthrough_columns=()):
    """Assert that each input row appears exactly once and each passthrough column still holds its own name."""
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        row[:2] for row in input_rows
    )
    assert all(row[name] == name for row in actual for name in passthrough_columns)
