import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cohortforge.llm import queries
from cohortforge.llm.batches import Words
from cohortforge.llm.lm_scoring import LanguageModelOptions, score_documents
from tests.llm.corpus import (
    ascii_lower,
    assert_rows_preserved,
    make_documents_df,
    make_documents_df_from_texts,
    make_edge_case_rows,
    split_words,
)


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def assert_base_score_matches(row, text, train_counts):
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    counts = [train_counts[token] for token in tokenize(text)]
    assert (row.n_tokens, row.n_known, row.train_tokens) == (
        len(counts),
        sum(map(bool, counts)),
        train_counts.total(),
    )
    assert row.base_score == pytest.approx(
        sum(math.log10((count + 0.5) / smoothed_total) for count in counts), abs=1e-7
    )


@settings(deadline=None)
@given(st.lists(st.text("aA\x00é \n\x0b\x1c", max_size=40), min_size=1, max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array([text.encode() for text in texts]))
    expected = [word for text in texts for word in split_words(ascii_lower(text))]
    hashes = words.hashes().tolist()
    assert words.offsets[-1] == len(expected)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_query_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    texts = dict(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    actual = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        assert row.held_out == (row.doc_id in held_out_ids)
        assert_base_score_matches(row, texts[row.doc_id], train_counts)
    held_out_rows = [row for row in actual if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out_rows)
        / sum(row.n_tokens for row in held_out_rows)
        > 0.2
    )


def test_model_learns_word_order(spark):
    docs = make_documents_df_from_texts(
        spark, ["d c b a " * 10, *["a b c d " * 10] * 200]
    )
    scores = {
        row.doc_id: row for row in score_documents(docs, col("doc_id") > 1).collect()
    }
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[1].perplexity < 1.5 < 10 < scores[0].perplexity


def test_handles_edge_cases_when_most_counts_are_joined_instead_of_broadcast(spark):
    docs = make_documents_df(spark, make_edge_case_rows(), ["score", "_row", "token"])
    keep_columns = ["doc_id", "text", "score", "_row", "token"]
    options = LanguageModelOptions(shipped_counts=20)
    actual = score_documents(docs, col("doc_id") < 9, keep_columns, options).collect()
    assert_rows_preserved(actual, make_edge_case_rows(), ["_row", "token"])
    train_counts = Counter(
        token
        for doc_id, text, *_ in make_edge_case_rows()
        if (doc_id or 9) < 9
        for token in tokenize(text)
    )
    for row in actual:
        assert_base_score_matches(row, row.text, train_counts)
        assert -math.inf < row.score < 0


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(
        make_documents_df_from_texts(spark, ["two words"]), lit(False)
    ).collect()
    assert_base_score_matches(row, "two words", Counter())
    assert score_documents(make_documents_df(spark, []), lit(True)).count() == 0
