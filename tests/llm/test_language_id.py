import zlib

import numpy as np

from cohortforge.llm import queries
from cohortforge.llm.language_id import (
    LanguageIdOptions,
    fit_language_identifier,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_rows_preserved,
    make_document,
    make_documents_df,
    make_edge_case_rows,
    prose,
)

FAST_OPTIONS = LanguageIdOptions(steps=120, sample_documents=30)


def test_held_out_accuracy(spark, data_dir):
    expected = dict(
        queries.read_documents(spark, data_dir).select("doc_id", "lang").collect()
    )
    actual = queries.document_languages(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in actual
    )
    assert (
        np.mean(
            [row.lang_pred == expected[row.doc_id] for row in actual if row.held_out]
        )
        > 0.98
    )


def test_predicts_from_full_text_and_handles_edge_cases(spark):
    train_rows = [
        make_document(n, prose(n, 60, lang), lang)
        for lang in SYLLABLES
        for n in range(200 if lang == "aa" else 8)
    ]
    identifier = fit_language_identifier(
        make_documents_df(spark, train_rows + make_edge_case_rows()), FAST_OPTIONS
    )
    reordered = fit_language_identifier(
        make_documents_df(spark, make_edge_case_rows() + train_rows[::-1]).coalesce(1),
        FAST_OPTIONS,
    )
    assert np.array_equal(
        identifier.network.parameters["filters"],
        reordered.network.parameters["filters"],
    )

    mixed_language_doc = make_document(
        20, prose(1, 2000, "aa") + " " + prose(2, 4000, "bb"), "cc"
    )
    rows = [
        *make_edge_case_rows(),
        mixed_language_doc,
        make_document(21, prose(500, 4, "cc"), None),
    ]
    actual = identify_languages(
        make_documents_df(spark, rows, ["lang_pred", "_found", "a.b"]), identifier
    ).collect()
    assert_rows_preserved(actual, rows, ["_found", "a.b"])
    expected = {
        1: "und",
        2: "und",
        3: "und",
        7: "und",
        5: "aa",
        8: "aa",
        9: "bb",
        20: "bb",
        21: "cc",
    }
    assert {
        row.doc_id: row.lang_pred for row in actual if row.doc_id in expected
    } == expected
    assert all((row.lang_score == 0) == (row.lang_pred == "und") for row in actual)


def test_predicts_undetermined_without_training_labels(spark):
    identifier = fit_language_identifier(make_documents_df(spark, []))
    assert {
        row.lang_pred
        for row in identify_languages(
            make_documents_df(spark, make_edge_case_rows()), identifier
        ).collect()
    } == {"und"}
    assert identify_languages(make_documents_df(spark, []), identifier).collect() == []
