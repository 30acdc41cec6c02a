import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortforge.llm import queries
from cohortforge.llm.license_expressions import evaluate
from cohortforge.llm.licenses import NOTICES, LicenseScanner, scan_licenses
from tests.llm.corpus import (
    ascii_lower,
    assert_rows_preserved,
    make_document,
    make_documents_df,
    make_edge_case_rows,
)

SCANNER = LicenseScanner(NOTICES)


def places(text, phrases):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    patterns = [(phrase, phrase.split()) for phrase in phrases]
    matches = [
        (i, phrase)
        for i in range(len(words))
        for phrase, tokens in patterns
        if words[i : i + len(tokens)] == tokens
    ]
    return len(words), sorted(matches)


@pytest.mark.parametrize(
    ("expression", "families", "restriction"),
    [
        ("mit", "mit", 0.1),
        ("gpl-3.0-or-later or mit */ code", "gpl mit", 0.1),
        ("mit or apache-2.0 and gpl-2.0+", "apache gpl mit", 0.1),
        ("(mit or apache-2.0) and gpl-2.0+", "apache gpl mit", 0.6),
        ("mit and gpl-2.0-only with classpath-exception-2.0", "gpl mit", 0.45),
        ("((cc0-1.0)) and cc-by-nc-sa-4.0", "cc-by-nc public-domain", 0.8),
        ("mit. see the file", "mit", 0.1),
        ("mit\nor gpl-2.0", "mit", 0.1),
        ("licenseref-own", "unknown", 0.9),
        ("mit and", "unknown", 0.9),
        ("(mit or isc", "unknown", 0.9),
        ("(mit or isc) with x", "unknown", 0.9),
        ("", "unknown", 0.9),
    ],
)
def test_evaluates_spdx_expressions(expression, families, restriction):
    assert evaluate(expression) == (set(families.split()), pytest.approx(restriction))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["cc", "CC", "by", "nc", "é", "all rights", "Reserved", " ", "-", "\n", "_"]
        )
    )
)
def test_scanner_matches_brute_force_search(parts):
    n_words, notices, _, _ = SCANNER.scan("".join(parts).encode())
    assert (n_words, [notice[:2] for notice in notices]) == places(
        "".join(parts), NOTICES
    )


def test_query_matches_brute_force_search(spark, tiny_dir):
    texts = dict(
        queries.read_documents(spark, tiny_dir).select("doc_id", "text").collect()
    )
    actual = queries.license_report(spark, tiny_dir).collect()
    assert len(actual) == len(texts) and any(row.n_base for row in actual)
    for row in actual:
        n_words, base_matches = places(texts[row.doc_id], queries.BASE_PHRASES)
        starts = [start for start, _ in base_matches]
        labels = sorted({NOTICES[phrase] for _, phrase in base_matches})
        assert row[1:6] == (
            n_words,
            len(base_matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))


def test_handles_spdx_tags_nested_notices_and_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        make_document(20, "é " * 50_000 + "// SPDX-License-Identifier: GPL-2.0 OR MIT"),
        make_document(21, "under the GNU Lesser General Public License"),
        make_document(
            22,
            "MIT License. All rights\nreserved. An SPDX license identifier is a short name.",
        ),
    ]
    actual = scan_licenses(
        make_documents_df(spark, rows, ["licenses", "_found", "a.b"])
    ).collect()
    assert_rows_preserved(actual, rows, ["_found", "a.b"])
    assert {
        row.doc_id: (row.licenses, row.restriction)
        for row in actual
        if row.licenses or row.restriction
    } == {
        20: (["gpl", "mit"], 0.1),
        21: (["gpl", "lgpl"], 0.4),
        22: (["mit", "reserved"], 1.0),
    }
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
