import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from cohortforge.llm import bloom, queries, queries_sql
from cohortforge.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from tests.llm.corpus import (
    assert_rows_preserved,
    make_document,
    make_documents_df,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.sql_support import assert_matches_sql


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), data_dir, queries_sql.EXACT_COPIES
    )


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_handles_edge_cases_and_ties_at_any_bloom_filter_size(spark, filter_bytes):
    tied_rows = [
        make_document(20, "ab c"),
        make_document(22, "a  bc"),
        make_document(21, "ab\t\nc"),
        make_document(None, "a b c"),
    ]
    hot_key_rows = [make_document(100 + i, "the same") for i in range(300)]
    rows = [
        *make_edge_case_rows(),
        *tied_rows,
        make_document(23, "a bc"),
        make_document(24, "ABC"),
        *hot_key_rows,
    ]
    docs = make_documents_df(spark, rows, ["kept", "_rank", "_suspect", "a.b"])
    actual = mark_exact_copies(docs, filter_bytes).collect()
    assert_rows_preserved(actual, rows, ["_rank", "_suspect", "a.b"])

    groups = defaultdict(list)
    for row in actual:
        groups["".join(split_words(row.text))].append(row)
    for text, group in groups.items():
        canonical = min(
            group,
            key=lambda row: (-len(row.text or ""), row.doc_id is None, row.doc_id),
        )
        expected = (
            hashlib.sha256(text.encode()).hexdigest(),
            canonical.doc_id,
            len(group),
        )
        assert {(row.text_sha256, row.keep_id, row.group_size) for row in group} == {
            expected
        }
        assert [row.doc_id for row in group if row.kept] == [canonical.doc_id]
    assert groups["abc"][0].keep_id == 21


def test_drops_duplicates_and_handles_empty_input(spark):
    rows = [make_document(doc_id, prose(doc_id % 3, 5)) for doc_id in range(9)]
    assert sorted(
        row.doc_id
        for row in drop_exact_copies(make_documents_df(spark, rows)).collect()
    ) == [0, 1, 2]
    assert mark_exact_copies(make_documents_df(spark, [])).count() == 0


def test_sharded_bloom_filter_finds_all_duplicates_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "WORDS_PER_SHARD", 4096)
    keys_df = spark.range(0, 21_000, numPartitions=5).select(
        xxhash64(col("id") % 20_000).alias("key")
    )
    unique_keys, counts = np.unique(
        keys_df.toArrow()["key"].to_numpy(), return_counts=True
    )
    in_filter = bloom.build_duplicate_key_filter(keys_df, 21_000).may_hold(unique_keys)
    assert in_filter[counts > 1].all()
    assert in_filter[counts == 1].mean() < 0.01
