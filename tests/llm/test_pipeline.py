from collections import Counter

import corpus_pipeline
from cohortforge.session import store
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_edge_case_rows,
    prose,
)


def run_all_stages(spark, docs_df):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = store(stage(spark, docs_df, "unused"))
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        results[name] = docs_df.collect()
    return results


def test_every_stage_transforms_input_with_edge_cases(spark):
    footer = "\n".join(prose(seed, 6) for seed in (50, 51, 52))
    clean_rows = [
        make_document(100 + n, prose(5000 + n, 80, lang), lang, lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    duplicate_rows = [
        make_document(20, f"{prose(20, 40)}\n{footer}"),
        make_document(21, f"{prose(21, 40)}\n{footer}"),
        make_document(22, footer),
        make_document(23, prose(23, 200)),
        make_document(24, prose(23, 200) + " kaki"),
    ]
    conflicting_columns = [
        "lang_score",
        "n_removed_lines",
        "original",
        "kept",
        "copies",
        "a.b",
    ]
    results = run_all_stages(
        spark,
        make_documents_df(
            spark,
            make_edge_case_rows() + clean_rows + duplicate_rows,
            conflicting_columns,
        ),
    )
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in results.items()
        if name != "packing"
    }

    assert not {1, 2, 3, 7} & set(id_counts["language_id"])
    assert id_counts["language_id"] - id_counts["line_dedup"] == {22: 1}
    assert [row[:5] for row in results["line_dedup"] if row.doc_id == 21] == [
        make_document(21, prose(21, 40))
    ]
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == {8: 1, 24: 1}
    assert {row[0] for row in clean_rows} <= set(id_counts["near_dedup"])
    assert (
        set(id_counts["mixing"]) <= set(id_counts["near_dedup"])
        and id_counts["mixing"][100] == 2
    )
    assert all(
        row[name] == name for row in results["mixing"] for name in conflicting_columns
    )
    packed_doc_ids = [
        segment.doc_id
        for row in results["packing"]
        for segment in row.segments
        if segment.start == 0
    ]
    assert Counter(packed_doc_ids) == id_counts["mixing"]


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_id_on_unlabeled_input_drops_only_texts_without_letters(spark):
    docs_df = make_documents_df(
        spark, [make_document(1, "some words", None), make_document(2, "123", None)]
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.STAGES[0][1](spark, docs_df, "unused").collect()
    ] == [1]
