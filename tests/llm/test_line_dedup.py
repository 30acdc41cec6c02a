import random

from cohortforge.llm import queries
from cohortforge.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    assert_rows_preserved,
    make_documents_df,
    make_documents_df_from_texts,
    make_edge_case_rows,
)


def deduplicate_lines_sequentially(texts):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [
            (index, content)
            for index, line in enumerate(lines)
            if (content := line.strip(" \t\r\x0b\x0c"))
        ]
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            indices, contents = zip(*window)
            if contents in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(contents)
        for (prev_index, _), (next_index, _) in zip(non_blank, non_blank[1:]):
            if prev_index in removed and next_index in removed:
                removed.update(range(prev_index, next_index))
        yield "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), len(removed)


def test_query_matches_sequential_reference(spark, data_dir):
    texts = [
        row.text
        for row in queries.read_documents(spark, data_dir).orderBy("doc_id").collect()
    ]
    actual = [
        (row.text, row.n_removed_lines)
        for row in sorted(queries.deduplicated_lines(spark, data_dir).collect())
    ]
    assert actual == list(deduplicate_lines_sequentially(texts))
    assert any(n_removed for _, n_removed in actual)


def test_handles_frequent_duplicates_with_blank_and_padded_lines(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices([*"abcdef", "a\r", " b", "", " "], k=rng.randint(0, 14)))
        for _ in range(120)
    ]
    actual = sorted(
        remove_repeated_lines(make_documents_df_from_texts(spark, texts)).collect()
    )
    assert [(row.text, row.n_removed_lines) for row in actual] == list(
        deduplicate_lines_sequentially(texts)
    )


def test_overlapping_windows_merge_into_spans(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny\nb\nc\nd", "a\nb", "a\nb\nc"]
    actual = sorted(
        remove_repeated_lines(make_documents_df_from_texts(spark, texts)).collect()
    )
    assert [row.text for row in actual] == ["a\nb\nc\nd", "x\ny", "a\nb", ""]
    assert [tuple(span) for span in actual[1].removed_spans] == [(1, 4), (6, 8)]


def test_preserves_edge_case_rows_and_uses_no_python_udfs(spark, capsys):
    deduplicated_df = remove_repeated_lines(
        make_documents_df(
            spark, make_edge_case_rows(), ["n_lines", "_lines", "document", "a.b"]
        )
    )
    actual = deduplicated_df.collect()
    assert_rows_preserved(actual, make_edge_case_rows(), ["_lines", "document", "a.b"])
    assert {row.doc_id: row.n_lines for row in actual if row.doc_id in (1, 2, 5)} == {
        1: 0,
        2: 0,
        5: 1200,
    }
    deduplicated_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert remove_repeated_lines(make_documents_df(spark, [])).count() == 0
