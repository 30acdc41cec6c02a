import random
from collections import Counter

import pytest

from cohortforge.llm import queries
from cohortforge.llm.quality_rules import QualityRule, apply_quality_rules
from tests.llm.corpus import (
    assert_rows_preserved,
    make_document,
    make_documents_df,
    make_documents_df_from_texts,
    make_edge_case_rows,
    prose,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_quality_query_matches_reference_counts_and_labels(spark, data_dir):
    texts = dict(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    labels = dict(
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    actual = queries.quality_verdicts(spark, data_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert [row[name] for name in COUNT_COLUMNS] == counted(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and row.n_words >= 50
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_quality_rules_handle_repetitive_text_and_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A\t", "\n", "#", "é ", "\r\n"]
    rows = [
        *make_edge_case_rows(),
        *(
            make_document(100 + n, "".join(rng.choices(fragments, k=n)))
            for n in range(60)
        ),
    ]
    actual = apply_quality_rules(
        make_documents_df(spark, rows, ["kept", "n_words", "_words", "a.b"])
    ).collect()
    assert_rows_preserved(actual, rows, ["_words", "a.b"])
    for row in actual:
        assert [row[name] for name in COUNT_COLUMNS] == counted(row.text)
    assert {tuple(row.failed_rules) for row in actual if not row.text} == {
        ("too_short",)
    }
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []


def test_each_quality_defect_fails_only_its_matching_rule(spark):
    # A clean synthetic text, followed by variants that each violate one rule.
    lines = [f"The {prose(seed, 11)}" for seed in range(10)]
    texts = {
        None: "\n".join(lines),
        "too_short": lines[0],
        "symbols": "\n".join(line + " #tag #more" for line in lines),
        "capitals": "\n".join(lines).upper(),
        "few_stop_words": prose(0, 100),
        "bullet_lines": "\n".join("- " + line for line in lines),
        "trailing_off": "\n".join(line + "..." for line in lines),
        "repeated_lines": "\nmenu\n".join(lines),
        "repeated_words": " ".join(lines * 2),
    }
    actual = sorted(
        apply_quality_rules(
            make_documents_df_from_texts(spark, texts.values())
        ).collect()
    )
    assert [row.failed_rules for row in actual] == [
        [name] if name else [] for name in texts
    ]


def test_custom_rules_run_in_one_pass_without_shuffle_when_filtered(
    spark, tiny_dir, capsys
):
    docs_df = queries.read_documents(spark, tiny_dir)
    rejected_df = apply_quality_rules(
        docs_df, [QualityRule("long", "n_words", most=100)]
    ).where("NOT kept")
    assert rejected_df.count() == sum(
        len(split_words(row.text)) > 100 for row in docs_df.collect()
    )
    rejected_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("sort_array") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )
    with pytest.raises(ValueError, match="unknown counts"):
        apply_quality_rules(docs_df, [QualityRule("typo", "n_wrds", most=1)])
