"""Heuristic quality filtering: a table of thresholds, compiled into column expressions of built-in functions.

Most default thresholds follow the rules that Rae et al. (2021) published for web text.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    btrim,
    col,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from cohortforge.llm.columns import (
    ASCII_WHITESPACE,
    WORD_PATTERN,
    unused_column_names,
    text_or_empty,
    with_columns_no_pushdown,
    split_words,
)


class QualityRule(NamedTuple):
    """A text passes if ``count``, divided by the count ``per`` if one is named, lies within the limits."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_words", "n_repeat_words", "n_words", most=0.5),
    QualityRule("word_length", "word_chars", "n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("few_letters", "n_letters", "word_chars", least=0.6),
    QualityRule("capitals", "n_capitals", "n_letters", most=0.5),
    QualityRule("few_stop_words", "n_stop_words", "n_words", least=0.03),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("trailing_off", "n_ellipsis_lines", "n_lines", most=0.3),
)

# The commonest function words of English, German, French and Spanish, a language to a line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be have
    der die und den von zu das mit sich des auf für ist im dem nicht
    de la le et les en un du une que est pour qui dans par
    el y los del se las por con no una su para es al
    """.split())
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3


def _sorted_windows(words: Column) -> Column:
    """Every window of words with its start, sorted so that equal windows are neighbours."""
    count = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    windows = arrays_zip(
        *(F.slice(words, shift + 1, count) for shift in range(REPEAT_WINDOW))
    )
    starts = F.slice(sequence(lit(0), count), 1, count)
    return sort_array(arrays_zip(windows.alias("words"), starts.alias("start")))


def _count_words_in_repeats(windows: Column) -> Column:
    """How many words lie in a window that the text has more than once."""
    after_first = F.slice(
        sequence(lit(0), size(windows)), 2, greatest(size(windows) - 1, lit(0))
    )
    repeats = F.filter(
        after_first, lambda i: windows[i]["words"] == windows[i - 1]["words"]
    )
    places = transform(
        repeats,
        lambda i: array(
            *(
                windows[j]["start"] + shift
                for j in (i - 1, i)
                for shift in range(REPEAT_WINDOW)
            )
        ),
    )
    return size(array_distinct(flatten(places)))


def _quality_counts(
    text: Column, words: Column, lines: Column, windows: Column, stops: Collection[str]
) -> dict[str, Column]:
    def chars_without(pattern: str) -> Column:
        return length(regexp_replace(text, pattern, ""))

    def trails_off(line: Column) -> Column:
        content = btrim(line, lit(ASCII_WHITESPACE))
        return content.endswith("...") | content.endswith("…")

    spellings = sorted(
        {
            form
            for word in stops
            for form in (word.lower(), word.capitalize(), word.upper())
        }
    )
    return {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_letters": chars_without(r"[^\p{L}\p{M}]+"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_repeat_words": _count_words_in_repeats(windows),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣▪]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, trails_off)),
    }


def _violates_rule(rule: QualityRule) -> Column:
    value = col(rule.count) if rule.per is None else try_divide(rule.count, rule.per)
    return (value < lit(rule.least)) | (value > lit(rule.most))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts that rules can name, ``failed_rules``, and ``kept`` for texts that fail none.

    This is a projection of each row on its own, without a shuffle or a user function. Words lie between ASCII white
    space, and lines count only if they have a word. ``n_dup_lines`` are lines equal to an earlier one;
    ``n_repeat_words`` are words in a three-word window that occurs again, found exactly by sorting the windows.

    A null text counts as empty: all counts are 0. A ratio without a denominator breaks no rule. Repeated rows get equal
    results, long texts are counted whole, and an empty table gives an empty result. An added column replaces an input
    column of its name; all others pass through.
    """
    words, lines, windows = unused_column_names(docs, "words", "lines", "windows")
    text = text_or_empty()
    counts = _quality_counts(text, col(words), col(lines), col(windows), stop_words)
    if unknown := {
        name
        for rule in rules
        for name in (rule.count, rule.per)
        if name and name not in counts
    }:
        raise ValueError(
            f"unknown counts {sorted(unknown)}; choose from {list(counts)}"
        )
    failed = array_compact(
        array(*(when(_violates_rule(rule), rule.name) for rule in rules)).cast(
            "array<string>"
        )
    )
    parts = {
        words: split_words(text),
        lines: F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    split = docs.withColumns(parts).withColumn(windows, _sorted_windows(col(words)))
    counted = with_columns_no_pushdown(
        split, {name: count.cast("long") for name, count in counts.items()}
    )
    judged = counted.drop(words, lines, windows).withColumn("failed_rules", failed)
    return judged.withColumn("kept", size("failed_rules") == 0)
