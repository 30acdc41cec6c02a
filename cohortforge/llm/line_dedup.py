"""Deduplicate runs of lines across the corpus, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cohortforge.llm.columns import (
    ASCII_WHITESPACE,
    document_key,
    unused_column_names,
    text_or_empty,
    with_columns_no_pushdown,
)
from cohortforge.session import store


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(ASCII_WHITESPACE))


def _indexes(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def _first_occurrences(docs: DataFrame, window: int) -> DataFrame:
    """Return ``firsts`` per ``document``: the positions of its line windows that are first occurrences in the corpus.

    Finding first occurrences rather than duplicates needs only a ``min``. That allows partial aggregation before the
    shuffle and avoids joining on windows, where frequent ones would cause skew.
    """
    lines = F.filter(transform(_lines(), _trim_line), lambda line: line != "")
    hashed = docs.select(
        document_key().alias("document"),
        transform(lines, lambda c: xxhash64(c)).alias("all"),
    )
    n_windows = greatest(size("all") - window + 1, lit(0))
    shifted = [
        F.slice("all", shift + 1, n_windows).alias(f"line{shift}")
        for shift in range(window)
    ]
    windows = hashed.select(
        "document", posexplode(arrays_zip(*shifted)).alias("place", "lines")
    )
    # Add the first line's hash to the grouping key, since a 64-bit hash alone collides across billions of windows.
    earliest = windows.groupBy(xxhash64("lines"), "lines.line0").agg(
        F.min(struct("document", "place")).alias("at")
    )
    return earliest.groupBy("at.document").agg(collect_list("at.place").alias("firsts"))


def _merge_spans(starts: Column, line_numbers: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into spans of line numbers. ``starts`` must be sorted ascending."""
    no_neighbour = lit(True)
    first_windows = F.filter(
        starts,
        lambda start, i: coalesce(start - get(starts, i - 1) > window, no_neighbour),
    )
    last_windows = F.filter(
        starts,
        lambda start, i: coalesce(get(starts, i + 1) - start > window, no_neighbour),
    )
    return zip_with(
        first_windows,
        last_windows,
        lambda first, last: struct(
            line_numbers[first].alias("first_line"),
            line_numbers[last + window - 1].alias("last_line"),
        ),
    )


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive lines seen earlier in the same or another document.

    Occurrences are ordered by id (nulls last), then by position in the text. Lines are split on ``\\n`` and trimmed
    before comparison. Blank lines are excluded from windows and are dropped only inside a removed span.
    Adds ``n_lines`` (before removal), ``n_removed_lines`` and ``removed_spans`` (zero-based first and last line).

    Null texts stay null and, like empty texts, have zero lines. Texts shorter than a window are unchanged, and a text
    with every line removed becomes empty. Rows with the same id and text count as one document and get the same result.
    Other rows that share an id are ordered by text hash. Cost is linear in text length, and empty input gives empty
    output. Added columns overwrite input columns of the same name; all other columns pass through.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    temp_cols = unused_column_names(
        docs, "document", "firsts", "lines", "numbers", "later", "spans", "gone"
    )
    (
        key_col,
        firsts_col,
        lines_col,
        line_numbers_col,
        duplicates_col,
        spans_col,
        removed_col,
    ) = temp_cols
    # Materialize before the join so that AQE can split partitions skewed by heavily duplicated rows.
    first_occurrences = store(_first_occurrences(docs, window)).toDF(
        key_col, firsts_col
    )

    nonblank_indices = array_compact(
        transform(lines_col, lambda line, i: when(_trim_line(line) != "", i))
    )
    all_windows = _indexes(size(line_numbers_col) - window + 1)
    kept_lines = transform(
        array_except(_indexes(size(lines_col)), removed_col),
        lambda i: col(lines_col)[i],
    )
    annotated = (
        docs.withColumn(key_col, document_key())
        .join(first_occurrences, key_col, "left")
        .withColumn(lines_col, _lines())
        .withColumn(line_numbers_col, nonblank_indices)
        .withColumn(
            duplicates_col, array_except(all_windows, coalesce(firsts_col, array()))
        )
        .withColumn(
            spans_col, _merge_spans(col(duplicates_col), col(line_numbers_col), window)
        )
        .withColumn(
            removed_col,
            flatten(
                transform(spans_col, lambda s: sequence(s.first_line, s.last_line))
            ),
        )
    )
    output_cols = {
        "text": when(size(removed_col) > 0, array_join(kept_lines, "\n")).otherwise(
            col("text")
        ),
        "n_lines": when(col("text") != "", size(lines_col)).otherwise(0).cast("long"),
        "n_removed_lines": size(removed_col).cast("long"),
        "removed_spans": col(spans_col),
    }
    return with_columns_no_pushdown(annotated, output_cols).drop(*temp_cols)
