"""Column expressions that split a CSV line into fields.

Spark's CSV reader applies one header to all files and silently repairs bad quoting. Deliveries need a header per
file and must report malformed lines, so lines are split with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    translate,
    when,
)

from cohortforge.functions.text import trim

# Strings that export tools use for missing values.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def is_well_quoted(line: Column) -> Column:
    """Check that every field with an opening quote has a closing quote right before a comma or the end of the line."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. A field with malformed quoting ends at the next comma."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}|[^,]*+),"), 1)


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def field_value(field: Column) -> Column:
    """Return the unquoted value of a raw field, or null if it is one of ``NULL_TOKENS``."""
    null_tokens = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    return when(~field.isin(null_tokens), unquote(field))


def header_names(line: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names with spaces replaced by underscores."""
    text = regexp_replace(line, "\\A\ufeff", "")
    names = transform(
        raw_fields(text), lambda field: translate(lower(trim(unquote(field))), " ", "_")
    )
    return when(text != "", names).otherwise(array().cast("array<string>"))
