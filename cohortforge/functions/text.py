"""Column expressions that parse raw text from point-of-sale and branch systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Years from 1678 to 2261. Anything outside this range is a placeholder such as 31/12/9999.
_PLAUSIBLE_YEAR = (
    "167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01]"
)
_DAY_MONTH_YEAR = rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/(?:{_PLAUSIBLE_YEAR})\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def trim(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's built-in ``trim`` strips only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite. Returns false for NaN and infinity, and null for null."""
    return F.abs(number) < float("inf")


def parse_date(text: Column | str) -> Column:
    """Parse a day/month/year date, or return null. Independent of the session's time zone and parser policy."""
    well_formed = regexp_substr(trim(text), lit(_DAY_MONTH_YEAR))
    return regexp_replace(
        well_formed, "([0-9]+)/([0-9]+)/([0-9]+)", "$3-$2-$1"
    ).try_cast("date")


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``1d``, ``0x1p3`` and ``inf``."""
    number = regexp_substr(trim(text), lit(_DECIMAL_NUMBER)).try_cast("double")
    return when(is_finite(number), number)


def split_list(text: Column | str) -> Column:
    """Remove all single and double quotes and split on commas. Elements are not trimmed."""
    return split(replace(replace(text, lit('"')), lit("'")), ",")
