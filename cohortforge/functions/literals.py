"""Format Python values as SQL literals.

Wide selects are built as SQL strings, which take a single JVM call instead of one call per operator.
"""

from __future__ import annotations

from datetime import date


def text_literal(text: str) -> str:
    """Format a string as a hex-encoded literal, which needs no escaping and is safe from variable substitution."""
    return f"string(X'{text.encode().hex()}')"


def number_literal(number: float) -> str:
    """Format a number as a SQL double without losing precision. Supports NaN and infinity."""
    return f"double('{float(number)!r}')"


def date_literal(day: date | None) -> str:
    return f"DATE'{day}'" if day else "date(NULL)"
