"""Licence families, their restriction scores, and evaluation of SPDX licence expressions."""

from __future__ import annotations

import re
from typing import NamedTuple

UNKNOWN = "unknown"

# Restriction score of each licence family, from 0 (unrestricted reuse) to 1 (no reuse granted).
RESTRICTION = {
    "public-domain": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    UNKNOWN: 0.9,
    "reserved": 1.0,
}
# A WITH exception grants extra permissions, so it lowers the licence's restriction score.
EXCEPTION_FACTOR = 0.75

# SPDX identifiers that don't start with their family name.
_ALIASES = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")


class LicenseTerms(NamedTuple):
    """The licence families in an expression, and the restriction score of its most permissive option."""

    families: frozenset[str]
    restriction: float


def get_license_family(identifier: str) -> str:
    """Return an identifier's family by longest prefix match, e.g. ``cc-by-nc`` for ``cc-by-nc-sa-4.0``."""
    parts = identifier.rstrip("+.").split("-", 3)
    for n_parts in (3, 2, 1):
        prefix = "-".join(parts[:n_parts])
        if prefix in RESTRICTION or prefix in _ALIASES:
            return _ALIASES.get(prefix, prefix)
    return UNKNOWN


def _to_postfix(text: str, pos: int) -> list[str]:
    """Convert to postfix with the shunting-yard algorithm, stopping at trailing prose or a comment terminator."""
    output = []
    operator_stack = []
    depth = 0
    expect_operand = True
    while match := _TOKEN.match(text, pos):
        token, pos = match[1], match.end()
        if expect_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expect_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expect_operand = False
        elif not expect_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if expect_operand or depth:
        raise ValueError("the expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(text: str, pos: int = 0) -> LicenseTerms:
    """Evaluate the lowercase SPDX expression starting at ``pos``. A malformed expression yields an unknown licence.

    Precedence is WITH > AND > OR. OR is a choice, so it takes the lower score; AND requires both and takes the higher.
    """
    families, stack = set(), []

    def resolve_operand(operand: str | float) -> float:
        if isinstance(operand, str):
            families.add(get_license_family(operand))
            return RESTRICTION[get_license_family(operand)]
        return operand

    try:
        for token in _to_postfix(text, pos):
            if token not in _PRECEDENCE:
                stack.append(token)
                continue
            right, left = stack.pop(), stack.pop()
            if token != "with":
                stack.append(
                    (min if token == "or" else max)(
                        resolve_operand(left), resolve_operand(right)
                    )
                )
            elif isinstance(left, str) and isinstance(right, str):
                stack.append(EXCEPTION_FACTOR * resolve_operand(left))
            else:
                raise ValueError("WITH joins one licence and one exception")
    except ValueError:
        return LicenseTerms(frozenset([UNKNOWN]), RESTRICTION[UNKNOWN])
    restriction = resolve_operand(stack.pop())
    return LicenseTerms(frozenset(families), restriction)
