"""Evaluate license expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``."""

import re
from collections.abc import Iterable

UNKNOWN = "unknown"

# Restrictiveness of each license family, from 0 (unrestricted reuse) to 1 (no rights granted).
RESTRICTION_SCORES = {
    "cc0": 0.0,
    "public-domain": 0.0,
    "unlicense": 0.0,
    "0bsd": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "zlib": 0.1,
    "apache": 0.15,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.45,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    UNKNOWN: 0.75,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.85,
    "cc-by-nc-sa": 0.85,
    "cc-by-nc-nd": 0.9,
    "reserved": 1.0,
}

# A WITH exception waives some of a license's terms, so its score is scaled by this factor.
_EXCEPTION_FACTOR = 0.75
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_SYNTAX_TOKENS = {*_PRECEDENCE, "(", ")"}
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(RESTRICTION_SCORES, key=len, reverse=True))})(?![a-z])"
)
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[a-z0-9]+(?:[-.:]+[a-z0-9]+)*\+?)", re.ASCII | re.IGNORECASE
)


def license_family(identifier: str) -> str:
    """Return the family of a lowercase identifier, e.g. ``gpl`` for ``gpl-3.0-or-later``."""
    match = _FAMILY_PATTERN.match(identifier)
    return match[1] if match else UNKNOWN


def tokenize_expression(text: str, start: int = 0) -> list[str]:
    """Return lowercase tokens from ``start``, stopping when one cannot continue the expression."""
    tokens, after_operand, depth = [], False, 0
    while match := _TOKEN_PATTERN.match(text, start):
        token, start = match[1].lower(), match.end()
        if after_operand and token not in _PRECEDENCE and not (token == ")" and depth):
            break
        tokens.append(token)
        depth += (token == "(") - (token == ")")
        after_operand = token == ")" or token not in _SYNTAX_TOKENS
    return tokens


def families(tokens: list[str]) -> set[str]:
    """Return the license families referenced in an expression, excluding WITH exceptions."""
    token_pairs = zip(["", *tokens], tokens)
    return {
        license_family(token)
        for previous, token in token_pairs
        if token not in _SYNTAX_TOKENS and previous != "with"
    }


def score_restriction(tokens: Iterable[str]) -> float:
    """Score the least restrictive option: OR takes the minimum score and AND the maximum.

    WITH binds tighter than AND, and AND tighter than OR. A malformed expression raises ValueError.
    """
    stack: list[float] = []
    for token in to_postfix(tokens):
        if token not in _PRECEDENCE:
            stack.append(RESTRICTION_SCORES[license_family(token)])
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(left * _EXCEPTION_FACTOR)
        else:
            stack.append(max(left, right) if token == "and" else min(left, right))
    return stack.pop()


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix order using the shunting-yard algorithm."""
    output = []
    operator_stack = []
    needs_operand = True
    for token in tokens:
        follows_operand = token == ")" or token in _PRECEDENCE
        if follows_operand == needs_operand:
            raise ValueError(f"Unexpected {token!r}")
        if not follows_operand:
            (operator_stack if token == "(" else output).append(token)
            needs_operand = token == "("
            continue
        while operator_stack and _PRECEDENCE.get(
            operator_stack[-1], -1
        ) >= _PRECEDENCE.get(token, 0):
            output.append(operator_stack.pop())
        if token != ")":
            operator_stack.append(token)
            needs_operand = True
        elif operator_stack:
            operator_stack.pop()
        else:
            raise ValueError("Unmatched ')'")
    if needs_operand or "(" in operator_stack:
        raise ValueError("The expression is incomplete")
    return output + operator_stack[::-1]
