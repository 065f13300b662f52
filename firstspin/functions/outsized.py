"""Truncate JSON text that exceeds the parser's limits, without changing whether it is valid.

Spark's parser is limited to about 1,000 nesting levels, 1,000-digit numbers and 50,000-character
field names. No declared field comes close, so the excess can be dropped once it is validated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    when,
)

# Nesting levels, digits and field name characters to retain; more than any declared field needs.
_KEPT = 64
_DEEP, _LONG_NUMBER, _LONG_TEXT = 500, 300, 40_000

# JSON grammar (RFC 8259) for an array or object with no nested containers.
_SPACE = r"[ \t\r\n]*+"
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_VALUE = rf'{_SPACE}(?:"{_CHARACTER}*+"|{_NUMBER}|true|false|null){_SPACE}'
_MEMBER = rf'{_SPACE}"{_CHARACTER}*+"{_SPACE}:{_VALUE}'
_LIST = rf"\[(?:{_VALUE}(?:,{_VALUE})*+|{_SPACE})\]"
_OBJECT = rf"\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}}"
_FLAT = rf"\A(?:{_LIST}|{_OBJECT})\z"
# A quoted string, valid or not. An unterminated string matches to the end of the text.
_QUOTED = r'"(?:[^"\\]++|\\(?s:.)?)*+"?'


def truncate_to_parser_limits(text: Column) -> Column:
    """Truncate the oversized parts of JSON text that the parser rejected.

    Returns null if nothing is oversized. That check is linear in the length of the text.
    """
    is_long = (octet_length(text) > _LONG_TEXT) | text.rlike(rf"\d{{{_LONG_NUMBER}}}")
    is_deep = _max_nesting_depth(text) > _DEEP
    return when(is_deep, _truncate_long_tokens(_flattened(text))).when(
        is_long, _truncate_long_tokens(text)
    )


def _max_nesting_depth(text: Column) -> Column:
    """Return the maximum nesting depth of arrays and objects."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    brackets = regexp_replace(text, rf'{_QUOTED}|[^"\[\]{{}}]++', "")
    return aggregate(split(brackets, ""), array(lit(0), lit(0)), update_depth)[1]


def _truncate_long_tokens(text: Column) -> Column:
    long_name = rf'("{_CHARACTER}{{{_KEPT}}}){_CHARACTER}++("{_SPACE}:)'
    return regexp_replace(
        text, rf"{long_name}|({_QUOTED})|(\d{{{_KEPT}}})\d++", "$1$2$3$4"
    )


def _flattened(text: Column) -> Column:
    """Replace deeply nested arrays and objects with placeholders, innermost first.

    Valid containers become a number and malformed ones an invalid token. The accumulator is a
    stack holding the text of each open nesting level, with the innermost at index 0.
    """

    def consume_token(stack: Column, token: Column) -> Column:
        def drop_top(count: int) -> Column:
            return F.slice(stack, count + 1, size(stack))

        current_text = concat(stack[0], token)
        placeholder = when(current_text.rlike(_FLAT), " 0 ").otherwise("?")
        closed_text = when(size(stack) > _KEPT, placeholder).otherwise(current_text)
        is_closing = token.isin("]", "}") & (size(stack) > 1)
        return (
            when(token.isin("[", "{"), concat(array(token), stack))
            .when(
                is_closing,
                concat(array(concat(get(stack, 1), closed_text)), drop_top(2)),
            )
            .otherwise(concat(array(current_text), drop_top(1)))
        )

    tokens = regexp_extract_all(
        text, lit(rf'[\[\]{{}}]|(?:{_QUOTED}|[^"\[\]{{}}]++)++'), 0
    )
    return concat_ws("", reverse(aggregate(tokens, array(lit("")), consume_token)))
