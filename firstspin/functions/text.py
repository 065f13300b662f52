"""Plain-text expressions for titles and lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    lit,
    lower,
    octet_length,
    size,
    trim,
    when,
)


def joined(*parts: str | Column) -> Column:
    """Concatenate string literals and columns, treating nulls as empty strings."""
    return concat_ws(
        "", *(lit(part) if isinstance(part, str) else part for part in parts)
    )


def join_with_commas(items: str | Column) -> Column:
    """Format an array as ``a, b, c``, keeping null items as empty strings."""
    return array_join(items, ", ", "")


def format_labelled_list(label: str, items: Column) -> Column:
    """Prefix the items with ``label``. Without items, return null so concatenation skips it."""
    return when(size(items) > 0, joined(label, join_with_commas(items)))


def has_text(value: str | Column) -> Column:
    """Check that the value is neither null nor empty. Whitespace counts as text."""
    return coalesce(octet_length(value) > 0, lit(False))


def normalize_title(title: str | Column) -> Column:
    """Trim and lowercase a title for duplicate detection."""
    return lower(trim(title))
