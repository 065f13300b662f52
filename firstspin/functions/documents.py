"""Strict JSON parsing and schema validation using Spark's variant type.

``from_json`` is too permissive to validate catalog input: it ignores trailing content and coerces
numbers and objects to strings. A variant preserves each value's JSON type, so a document can be
validated against its declared schema before it is cast.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from firstspin.functions.dates import parse_iso_date
from firstspin.functions.outsized import truncate_to_parser_limits
from firstspin.schemas import build_struct


def is_blank(text: Column) -> Column:
    """Check whether the text is null or contains only JSON whitespace."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def parse_json_object(text: Column) -> Column:
    """Parse exactly one complete JSON object into a variant, returning null for anything else.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an
    array whose second element must be a sentinel: the text's own hash.
    Only text that fails to parse is checked against the parser's limits, truncated and retried.
    """
    sentinel = xxhash64(text)

    def parse(json_text: Column) -> Column:
        wrapped = concat(
            lit("["), json_text, lit(","), sentinel.cast("string"), lit("]")
        )
        return try_parse_json(wrapped)

    values = coalesce(parse(text), parse(truncate_to_parser_limits(text))).try_cast(
        "array<variant>"
    )
    return _bind_once(
        when(text.rlike(r"\A[ \t\r\n]*\{"), values),
        lambda parsed: when(
            get(parsed, 1).try_cast("bigint") == sentinel, get(parsed, 0)
        ),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def get_field(document: Column, name: str) -> Column:
    """Return a variant object's field by case-sensitive name, or null if it is absent."""
    return try_variant_get(document, f"$.{name}", "variant")


def is_missing(value: Column) -> Column:
    """Check whether a variant is absent or a JSON null."""
    return value.isNull() | is_variant_null(value)


def matches_schema(value: Column, schema: DataType) -> Column:
    """Check recursively that a variant matches its declared type. Missing values are valid."""
    match schema:
        case StringType():
            return coalesce(schema_of_variant(value).isin("STRING", "VOID"), lit(True))
        case IntegerType() | LongType():
            valid = (schema_of_variant(value) == "BIGINT") & value.try_cast(
                schema
            ).isNotNull()
        case DateType():
            valid = parse_iso_date(value.try_cast("string")).isNotNull()
        case ArrayType(elementType=element_type):
            elements = value.try_cast("array<variant>")
            valid = forall(
                elements, lambda element: matches_schema(element, element_type)
            )
        case StructType():
            variant_schema = build_struct(**dict.fromkeys(schema.names, VariantType()))
            valid = _bind_once(
                value.try_cast(variant_schema),
                lambda record: _all_match_schema(record, schema),
            )
        case _:
            raise TypeError(
                f"{schema.simpleString()} cannot be declared for a JSON field"
            )
    return valid.eqNullSafe(True) | is_missing(value)


def _all_match_schema(record: Column, schema: StructType) -> Column:
    checks = (matches_schema(record[field.name], field.dataType) for field in schema)
    return reduce(operator.and_, checks, record.isNotNull())
