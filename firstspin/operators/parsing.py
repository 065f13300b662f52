"""Parse and validate raw lines (``kind`` and ``body``) into typed responses and rejects."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, when

from firstspin.functions.documents import (
    matches_schema,
    get_field,
    is_blank,
    is_missing,
    parse_json_object,
)
from firstspin.schemas import RESPONSES, ResponseSpec

# Valid JSON objects may have duplicate keys. This setting keeps the last value; without it Spark
# treats the document as malformed, and the parser has no equivalent option.
_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def classify_lines(
    lines: DataFrame, specs: Sequence[ResponseSpec] = RESPONSES
) -> DataFrame:
    """Add each line's rejection ``reason`` and its parsed fields, in a column named after its kind.

    The reason is the first that applies of ``unknown_kind``, ``empty``, ``malformed`` (not exactly
    one JSON object), ``error_response``, ``wrong_type`` (a declared field, at any depth) and
    ``missing_request``. It is null for valid lines. Unknown fields and null payloads are allowed.
    """
    lines.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
    parsed = _with_non_inlined_column(lines, "document", parse_json_object(col("body")))
    validated = _with_non_inlined_column(parsed, "reason", _rejection_reason(specs))
    typed_cols = {
        spec.kind: when(_is_valid_response(spec), col("document").try_cast(spec.schema))
        for spec in specs
    }
    return validated.withColumns(typed_cols).drop("document")


def _is_valid_response(spec: ResponseSpec) -> Column:
    return (col("kind") == spec.kind) & col("reason").isNull()


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator, so downstream filters cannot inline and recompute it."""
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def _rejection_reason(specs: Sequence[ResponseSpec]) -> Column:
    kind, document = col("kind"), col("document")
    is_known_kind = kind.isin([spec.kind for spec in specs]).eqNullSafe(True)
    reason = (
        when(~is_known_kind, "unknown_kind")
        .when(is_blank(col("body")), "empty")
        .when(document.isNull(), "malformed")
        .when(~is_missing(get_field(document, "error")), "error_response")
    )
    for spec in specs:
        missing_field_checks = (
            is_missing(get_field(document, name)) for name in spec.request
        )
        validation_error = when(
            ~matches_schema(document, spec.schema), "wrong_type"
        ).when(reduce(operator.or_, missing_field_checks), "missing_request")
        reason = reason.when(kind == spec.kind, validation_error)
    return reason


def select_valid_responses(classified: DataFrame, spec: ResponseSpec) -> DataFrame:
    """Return the valid lines of one kind, replacing the raw text with their declared fields."""
    valid_lines = classified.filter(_is_valid_response(spec)).select(
        "*", inline(array(spec.kind))
    )
    return select_validation_results(valid_lines).drop("kind", "body", "reason")


def select_validation_results(classified: DataFrame) -> DataFrame:
    """Return the original lines with their rejection ``reason``."""
    return classified.drop(*(spec.kind for spec in RESPONSES))


def parse_responses(lines: DataFrame, spec: ResponseSpec) -> DataFrame:
    """Parse the lines of one kind and ignore everything else."""
    matching_lines = lines.filter(col("kind") == spec.kind)
    return select_valid_responses(classify_lines(matching_lines, [spec]), spec)
