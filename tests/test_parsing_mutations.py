"""Fuzz line validation against Python's JSON parser using randomly corrupted documents."""

import json
import re
from datetime import date

from pyspark.sql.types import ArrayType, DateType, IntegerType, StringType, StructType

from firstspin.operators.parsing import classify_lines
from firstspin.schemas import RESPONSES
from tests.awkward import DataGenerator
from tests.builders import at

VALUES = [
    "null",
    "true",
    "0",
    "-0",
    "1.0",
    "1e2",
    "3000000000",
    "1" * 20,
    '""',
    '"7"',
    "[]",
    "{}",
]
MUTATION_FRAGMENTS = [
    *'{}[],:"\\ \t0-.e/\x00\x7f﻿',
    "\\u00",
    "\\ud800",
    "/**/",
    "NaN",
    '"id":1,',
]
SCALAR = re.compile(r'"(?:[^"\\]|\\.)*"|-?\d+|null')


def conforms_to_type(value, data_type) -> bool:
    if value is None:
        return True
    match data_type:
        case StructType():
            return isinstance(value, dict) and all(
                conforms_to_type(value.get(field.name), field.dataType)
                for field in data_type
            )
        case ArrayType():
            return isinstance(value, list) and all(
                conforms_to_type(x, data_type.elementType) for x in value
            )
        case DateType():
            try:
                return date.fromisoformat(value).isoformat() == value
            except (TypeError, ValueError):
                return False
        case StringType():
            return isinstance(value, str)
    bound = 2**31 if data_type == IntegerType() else 2**63
    return type(value) is int and -bound <= value < bound


def expected_reason(response, body: str) -> str | None:
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return "malformed"
    if not conforms_to_type(document, response.schema):
        return "wrong_type"
    return "missing_request" if None in map(document.get, response.request) else None


def mutate_body(rng: DataGenerator, body: str) -> str:
    if rng.random() < 0.5:
        start, end = rng.choice([token.span() for token in SCALAR.finditer(body)])
        return body[:start] + rng.choice(VALUES) + body[end:]
    start = rng.randint(0, len(body))
    return (
        body[:start]
        + rng.choice(["", *MUTATION_FRAGMENTS])
        + body[start + rng.randint(0, 1) :]
    )


def test_rejection_reasons_match_reference_parser(make_tables):
    rng, lines, expected = DataGenerator(4), [], {}
    for line_id in range(30_000):
        response = rng.choice(RESPONSES)
        document = dict(zip(response.schema.names, getattr(rng, response.kind)()))
        body = mutate_body(rng, json.dumps(document, default=str))
        lines.append((line_id, response.kind, body, at(24)))
        expected[response.kind, body] = expected_reason(response, body)

    classified_df = classify_lines(make_tables(landed_lines=lines)["landed_lines"])
    actual = classified_df.select("kind", "body", "reason").collect()
    assert set(expected.values()) == {
        None,
        "malformed",
        "wrong_type",
        "missing_request",
    }
    assert len(actual) == len(lines)
    assert [
        line for line in actual if line.reason != expected[line.kind, line.body]
    ] == []
