"""Schema drift in raw responses: which fields occur, with which JSON types, since when."""

import json
import sys
from collections import Counter
from collections.abc import Iterator
from copy import copy
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from firstspin.runtime.shipping import ship_package

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_COUNTS_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "landed_on": pa.date32(),
        "path": pa.string(),
        "json_type": pa.string(),
        "line_count": pa.int64(),
        "value_count": pa.int64(),
    }
)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Per kind, path such as ``albums.items[].id`` and JSON type: its lines, values and first day.

    Lines that are not exactly one JSON object are skipped. Documents nest to any depth, which no
    built-in can walk, so tasks do it in Python and emit only their tallies.
    """
    ship_package(lines.sparkSession)
    landed = lines.select("kind", col("landed_at").cast("date"), "body")
    return (
        landed.mapInArrow(_count_json_fields, from_arrow_schema(_FIELD_COUNTS_SCHEMA))
        .groupBy("kind", "path", "json_type")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("value_count").alias("value_count"),
            F.min("landed_on").alias("first_landed"),
        )
    )


def _count_json_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    for batch in batches:
        # Most lines share their shape with many others, so shapes are counted before fields.
        shapes = Counter(
            (kind, day, _count_path_types(decoder, body))
            for kind, day, body in zip(
                *(column.to_pylist() for column in batch.columns)
            )
        )
        lines, values = Counter(), Counter()
        for (kind, day, shape), copies in shapes.items():
            for (path, value_type), count in shape:
                field = (
                    kind,
                    day,
                    path.encode(errors="replace"),
                    _JSON_TYPES[value_type],
                )
                lines[field] += copies
                values[field] += copies * count
        rows = [
            dict(zip(_FIELD_COUNTS_SCHEMA.names, (*field, lines[field], values[field])))
            for field in lines
        ]
        yield pa.RecordBatch.from_pylist(rows, _FIELD_COUNTS_SCHEMA)


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _decode(decoder: json.JSONDecoder, body: str):
    """Decode at any depth. Where the C stack ends, the slower scanner in Python takes over."""
    try:
        return decoder.decode(body)
    except RecursionError:
        patient = copy(decoder)
        limit = sys.getrecursionlimit()
        patient.scan_once = py_make_scanner(patient)
    sys.setrecursionlimit(limit + 2 * len(body))
    try:
        return patient.decode(body)
    finally:
        sys.setrecursionlimit(limit)


def _count_path_types(decoder: json.JSONDecoder, body: str | None) -> frozenset:
    """How often each path and type occurs below the root; empty unless the body is an object."""
    try:
        document = _decode(decoder, body or "")
    except ValueError:
        return frozenset()
    pending = list(document.items()) if isinstance(document, dict) else []
    for path, value in pending:
        if isinstance(value, dict):
            pending += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            pending += [(f"{path}[]", element) for element in value]
    return frozenset(Counter([(path, type(value)) for path, value in pending]).items())
