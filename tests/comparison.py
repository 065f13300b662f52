"""Compare query results against reference SQL run in DuckDB."""

import inspect
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from firstspin.queries import Query
from firstspin.sources.tables import SCHEMAS, table_path


def get_reference_sql(query: Query) -> str | None:
    """Return the ``<NAME>_SQL`` constant from the query's module, or None if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_sql(sql: str, folder: str):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(folder, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _rows(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _without_floats(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _floats(rows: list[tuple]) -> list[float]:
    sorted_rows = sorted(rows, key=_without_floats)
    return [value for row in sorted_rows for value in row if isinstance(value, float)]


def assert_same_table(actual, expected) -> None:
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    actual_keys, expected_keys = (
        Counter(map(_without_floats, rows)) for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert not unexpected and not missing, (sorted(unexpected)[:3], sorted(missing)[:3])
    assert _floats(actual_rows) == pytest.approx(_floats(expected_rows), rel=1e-9)
