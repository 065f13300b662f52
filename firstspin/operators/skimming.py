"""Lazy table access by name, with file pruning by key and date."""

from collections.abc import Callable, Collection, Iterator, Mapping
from datetime import date
from functools import cache

from pyspark.sql import DataFrame

from firstspin.operators.joins import KeyScanFilter
from firstspin.runtime.concurrency import map_concurrently
from firstspin.runtime.staging import Staged
from firstspin.schemas import CATALOG, Tables

Dates = Collection[date] | None
TableOpener = Callable[[str, KeyScanFilter | None, Dates], DataFrame]


class LazyTables(Mapping[str, DataFrame]):
    """A mapping of tables opened on first use, either in full or pruned through ``skim``."""

    def __init__(self, names: Collection[str], open_table: TableOpener):
        self.open_table = open_table
        self._names = names
        self._whole = cache(lambda name: open_table(name, None, None))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._whole(name)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def skim(
    tables: Tables,
    name: str,
    key_filter: KeyScanFilter | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Read a table, pruning files by ``dates`` and by ``key_filter`` on its first id column.

    Plain tables do not support pruning and are returned in full, so callers must still apply an
    exact filter or join.
    """
    return (
        tables.open_table(name, key_filter, dates)
        if isinstance(tables, LazyTables)
        else tables[name]
    )


def fetch(
    tables: Tables,
    name: str,
    key_col: str,
    key_filter: KeyScanFilter,
    dates: Dates = None,
) -> DataFrame:
    """Read a table with ``skim``, dropping most non-matching ``key_col`` values during the scan."""
    return key_filter.narrow(skim(tables, name, key_filter, dates), key_col)


def fetch_catalog(
    tables: Tables, names: Collection[str], lookup_keys: Staged, key_col: str
) -> Tables:
    """Fetch catalog tables concurrently, filtering their first id by ``key_col`` of ``lookup_keys``."""
    key_filter = KeyScanFilter(lookup_keys, key_col)

    def fetch_table(name: str) -> DataFrame:
        return fetch(tables, name, CATALOG[name].key[0], key_filter)

    return map_concurrently(lookup_keys.frame.sparkSession, fetch_table, names)


def chain_tables(*sources: Tables) -> Tables:
    """Resolve each table from the first source that contains it, preserving ``skim`` support."""
    source_by_name = {name: source for source in reversed(sources) for name in source}
    return LazyTables(
        source_by_name,
        lambda name, *filters: skim(source_by_name[name], name, *filters),
    )
