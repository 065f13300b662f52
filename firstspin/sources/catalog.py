"""The catalog: seven insert-only tables under one directory, each an ``IndexedTable``.

Parquet does not enforce key uniqueness, so run only one ingest at a time.
"""

import logging
from collections.abc import Collection, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from firstspin.operators.keys import union_rows
from firstspin.operators.skimming import LazyTables
from firstspin.runtime import files
from firstspin.runtime.concurrency import map_concurrently
from firstspin.schemas import CATALOG, Tables
from firstspin.sources.indexed_table import IndexedTable, Segment

DEFAULT_BUCKETS = 32

_SETTINGS_FILE = "_catalog.json"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """Partitioning and bucketing settings, fixed when the catalog is created.

    ``by_date`` partitions albums and singles by collection date, so announcing a date scans only
    that date's partitions. ``buckets`` hash-buckets every table by key, so an ingest of any size
    can identify new rows without shuffling existing data. Use one bucket per gigabyte of the
    largest table's expected size, or None to disable bucketing. Each append writes one file per
    date and bucket, so use ``table_buckets`` to lower the bucket count for smaller tables.
    """

    by_date: bool = True
    buckets: int | None = DEFAULT_BUCKETS
    table_buckets: dict[str, int] = field(default_factory=dict, repr=False, hash=False)

    def buckets_of(self, name: str) -> int | None:
        return self.table_buckets.get(name, self.buckets)


class Catalog:
    """Reads and appends to the tables under ``root``. Open one with ``init_catalog``."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.root = root
        self.layout = layout
        self.stored = {
            name: IndexedTable(
                spark,
                f"{root}/{name}",
                table_spec if layout.by_date else replace(table_spec, partition_by=()),
                layout.buckets_of(name),
            )
            for name, table_spec in CATALOG.items()
        }

    def read(self, name: str) -> DataFrame:
        return self.stored[name].snapshot().read()

    def tables(self) -> Tables:
        """Return a snapshot of every table. Call again after an append to see the new rows.

        Link tables are snapshotted before their parents, which preserves referential integrity
        even during a concurrent ingest.
        """
        snapshots = {name: self.stored[name].snapshot() for name in reversed(CATALOG)}
        return LazyTables(
            CATALOG, lambda name, *filters: snapshots[name].skim(*filters)
        )

    def append_rows(self, name: str, df: DataFrame) -> None:
        """Append rows without modifying existing ones. The caller must ensure the keys are new."""
        self.append_all({name: df})

    def append_all(
        self, inserts: Mapping[str, DataFrame | None], prebucketed: Collection[str] = ()
    ) -> None:
        """Append to several tables as in ``append_rows``. A value of None means no rows.

        Files are written concurrently, then committed one table at a time, parents first. New
        links therefore never reference a missing row, and a failure leaves all later tables
        unchanged. Input for ``prebucketed`` tables must already have each bucket in a single
        partition and is not reshuffled.
        """
        tables = {name: table for name, table in self.stored.items() if name in inserts}

        def write_segment(name: str) -> None:
            table, df = tables[name], inserts[name]
            if df is not None:
                out_df = (
                    df.to(table.declared.schema)
                    if name in prebucketed
                    else table.arranged(df)
                )
                table.write(segments[name], out_df)

        with ExitStack() as stack:
            new_segments = (
                stack.enter_context(table.new_segment()) for table in tables.values()
            )
            segments = dict(zip(tables, new_segments))
            map_concurrently(self.spark, write_segment, tables)
            for name, segment in segments.items():
                self.publish(name, segment)

    def publish(self, name: str, segment: Segment) -> None:
        """Commit a written segment to the named table."""
        self.stored[name].publish(segment)
        logger.info("Appended %d files to %s", len(segment.sizes), name)

    def load(self, source: Tables, names: Iterable[str] = CATALOG) -> None:
        """Append the rows of another catalog. Its keys must not already exist in this one."""
        self.append_all({name: source[name] for name in names})


def is_catalog(spark: SparkSession, root: str) -> bool:
    return files.exists(spark, f"{root}/{_SETTINGS_FILE}")


def open_catalog(spark: SparkSession, root: str) -> Catalog:
    """Open the catalog at ``root``, which must already exist."""
    if not is_catalog(spark, root):
        raise FileNotFoundError(f"{root} holds no catalog")
    return init_catalog(spark, root)


def init_catalog(spark: SparkSession, root: str, layout: Layout = Layout()) -> Catalog:
    """Open the catalog at ``root``, creating its seven empty tables on first use.

    ``layout`` is ignored for an existing catalog. Opening a catalog does not list its data files.
    """
    if not is_catalog(spark, root):
        if any(files.exists(spark, f"{root}/{name}.parquet") for name in CATALOG):
            raise ValueError(
                f"{root} holds tables of an unknown layout; copy them to a catalog"
            )
        for name in CATALOG:
            files.make_folder(spark, f"{root}/{name}")
    schemas = {name: table.schema.simpleString() for name, table in CATALOG.items()}
    initial_settings = {"layout": asdict(layout), "schemas": schemas}
    settings = files.read_or_create_settings(
        spark, f"{root}/{_SETTINGS_FILE}", initial_settings
    )
    if settings["schemas"] != schemas:
        raise ValueError(
            f"{root} was created with other columns than this version declares"
        )
    return Catalog(spark, root, Layout(**settings["layout"]))


def copy_catalog(
    spark: SparkSession,
    source: Tables,
    root: str,
    layout: Layout = Layout(),
    names: Iterable[str] = CATALOG,
) -> Catalog:
    """Copy ``source`` into a new catalog at ``root``. Also used to migrate to a new layout."""
    if files.exists(spark, root):
        raise FileExistsError(
            f"{root} exists already; copying into it would repeat keys"
        )
    catalog = init_catalog(spark, root, layout)
    catalog.load(source, names)
    return catalog


def scan_stored_keys(tables: Tables, name: str) -> DataFrame:
    """Select the key columns of a catalog table."""
    return tables[name].select(*CATALOG[name].key)


def scan_inventory(tables: Tables) -> DataFrame:
    """Return ``table_name``, ``id`` (first key column) and ``collected`` date for every row."""
    table_dfs = (
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            f"{table.key[0]} AS id",
            f"CAST({next(iter(table.partition_by), 'NULL')} AS DATE) AS collected",
        )
        for name, table in CATALOG.items()
    )
    return union_rows(*table_dfs)


def row_counts(tables: Tables) -> dict[str, int]:
    """Return the row count of each of the seven tables."""
    counts = dict(scan_inventory(tables).groupBy("table_name").count().collect())
    return {name: counts.get(name, 0) for name in CATALOG}
