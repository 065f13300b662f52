"""Compact the small files that repeated appends leave in a catalog and its auxiliary stores."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from firstspin.plans.completion import get_pending_tables
from firstspin.runtime.concurrency import map_concurrently
from firstspin.schemas import CATALOG
from firstspin.sources.catalog import open_catalog
from firstspin.sources.indexed_table import IndexedTable
from firstspin.sources.lookups import LookupStores


@dataclass(frozen=True)
class CompactionReport:
    """Counts of a table's merged files, merged key summaries and data files after compaction."""

    files_merged: int
    summaries_merged: int
    data_files: int


def get_stored_tables(spark: SparkSession, root: str) -> dict[str, IndexedTable]:
    """Return the catalog, lookup and pending tables under an existing catalog root, by name."""
    catalog = open_catalog(spark, root)
    lookups = {
        name: store.table for name, store in LookupStores(catalog).stores.items()
    }
    return catalog.stored | lookups | get_pending_tables(catalog)


def compact_catalog(spark: SparkSession, root: str) -> dict[str, CompactionReport]:
    """Compact each table to at most one file under 16 MB per date and bucket. Rows are unchanged.

    Files from different dates remain separate, but their key summaries are merged.

    Readers switch to the merged files atomically. A failed compaction raises its error, removes
    its unpublished output and is safe to retry. Nothing is written if there is nothing to merge.
    Replaced files are retained for existing readers: see ``find_expired_paths``.
    """
    return compact_tables(spark, get_stored_tables(spark, root))


def compact_tables(
    spark: SparkSession, tables: Mapping[str, IndexedTable]
) -> dict[str, CompactionReport]:
    """Compact the given tables concurrently. See ``compact_catalog``."""

    def compact(name: str) -> CompactionReport:
        table = tables[name]
        files_merged = table.compact()
        # Date-partitioned auxiliary stores are queried by poll, so per-poll summaries work best.
        is_queried_across_dates = name in CATALOG or not table.declared.partition_by
        summaries_merged = table.merge_summaries() if is_queried_across_dates else 0
        return CompactionReport(
            files_merged, summaries_merged, len(table.snapshot().files)
        )

    return map_concurrently(spark, compact, tables)


def find_expired_paths(spark: SparkSession, root: str) -> list[str]:
    """Return the files and directories no longer referenced by any table in the catalog.

    A retention job may delete them once all jobs running at the time of this call have finished.
    """
    return [
        path
        for table in get_stored_tables(spark, root).values()
        for path in table.unreferenced()
    ]
