"""Queries that exercise table maintenance: compaction and the track list store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    lit,
    xxhash64,
)

from firstspin.operators.feed import scan_release_feed, sightings
from firstspin.operators.keys import union_rows
from firstspin.plans import compaction
from firstspin.quality.catalog import compute_table_checksums
from firstspin.quality.landing import track_list_sizes
from firstspin.queries.shared_sql import LANDING_CTES
from firstspin.queries.trial import (
    InjectedFailure,
    build_table_report,
    choose_scratch_layout,
)
from firstspin.runtime import files
from firstspin.runtime.staging import Staged, new_scratch_path, stage
from firstspin.schemas import CATALOG, TRACK_PAGE, Tables
from firstspin.sources.catalog import Catalog, init_catalog, open_catalog
from firstspin.sources.indexed_table import IndexedTable, Segment
from firstspin.sources.lookups import open_track_lists
from firstspin.sources.tables import empty_frame, read_tables

NUM_LOADS = 10


class FailingCompactionTable(IndexedTable):
    """A table for recovery tests whose compaction fails after writing about half of its rows."""

    def __init__(self, table: IndexedTable):
        super().__init__(table.spark, table.root, table.declared, table.buckets)

    def write(self, segment: Segment, rows: DataFrame) -> None:
        super().write(segment, rows.filter(xxhash64(*self.declared.key) > 0))
        raise InjectedFailure(f"Stopped while rewriting {self.root}")

    def compact(self) -> int:
        super().compact()
        raise InjectedFailure(f"Stopped with nothing to rewrite in {self.root}")


def _append_load_batch(catalog: Catalog, source_tables: Tables, batch_id: int) -> None:
    """Append one batch. Rows are batched by the last character of their first key column."""
    batch_tables = {
        name: source_tables[name].filter(
            f"ascii(right({table.key[0]}, 1)) % {NUM_LOADS} = {batch_id}"
        )
        for name, table in CATALOG.items()
    }
    catalog.load(batch_tables)


def _snapshot_catalog_stats(
    spark: SparkSession, root: str, stage_name: str
) -> DataFrame:
    catalog = open_catalog(spark, root)
    file_counts = {
        name: len(table.snapshot().files) for name, table in catalog.stored.items()
    }
    checksums = compute_table_checksums(catalog.tables())
    report = (
        build_table_report(spark, data_files=file_counts)
        .join(checksums, "table_name", "left")
        .fillna(0)
    )
    return stage(
        report.select(lit(stage_name).alias("stage"), *checksums.columns, "data_files")
    )


def compact_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery with nine loads, a failed compaction, a tenth load and a successful compaction.

    After the initial loads and after each compaction, reopen the catalog and report each table's
    row count, checksum and number of data files.
    """
    source_tables = read_tables(spark, data_dir)
    root = new_scratch_path(spark, "catalog")
    catalog = init_catalog(
        spark, root, choose_scratch_layout(spark, data_dir, ingests=False)
    )
    for batch_id in range(NUM_LOADS - 1):
        _append_load_batch(catalog, source_tables, batch_id)
    reports = [_snapshot_catalog_stats(spark, root, "loaded")]
    try:
        failing_tables = {"tracks": FailingCompactionTable(catalog.stored["tracks"])}
        compaction.compact_tables(spark, catalog.stored | failing_tables)
    except InjectedFailure:
        reports.append(_snapshot_catalog_stats(spark, root, "stopped"))
    _append_load_batch(catalog, source_tables, NUM_LOADS - 1)
    compaction.compact_catalog(spark, root)
    return union_rows(*reports, _snapshot_catalog_stats(spark, root, "compacted"))


def track_list_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each poll date, store the track pages landed so far and fetch those for its releases.

    The last run ingests all remaining pages. Returns one row per run and release with the number
    of ``pages``, the time it was first listed, and counts of distinct ``tracks`` and ``credits``.
    """
    tables = read_tables(spark, data_dir)
    buckets = choose_scratch_layout(spark, data_dir).buckets
    poll_dates = sorted(
        tables["release_pages"].agg(collect_set("collection_date")).first()[0]
    )
    feed_releases = sightings(
        scan_release_feed(tables["release_pages"], ["album_type"])
    )
    lookup_keys = stage(
        feed_releases.selectExpr("collection_date AS run_date", "release_id").distinct()
    )
    root = new_scratch_path(spark, "track-lists")
    landing_dir = _write_pages_by_run_date(tables["track_pages"], poll_dates)

    fetched_pages = [
        empty_frame(spark, TRACK_PAGE.landed_schema.add("run_date", "date"))
    ]
    for run_date in poll_dates:
        store = open_track_lists(spark, root, buckets)
        if files.exists(spark, partition_path := f"{landing_dir}/run_date={run_date}"):
            store.take(partition_path)
        releases = Staged(lookup_keys.filter(col("run_date") == run_date))
        fetched_pages.append(
            stage(store.fetch(releases).withColumn("run_date", lit(run_date)))
        )
    return track_list_sizes(lookup_keys, union_rows(*fetched_pages))


def _write_pages_by_run_date(pages: DataFrame, poll_dates: list[date]) -> str:
    """Write the pages to a new scratch directory, partitioned by ``run_date``, and return its path.

    Each page goes to the first run on or after its landing date, or else to the last run.
    """
    landing_dir = new_scratch_path(pages.sparkSession, "landing")
    run_dates = lit(poll_dates).cast("array<date>")
    eligible_dates = F.filter(
        run_dates, lambda run_date: run_date >= col("landed_at").cast("date")
    )
    dated_pages = pages.withColumn(
        "run_date", coalesce(array_min(eligible_dates), array_max(run_dates))
    )
    dated_pages.write.partitionBy("run_date").parquet(landing_dir)
    return landing_dir


TRACK_LIST_STORE_SQL = f"""
WITH {LANDING_CTES}, pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, *
    FROM (SELECT release_id, items, min(landed_at) AS landed_at
          FROM track_pages WHERE items IS NOT NULL GROUP BY ALL)
), credited AS (
    SELECT page, item.id AS track_id, unnest(item.artists || [NULL]).id AS artist_id
    FROM (SELECT page, unnest(items) AS item FROM pages) WHERE item.artists IS NOT NULL
    UNION ALL
    SELECT page, unnest(items).id, NULL FROM pages
)
SELECT run_date, wanted.release_id, count(DISTINCT page) AS pages, min(landed_at) AS listed_at,
       count(DISTINCT track_id) AS tracks,
       count(DISTINCT (track_id, artist_id)) FILTER (track_id || artist_id IS NOT NULL) AS credits
FROM (SELECT DISTINCT collection_date AS run_date, release_id FROM sightings) wanted
LEFT JOIN (SELECT *, least(landed_at::DATE, (SELECT max(collection_date) FROM release_pages)) AS due
           FROM pages) p ON p.release_id = wanted.release_id AND due <= run_date
LEFT JOIN credited USING (page)
GROUP BY run_date, wanted.release_id
"""
