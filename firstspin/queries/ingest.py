"""Queries that merge landed polls into a copy of the catalog and report the inserted rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_distinct, lit

from firstspin.operators import keys
from firstspin.operators.feed import DEFAULT_FEED_LIMIT
from firstspin.operators.normalize import PollNormalizer
from firstspin.plans import raw_lines
from firstspin.plans.ingest import backfill, ingest_batch, merge_table
from firstspin.plans.refresh import refresh_artists
from firstspin.queries.responses import PARSED_LINES_CTES
from firstspin.queries.shared_sql import LANDING_CTES, CANDIDATE_CTES, union_over_tables
from firstspin.queries.trial import (
    InjectedFailure,
    build_table_report,
    create_scratch_catalog,
    choose_scratch_layout,
)
from firstspin.runtime.staging import new_scratch_path
from firstspin.schemas import CATALOG, Tables
from firstspin.sources import catalog as storage
from firstspin.sources.catalog import Catalog, init_catalog, row_counts
from firstspin.sources.indexed_table import Segment
from firstspin.sources.json_lines import land_lines
from firstspin.sources.tables import read_table, read_tables


def ingest_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed polls; report each table's candidate keys and rows before, added and after."""
    tables = read_tables(spark, folder)
    catalog = create_scratch_catalog(spark, folder)
    report = ingest_batch(tables, catalog)
    return build_table_report(
        spark,
        rows_before=row_counts(tables),
        keys_offered=report.keys_offered,
        rows_added=report.rows_added,
        rows_after=row_counts(catalog.tables()),
    )


INGEST_CATALOG_SQL = (
    f"WITH {CANDIDATE_CTES} SELECT *, rows_before + rows_added AS rows_after FROM sizes"
)


def ingest_leading_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest only the first ten entries of each poll, enough for a short daily digest."""
    catalog = create_scratch_catalog(spark, folder)
    report = ingest_batch(read_tables(spark, folder), catalog, limit=DEFAULT_FEED_LIMIT)
    counts_after = row_counts(catalog.tables())
    return build_table_report(
        spark, rows_added=report.rows_added, rows_after=counts_after
    )


INGEST_LEADING_RELEASES_SQL = f"""
WITH entries AS (
    SELECT collection_date, page_offset + n - 1 AS feed_pos, item, landed_at
    FROM (SELECT *, unnest(albums.items) AS item, generate_subscripts(albums.items, 1) AS n
          FROM release_pages)
    WHERE item IS NOT NULL
    QUALIFY dense_rank() OVER (PARTITION BY collection_date
                               ORDER BY feed_pos, item.id, item.album_type) <= 10
), release_pages AS (
    SELECT collection_date, feed_pos AS page_offset, {{'items': [item]}} AS albums, landed_at
    FROM entries
), {CANDIDATE_CTES}
SELECT table_name, rows_added, rows_before + rows_added AS rows_after FROM sizes
"""


def ingest_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw lines to JSON Lines files and ingest them, quarantining invalid lines."""
    json_path = new_scratch_path(spark, "json")
    catalog = create_scratch_catalog(spark, folder)
    land_lines(read_table(spark, folder, "landed_lines"), json_path)
    report = raw_lines.ingest_json_files(
        json_path, catalog, new_scratch_path(spark, "quarantine")
    )
    counts_after = row_counts(catalog.tables())
    return build_table_report(
        spark, rows_added=report.rows_added, rows_after=counts_after
    )


INGEST_JSON_FILES_SQL = f"""
WITH {PARSED_LINES_CTES}, {CANDIDATE_CTES}
SELECT table_name, rows_added, rows_before + rows_added AS rows_after FROM sizes
"""


def ingest_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed polls into an empty catalog and count rows and distinct IDs per table."""
    catalog = init_catalog(
        spark, new_scratch_path(spark, "catalog"), choose_scratch_layout(spark, folder)
    )
    ingest_batch(read_tables(spark, folder), catalog)
    by_table = storage.scan_inventory(catalog.tables()).groupBy("table_name")
    counts = by_table.agg(
        count("*").alias("row_count"), count_distinct("id").alias("distinct_ids")
    )
    return build_table_report(spark).join(counts, "table_name", "left").fillna(0)


INGEST_FIRST_RUN_SQL = f"WITH {CANDIDATE_CTES} " + union_over_tables(
    """SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {id}) AS distinct_ids
    FROM offered_{name}"""
)


def backfill_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all landed polls and report the rows added per collection date and table."""
    return backfill(read_tables(spark, folder), create_scratch_catalog(spark, folder))


BACKFILL_CATALOG_SQL = f"""
WITH {CANDIDATE_CTES}, grid AS (
    SELECT table_name, rows_before,
           unnest((SELECT list(DISTINCT collection_date) FROM release_pages)) AS collection_date
    FROM sizes
)
SELECT collection_date, table_name, count(*) FILTER (added_on = collection_date) AS rows_added,
       rows_before + count(*) FILTER (added_on <= collection_date) AS rows_after
FROM grid LEFT JOIN additions USING (table_name) GROUP BY collection_date, table_name, rows_before
"""


class FaultInjectingCatalog(Catalog):
    """A catalog for recovery tests that fails every append after the first ``max_appends``."""

    def __init__(self, catalog: Catalog, max_appends: int):
        super().__init__(catalog.spark, catalog.root, catalog.layout)
        self._appends_left = max_appends

    def publish(self, name: str, segment: Segment) -> None:
        if not self._appends_left:
            raise InjectedFailure(f"Stopped before appending to {name}")
        self._appends_left -= 1
        super().publish(name, segment)


def _ingest_fails(landing: Tables, catalog: Catalog) -> bool:
    try:
        ingest_batch(landing, catalog)
    except InjectedFailure:
        return True
    return False


def ingest_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery: an ingest fails after three tables, a retry completes it, a rerun is a no-op."""
    landing = read_tables(spark, folder)
    catalog = create_scratch_catalog(spark, folder)
    reports, counts_before = [], row_counts(landing)
    for attempt, target in enumerate(
        [FaultInjectingCatalog(catalog, 3), catalog, catalog], start=1
    ):
        if _ingest_fails(landing, target) != (attempt == 1):
            raise AssertionError(
                f"Attempt {attempt} of the drill did not go as planned"
            )
        counts_after = row_counts(catalog.tables())
        rows_added = {
            name: counts_after[name] - counts_before[name] for name in CATALOG
        }
        report = build_table_report(
            spark, rows_added=rows_added, rows_after=counts_after
        )
        reports.append(report.select(lit(attempt).alias("attempt"), "*"))
        counts_before = counts_after
    return keys.union_rows(*reports)


INGEST_RESUME_AFTER_STOP_SQL = f"""
WITH {CANDIDATE_CTES}, attempts AS (
    SELECT *, unnest([1, 2, 3]) AS attempt,
           if(table_name IN ('albums', 'artists', 'artist_genre'), 1, 2) AS written_by
    FROM sizes
)
SELECT attempt, table_name, if(attempt = written_by, a.rows_added, 0) AS rows_added,
       rows_before + if(attempt >= written_by, a.rows_added, 0) AS rows_after
FROM attempts a
"""


def catalog_create_and_reopen(spark: SparkSession, folder: str) -> DataFrame:
    """Load existing rows into a new catalog, reopen it and count rows per table and date."""
    root = new_scratch_path(spark, "catalog")
    layout = choose_scratch_layout(spark, folder, ingests=False)
    init_catalog(spark, root, layout).load(read_tables(spark, folder))
    collected = coalesce(col("collected").cast("string"), lit("none")).alias(
        "collected"
    )
    return (
        storage.scan_inventory(init_catalog(spark, root).tables())
        .groupBy("table_name", collected)
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


CATALOG_CREATE_AND_REOPEN_SQL = """
SELECT table_name, coalesce(day::VARCHAR, 'none') AS collected, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id
FROM (SELECT 'albums' AS table_name, collection_date AS day, album_id AS id FROM albums
      UNION ALL SELECT 'tracks', single_collection_date, track_id FROM tracks
      UNION ALL SELECT 'artists', NULL, artist_id FROM artists
      UNION ALL SELECT 'artist_genre', NULL, artist_id FROM artist_genre
      UNION ALL SELECT 'album_artist', NULL, album_id FROM album_artist
      UNION ALL SELECT 'album_track', NULL, album_id FROM album_track
      UNION ALL SELECT 'track_artist', NULL, track_id FROM track_artist)
GROUP BY ALL
"""


def scan_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys of all seven catalog tables, reading only the key columns."""
    tables = read_tables(spark, folder)
    scans = (
        storage.scan_stored_keys(tables, name).select(
            lit(name).alias("table_name"),
            concat_ws(",", *table.key).alias("stored_key"),
        )
        for name, table in CATALOG.items()
    )
    return keys.union_rows(*scans)


SCAN_STORED_KEYS_SQL = union_over_tables(
    "SELECT '{name}' AS table_name, concat_ws(',', {key}) AS stored_key FROM {name}"
)


def already_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct track listings whose track already exists in the catalog."""
    tables = read_tables(spark, folder)
    listings = (
        PollNormalizer(tables).listings([]).select("track_id", "release_id").distinct()
    )
    return keys.already_stored(listings, tables["tracks"], ["track_id"])


ALREADY_STORED_SQL = f"""
WITH {LANDING_CTES}
SELECT DISTINCT track_id, release_id FROM listings SEMI JOIN tracks USING (track_id)
"""


def _merged(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    candidates = PollNormalizer(read_tables(spark, folder)).offered(table_name)
    return merge_table(
        candidates, create_scratch_catalog(spark, folder, [table_name]), table_name
    )


def _build_new_rows_sql(table_name: str) -> str:
    join_keys = ", ".join(CATALOG[table_name].key)
    return f"""WITH {CANDIDATE_CTES}
SELECT * EXCLUDE (added_on) FROM offered_{table_name} ANTI JOIN {table_name} USING ({join_keys})"""


def new_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Append new albums, using the earliest feed entry for each."""
    return _merged(spark, folder, "albums")


NEW_ALBUMS_SQL = _build_new_rows_sql("albums")


def new_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Append new tracks. A track's first occurrence determines whether it is a single."""
    return _merged(spark, folder, "tracks")


NEW_TRACKS_SQL = _build_new_rows_sql("tracks")


def new_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Append new artists with their popularity as of the date they were first credited."""
    return _merged(spark, folder, "artists")


NEW_ARTISTS_SQL = _build_new_rows_sql("artists")


def new_artist_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Append new genres for credited artists, including artists already in the catalog."""
    return _merged(spark, folder, "artist_genre")


NEW_ARTIST_GENRES_SQL = _build_new_rows_sql("artist_genre")


def new_album_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Append new album-artist links, including links for existing albums."""
    return _merged(spark, folder, "album_artist")


NEW_ALBUM_ARTISTS_SQL = _build_new_rows_sql("album_artist")


def new_album_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Append new album-track links. Existing links keep their track number."""
    return _merged(spark, folder, "album_track")


NEW_ALBUM_TRACKS_SQL = _build_new_rows_sql("album_track")


def new_track_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Append new track-artist links for album tracks and singles."""
    return _merged(spark, folder, "track_artist")


NEW_TRACK_ARTISTS_SQL = _build_new_rows_sql("track_artist")


def refresh_artist_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the artists table with the latest popularity and report the changes."""
    tables = read_tables(spark, folder)
    output_path = new_scratch_path(spark, "artists")
    return refresh_artists(tables["artists"], tables["artist_profiles"], output_path)


REFRESH_ARTIST_POPULARITY_SQL = """
SELECT artist_id, name, a.popularity AS old_popularity,
       coalesce(p.popularity, a.popularity) AS popularity, collection_date AS as_of,
       coalesce(p.popularity, a.popularity) IS DISTINCT FROM a.popularity AS changed
FROM artists a LEFT JOIN (
    SELECT * FROM artist_profiles WHERE popularity BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY artist_id
        ORDER BY collection_date DESC, landed_at DESC, popularity DESC) = 1
) p USING (artist_id)
"""
