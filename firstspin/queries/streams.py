"""Queries that replay the landed responses through a stream, stopping and resuming it midway."""

from pyspark.sql import DataFrame, SparkSession

from firstspin.quality.completion import completion_report
from firstspin.queries.digest import ANNOUNCED_CTE
from firstspin.queries.shared_sql import LANDING_CTES, CANDIDATE_CTES, union_over_tables
from firstspin.queries.trial import (
    MAILING,
    build_table_report,
    create_scratch_catalog,
    create_scratch_outbox,
)
from firstspin.runtime.staging import new_scratch_path
from firstspin.schemas import RESPONSES
from firstspin.sources.catalog import row_counts
from firstspin.sources.tables import read_table, read_tables, table_path
from firstspin.streaming.completion import CompletionIngest
from firstspin.streaming.feed import FeedRouter, ListingMatcher, UnseenAlbumEmitter
from firstspin.streaming.ingest import CatalogIngest, DailyRuns
from firstspin.streaming.lookups import LatestProfiles, LookupRate
from firstspin.streaming.replay import replay


def stream_ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest release pages as they land, and return each table's added and final row counts."""
    tables = read_tables(spark, data_dir)
    catalog = create_scratch_catalog(spark, data_dir)
    replay(CatalogIngest(catalog, lookups=data_dir).start, tables["release_pages"])
    rows_before = row_counts(tables)
    rows_after = row_counts(catalog.tables())
    rows_added = {name: rows_after[name] - rows_before[name] for name in rows_after}
    return build_table_report(spark, rows_added=rows_added, rows_after=rows_after)


STREAM_INGEST_CATALOG_SQL = f"""
WITH {CANDIDATE_CTES} SELECT table_name, rows_added, rows_before + rows_added AS rows_after FROM sizes
"""


def stream_complete_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three response types, so that late-arriving responses complete their releases.

    Per table and day, count the new keys completed that day and how many had been pending since
    an earlier day.
    """
    tables = read_tables(spark, data_dir)
    catalog = create_scratch_catalog(spark, data_dir)
    ingest = CompletionIngest(catalog)
    replay(ingest.start, *(tables[response.table] for response in RESPONSES), waves=3)
    return completion_report(tables, before=tables, after=catalog.tables())


STREAM_COMPLETE_RELEASES_SQL = f"""
WITH {LANDING_CTES}, listed AS (
    SELECT release_id, album_type, collection_date, track_id, l.artists, s.landed_at AS paged_at,
           greatest(s.landed_at, l.landed_at) AS complete_at
    FROM sightings s JOIN listings l USING (release_id) WHERE track_id IS NOT NULL
), credited AS (
    SELECT *, artist.id AS artist_id
    FROM (SELECT 'album_artist' AS link, release_id AS id, collection_date, landed_at AS paged_at,
                 landed_at AS complete_at, unnest(artists) AS artist
          FROM sightings WHERE album_type = 'album'
          UNION ALL
          SELECT 'track_artist', track_id, collection_date, paged_at, complete_at, unnest(artists)
          FROM listed)
    WHERE artist.id IS NOT NULL
), offers(table_name, key, paged_at, complete_at) AS (
    SELECT 'albums', [release_id], landed_at, landed_at FROM sightings WHERE album_type = 'album'
    UNION ALL SELECT 'tracks', [track_id], paged_at, complete_at FROM listed
    UNION ALL SELECT 'album_track', [release_id, track_id], paged_at, complete_at
              FROM listed WHERE album_type = 'album'
    UNION ALL SELECT link, [id, artist_id], paged_at, complete_at FROM credited
    UNION ALL SELECT 'artists', [artist_id], paged_at, complete_at FROM credited
    UNION ALL SELECT 'artist_genre', [artist_id, genre], paged_at, greatest(complete_at, landed_at)
              FROM credited JOIN (SELECT *, unnest(genres) AS genre FROM artist_profiles)
              USING (artist_id, collection_date) WHERE genre IS NOT NULL
), given AS ({union_over_tables("SELECT '{name}' AS table_name, [{key}] AS key FROM {name}")})
SELECT table_name, completed_on, count(*) AS rows_added,
       count(*) FILTER (paged_on < completed_on) AS rows_waited
FROM (SELECT table_name, min(paged_at)::DATE AS paged_on, min(complete_at)::DATE AS completed_on
      FROM offers ANTI JOIN given USING (table_name, key) GROUP BY table_name, key)
GROUP BY ALL
"""


def stream_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and announce each poll as it arrives, and return every announced album and single."""
    runs = DailyRuns(
        create_scratch_catalog(spark, data_dir),
        lookups=data_dir,
        recipients=table_path(data_dir, "recipients"),
        outbox=create_scratch_outbox(spark),
        journal=new_scratch_path(spark, "journal"),
        mailing=MAILING,
    )
    replay(
        runs.start,
        read_table(spark, data_dir, "release_pages"),
        order_by="collection_date",
    )
    return runs.announced_items().drop("popularity")


STREAM_DAILY_RUNS_SQL = f"""
WITH {ANNOUNCED_CTE} SELECT run_date, kind, item_id, artist_count FROM announced
"""


def stream_unseen_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each album missing from the catalog once, using its earliest landed feed record."""
    tables = read_tables(spark, data_dir)
    emitter = UnseenAlbumEmitter(tables["albums"], new_scratch_path(spark, "albums"))
    replay(emitter.start, tables["release_pages"])
    return emitter.read()


STREAM_UNSEEN_ALBUMS_SQL = f"""
WITH {LANDING_CTES}
SELECT release_id AS album_id, landed_at, collection_date, feed_pos, name
FROM sightings WHERE album_type = 'album' AND release_id NOT IN (SELECT album_id FROM albums)
QUALIFY row_number() OVER (PARTITION BY release_id
                           ORDER BY landed_at, collection_date, feed_pos, name) = 1
"""


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the incoming feed, and count records and distinct releases per poll and route."""
    router = FeedRouter(spark, new_scratch_path(spark, "routes"))
    replay(router.start, read_table(spark, data_dir, "release_pages"))
    return router.counts()


STREAM_ROUTE_COUNTS_SQL = f"""
WITH {LANDING_CTES}
SELECT collection_date,
       if(release_id IS NOT NULL AND album_type IN ('album', 'single'), album_type, 'dropped')
           AS route,
       count(*) AS sightings, count(DISTINCT release_id) AS releases
FROM feed GROUP BY ALL
"""


def stream_latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest profile for each artist from the lookup stream."""
    profiles = LatestProfiles(spark, new_scratch_path(spark, "profiles"))
    replay(profiles.start, read_table(spark, data_dir, "artist_profiles"))
    return profiles.read()


STREAM_LATEST_PROFILES_SQL = """
SELECT artist_id, collection_date, popularity, genre_text AS genres,
       count(*) OVER (PARTITION BY artist_id) AS lookups
FROM (SELECT *, coalesce(array_to_string(list_sort(list_distinct(genres)), ', '), '') AS genre_text
      FROM artist_profiles WHERE popularity BETWEEN 0 AND 100)
QUALIFY row_number() OVER (PARTITION BY artist_id
    ORDER BY collection_date DESC, landed_at DESC, popularity DESC, genre_text) = 1
"""


def stream_await_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the release and track list streams, and report when each release became ready."""
    tables = read_tables(spark, data_dir)
    matcher = ListingMatcher(spark, new_scratch_path(spark, "waits"))
    replay(matcher.start, tables["release_pages"], tables["track_pages"])
    return matcher.read()


STREAM_AWAIT_LISTINGS_SQL = f"""
WITH {LANDING_CTES}
SELECT release_id, seen_at, listed_at,
       CASE WHEN listed_at IS NULL THEN 'waiting' WHEN listed_at <= seen_at THEN 'ready'
            ELSE 'delayed' END AS status,
       if(status = 'ready', 0, (epoch_us(listed_at) - epoch_us(seen_at)) // 1000000) AS wait_seconds
FROM (SELECT release_id, min(landed_at) AS seen_at FROM sightings GROUP BY ALL)
LEFT JOIN (SELECT release_id, min(landed_at) AS listed_at
           FROM track_pages WHERE items IS NOT NULL GROUP BY ALL) USING (release_id)
"""


def stream_lookup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, failed and late lookups in one-hour windows that slide every 15 minutes."""
    lookup_rate = LookupRate(spark, new_scratch_path(spark, "rates"))
    replay(lookup_rate.start, read_table(spark, data_dir, "artist_profiles"))
    return lookup_rate.read()


STREAM_LOOKUP_RATE_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, landed_at) - to_minutes(earlier) AS window_start,
       count(*) AS lookups, count(*) FILTER (popularity IS NULL) AS failed,
       count(*) FILTER (landed_at::DATE > collection_date) AS late
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM artist_profiles) GROUP BY ALL
"""
