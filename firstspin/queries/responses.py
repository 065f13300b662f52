"""Queries that read raw lines and landed responses."""

from pyspark.sql import DataFrame, SparkSession

from firstspin.functions import releases
from firstspin.functions.text import join_with_commas
from firstspin.operators import feed, keys
from firstspin.operators.parsing import parse_responses
from firstspin.plans.raw_lines import write_lines_by_verdict
from firstspin.queries.shared_sql import LANDING_CTES, RUN_DATE_LITERAL
from firstspin.queries.trial import RUN_DATE
from firstspin.runtime.staging import new_scratch_path
from firstspin.schemas import ARTIST_PROFILE, RELEASE_PAGE, TRACK_PAGE
from firstspin.sources.tables import read_table

_ARTIST_IDS = "concat_ws(',', artists.id) AS artist_ids"

# Parses ``landed_lines`` into CTEs that shadow the three response tables.
PARSED_LINES_CTES = r"""
objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM landed_lines
), json_values AS (
    SELECT line_id, kind, landed_at, node.type, node.value,
           regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS path
    FROM objects, json_tree(doc) AS node WHERE node.fullkey != '$'
), declared(kind, pattern, type) AS (VALUES
    ('release_page', 'collection_date', 'DATE'),
    ('release_page', 'page_offset', 'BIGINT'),
    ('release_page', 'albums(\.items\[\](\.(images|artists)\[\])?)?', 'OBJECT'),
    ('release_page', 'albums\.items(\[\]\.(images|artists))?', 'ARRAY'),
    ('release_page', 'albums\.items\[\]\.(id|album_type|name|release_date)', 'VARCHAR'),
    ('release_page', 'albums\.items\[\]\.(images\[\]\.url|artists\[\]\.(id|name))', 'VARCHAR'),
    ('track_page', 'items\[\](\.artists\[\])?', 'OBJECT'),
    ('track_page', 'items(\[\]\.artists)?', 'ARRAY'),
    ('track_page', 'items\[\]\.track_number', 'INTEGER'),
    ('track_page', 'release_id|items\[\]\.(preview_url|(artists\[\]\.)?(id|name))', 'VARCHAR'),
    ('artist_profile', 'collection_date', 'DATE'),
    ('artist_profile', 'popularity', 'INTEGER'),
    ('artist_profile', 'genres', 'ARRAY'),
    ('artist_profile', 'artist_id|genres\[\]', 'VARCHAR')
), mistyped AS (
    SELECT line_id FROM json_values v JOIN declared d USING (kind)
    WHERE regexp_full_match(path, pattern) AND v.type != 'NULL' AND NOT CASE d.type
        WHEN 'DATE' THEN regexp_full_match(value ->> '$', '\d{4}-\d\d-\d\d')
                         AND coalesce(try_cast(value ->> '$' AS DATE) >= DATE '0001-01-01', false)
        WHEN 'BIGINT' THEN v.type LIKE '%BIGINT' AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN 'INTEGER' THEN v.type LIKE '%BIGINT' AND try_cast(value AS INTEGER) IS NOT NULL
        ELSE v.type = d.type END
), verdicts AS MATERIALIZED (
    SELECT *, CASE
        WHEN kind NOT IN ('release_page', 'track_page', 'artist_profile') THEN 'unknown_kind'
        WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN (doc ->> 'error') IS NOT NULL THEN 'error_response'
        WHEN line_id IN (SELECT line_id FROM mistyped) THEN 'wrong_type'
        WHEN CASE kind
            WHEN 'release_page' THEN (doc ->> 'collection_date') || (doc ->> 'page_offset')
            WHEN 'track_page' THEN doc ->> 'release_id'
            ELSE (doc ->> 'collection_date') || (doc ->> 'artist_id') END IS NULL
        THEN 'missing_request' END AS reason
    FROM objects
), release_pages AS (
    SELECT line_id, landed_at, unnest(from_json(doc, '{
        "collection_date": "DATE", "page_offset": "BIGINT", "albums": {"items": [{
            "id": "VARCHAR", "album_type": "VARCHAR", "name": "VARCHAR", "release_date": "VARCHAR",
            "images": [{"url": "VARCHAR"}], "artists": [{"id": "VARCHAR", "name": "VARCHAR"}]}]}}'))
    FROM verdicts WHERE kind = 'release_page' AND reason IS NULL
), track_pages AS (
    SELECT line_id, landed_at, unnest(from_json(doc, '{"release_id": "VARCHAR", "items": [{
        "id": "VARCHAR", "name": "VARCHAR", "track_number": "INTEGER", "preview_url": "VARCHAR",
        "artists": [{"id": "VARCHAR", "name": "VARCHAR"}]}]}'))
    FROM verdicts WHERE kind = 'track_page' AND reason IS NULL
), artist_profiles AS (
    SELECT line_id, landed_at, unnest(from_json(doc, '{"collection_date": "DATE",
        "artist_id": "VARCHAR", "popularity": "INTEGER", "genres": ["VARCHAR"]}'))
    FROM verdicts WHERE kind = 'artist_profile' AND reason IS NULL
)"""


def scan_release_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten raw release pages into one row per release, with its feed position and cover URL."""
    pages = parse_responses(read_table(spark, folder, "landed_lines"), RELEASE_PAGE)
    return feed.scan_release_feed(pages).selectExpr(
        "line_id",
        "feed_pos",
        "collection_date",
        "release_id",
        "album_type",
        "name",
        "release_date",
        "image_url",
        _ARTIST_IDS,
    )


SCAN_RELEASE_FEED_SQL = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id, page_offset + n - 1 AS feed_pos, collection_date, item.id AS release_id,
       item.album_type, item.name, item.release_date, item.images[1].url AS image_url,
       coalesce(array_to_string([artist.id FOR artist IN item.artists], ','), '') AS artist_ids
FROM (SELECT *, unnest(albums.items) AS item, generate_subscripts(albums.items, 1) AS n
      FROM release_pages)
WHERE item IS NOT NULL
"""


def scan_release_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten raw track pages into one row per track listing."""
    pages = parse_responses(read_table(spark, folder, "landed_lines"), TRACK_PAGE)
    return feed.scan_release_tracks(pages).selectExpr(
        "line_id",
        "CAST(item_pos AS BIGINT) AS item_pos",
        "release_id",
        "track_id",
        "name",
        "track_number",
        "preview_url",
        _ARTIST_IDS,
    )


SCAN_RELEASE_TRACKS_SQL = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id, n - 1 AS item_pos, release_id, item.id AS track_id, item.name, item.track_number,
       item.preview_url,
       coalesce(array_to_string([artist.id FOR artist IN item.artists], ','), '') AS artist_ids
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS n FROM track_pages)
WHERE item IS NOT NULL
"""


def scan_artist_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw artist lookups into one profile per artist and collection date."""
    profiles = parse_responses(
        read_table(spark, folder, "landed_lines"), ARTIST_PROFILE
    )
    return feed.scan_artist_profiles(profiles).withColumn(
        "genres", join_with_commas("genres")
    )


SCAN_ARTIST_PROFILES_SQL = f"""
WITH {PARSED_LINES_CTES}, {LANDING_CTES}
SELECT * REPLACE (coalesce(array_to_string(genres, ', '), '') AS genres) FROM daily_profiles
"""


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid raw lines separately; return invalid lines with rejection reasons."""
    lines = read_table(spark, folder, "landed_lines")
    _, quarantined = write_lines_by_verdict(lines, new_scratch_path(spark, "lines"))
    return quarantined.select("line_id", "kind", "reason", "body")


QUARANTINE_LINES_SQL = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id, kind, reason, body FROM verdicts WHERE reason IS NOT NULL
"""


def limit_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten entries of each poll with their route: album, single or dropped."""
    unused_fields = ["name", "release_date", "images", "artists"]
    entries = feed.scan_release_feed(
        read_table(spark, folder, "release_pages", skip=unused_fields)
    )
    return feed.limit_feed_entries(entries).select(
        "collection_date",
        "place",
        "feed_pos",
        "release_id",
        "album_type",
        releases.route().alias("route"),
    )


LIMIT_FEED_SQL = f"""
WITH {LANDING_CTES}
SELECT collection_date,
       row_number() OVER (PARTITION BY collection_date
                          ORDER BY feed_pos, release_id, album_type) AS place,
       feed_pos, release_id, album_type,
       if(release_id IS NOT NULL AND album_type IN ('album', 'single'), album_type, 'dropped')
           AS route
FROM (SELECT DISTINCT collection_date, feed_pos, release_id, album_type FROM feed)
QUALIFY place <= 10
"""


def route_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed entries classified as albums or singles."""
    entries = feed.scan_release_feed(
        read_table(spark, folder, "release_pages"), ["album_type"]
    )
    return keys.union_rows(*feed.split_releases_by_type(entries)).selectExpr(
        "collection_date", "feed_pos", "release_id", "album_type AS route"
    )


ROUTE_RELEASES_SQL = f"""
WITH {LANDING_CTES}
SELECT collection_date, feed_pos, release_id, album_type AS route FROM sightings
"""


def stamp_collection_date(spark: SparkSession, folder: str) -> DataFrame:
    """Set each release's collection date to the run date, keeping the original as ``polled_on``."""
    entries = feed.scan_release_feed(read_table(spark, folder, "release_pages"), [])
    polled_releases = entries.selectExpr(
        "release_id", "feed_pos", "collection_date AS polled_on"
    )
    return feed.with_collection_date(polled_releases, RUN_DATE)


STAMP_COLLECTION_DATE_SQL = f"""
WITH {LANDING_CTES}
SELECT release_id, feed_pos, collection_date AS polled_on, {RUN_DATE_LITERAL} AS collection_date
FROM feed WHERE release_id IS NOT NULL
"""


def cover_url(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct cover URLs per release, with null for entries without a cover."""
    entries = feed.scan_release_feed(
        read_table(spark, folder, "release_pages"), ["images"]
    )
    return entries.select("release_id", "image_url").distinct()


COVER_URL_SQL = f"""
WITH {LANDING_CTES}
SELECT DISTINCT release_id, image_url FROM feed WHERE release_id IS NOT NULL
"""


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest feed entry for each release, regardless of type."""
    pages = read_table(spark, folder, "release_pages")
    entries = feed.scan_release_feed(pages, ["album_type", "name"]).select(
        "release_id", "collection_date", "feed_pos", "album_type", "name"
    )
    return keys.first_per_key(entries, ["release_id"], ["collection_date", "feed_pos"])


FIRST_PER_KEY_SQL = f"""
WITH {LANDING_CTES}
SELECT release_id, collection_date, feed_pos, album_type, name
FROM feed WHERE release_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY release_id
                           ORDER BY collection_date, feed_pos, album_type, name) = 1
"""


def rows_occurring_once(spark: SparkSession, folder: str) -> DataFrame:
    """Return the track listings that occur exactly once, dropping all copies of duplicated rows."""
    listings = feed.scan_release_tracks(
        read_table(spark, folder, "track_pages", skip=["artists"])
    )
    return keys.drop_all_duplicated_rows(
        listings.select("release_id", "track_id", "name", "track_number", "preview_url")
    )


ROWS_OCCURRING_ONCE_SQL = f"""
WITH {LANDING_CTES}
SELECT release_id, track_id, name, track_number, preview_url
FROM listings GROUP BY ALL HAVING count(*) = 1
"""
