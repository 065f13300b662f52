"""Data quality queries for the landed responses, the catalog and the recipient list."""

from pyspark.sql import DataFrame, SparkSession

from firstspin.quality import catalog, census, duplicates, landing, recipients
from firstspin.queries.responses import PARSED_LINES_CTES
from firstspin.queries.shared_sql import ITEMS_CTE, LANDING_CTES, union_over_tables
from firstspin.sources.tables import read_table, read_tables


def json_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields in the raw responses, reporting JSON types, counts and first-seen dates."""
    return census.profile_json_fields(read_table(spark, folder, "landed_lines"))


JSON_FIELD_CENSUS_SQL = f"""
WITH {PARSED_LINES_CTES}
SELECT kind, path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(DISTINCT line_id) AS line_count, count(*) AS value_count,
       min(landed_at)::DATE AS first_landed
FROM json_values GROUP BY ALL
"""


def validate_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed releases that are missing a name, release date, cover, artist or track list."""
    return landing.validate_feed(read_tables(spark, folder))


VALIDATE_FEED_SQL = f"""
WITH {LANDING_CTES}, problems AS (
    SELECT collection_date, release_id, unnest([
        if(coalesce(name, '') = '', 'no_name', NULL),
        if(coalesce(release_date, '') = '', 'no_release_date', NULL),
        if(image_url IS NULL, 'no_cover', NULL),
        if(len([a FOR a IN artists IF a.id IS NOT NULL]) > 0, NULL, 'no_artist'),
        if(release_id IN (SELECT release_id FROM listings WHERE track_id IS NOT NULL),
           NULL, 'no_tracks')]) AS problem
    FROM sightings
)
SELECT *, count(*) AS sightings FROM problems WHERE problem IS NOT NULL GROUP BY ALL
"""


def lookup_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the track-list and artist lookups that need to be retried."""
    return landing.lookup_backlog(read_tables(spark, folder))


LOOKUP_BACKLOG_SQL = f"""
WITH {LANDING_CTES}
SELECT 'tracks' AS request, release_id AS target_id, collection_date,
       count(DISTINCT release_id) AS releases
FROM sightings
WHERE release_id NOT IN (SELECT release_id FROM track_pages WHERE items IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'artist', artist_id, collection_date, count(DISTINCT release_id)
FROM mentions LEFT JOIN daily_profiles USING (artist_id, collection_date)
WHERE popularity IS NULL GROUP BY ALL
"""


def late_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per poll, duplicate responses and those that arrived too late for that day's run."""
    return landing.late_landing_report(read_tables(spark, folder))


LATE_LANDING_REPORT_SQL = """
SELECT source, collection_date, count(*) AS row_count,
       count(*) FILTER (landed_at::DATE > collection_date) AS late_rows,
       greatest(max(landed_at::DATE - collection_date), 0)::INTEGER AS max_days_late,
       count(DISTINCT document) AS distinct_documents
FROM (SELECT 'release_pages' AS source, collection_date, landed_at,
             json_array(page_offset, albums) AS document FROM release_pages
      UNION ALL
      SELECT 'artist_profiles', collection_date, landed_at,
             json_array(artist_id, popularity, genres) FROM artist_profiles)
GROUP BY ALL
"""


def already_stored_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed albums already in the catalog, flagging source changes that are not applied."""
    return landing.already_stored_albums(read_tables(spark, folder))


ALREADY_STORED_ALBUMS_SQL = f"""
WITH {LANDING_CTES}
SELECT album_id, a.collection_date AS stored_on, count(DISTINCT s.collection_date) AS days_seen,
       max(s.collection_date) AS last_seen,
       bool_or(s.name IS DISTINCT FROM a.name) AS name_changed,
       bool_or(s.release_date IS DISTINCT FROM a.release_date) AS release_date_changed,
       bool_or(s.image_url IS DISTINCT FROM a.image_url) AS cover_changed
FROM albums a JOIN sightings s ON release_id = album_id AND album_type = 'album' GROUP BY ALL
"""


def suppressed_singles(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed singles omitted from digests because the track was first ingested from an album."""
    return landing.suppressed_singles(read_tables(spark, folder))


SUPPRESSED_SINGLES_SQL = f"""
WITH {LANDING_CTES}
SELECT track_id, t.name, min(s.collection_date) AS first_seen,
       first(release_id ORDER BY s.collection_date, release_id) AS release_id,
       count(DISTINCT a.album_id) AS album_count, min(a.collection_date) AS first_album_date
FROM tracks t JOIN sighted_tracks s USING (track_id)
LEFT JOIN (SELECT * FROM album_track JOIN albums USING (album_id)) a USING (track_id)
WHERE album_type = 'single' AND single_collection_date IS NULL GROUP BY track_id, t.name
"""


def artist_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return artists credited under multiple spellings, with their most frequent and stored names."""
    return landing.artist_name_variants(read_tables(spark, folder))


ARTIST_NAME_VARIANTS_SQL = f"""
WITH {LANDING_CTES}, uses AS (
    SELECT artist.id AS artist_id, artist.name AS spelling, count(*) AS n
    FROM (SELECT unnest(artists) AS artist FROM feed UNION ALL SELECT unnest(artists) FROM listings)
    WHERE artist.id IS NOT NULL AND artist.name IS NOT NULL GROUP BY ALL
)
SELECT artist_id, count(*) AS spellings, sum(n)::BIGINT AS credits,
       first(spelling ORDER BY n DESC, spelling) AS usual_name, max(n) AS usual_credits,
       name AS stored_name
FROM uses LEFT JOIN artists USING (artist_id) GROUP BY ALL HAVING spellings > 1
"""


def recipient_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the digest recipients for malformed or duplicate email addresses."""
    return recipients.recipient_audit(read_table(spark, folder, "recipients"))


RECIPIENT_AUDIT_SQL = """
SELECT translate(trim(coalesce(email_address, ''), ' '),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
       count(*) AS entries, count(DISTINCT email_address) AS spellings, min(name) AS name,
       address LIKE '_%@%.%' AND address NOT LIKE '% %' AND address NOT LIKE '%@%@%'
           AND NOT list_contains(split(split_part(address, '@', 2), '.'), '') AS well_formed
FROM recipients GROUP BY address
"""


def catalog_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate and null keys per table, since Parquet does not enforce key constraints."""
    return catalog.audit_catalog_keys(read_tables(spark, folder))


CATALOG_KEY_AUDIT_SQL = union_over_tables("""
SELECT '{name}' AS table_name, count(*) AS row_count,
       count(*) - count(DISTINCT [{key}]) AS repeated_keys,
       count(*) FILTER (list_count([{key}]) < len([{key}])) AS null_keys
FROM {name}""")


def catalog_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return link rows whose foreign key references a missing album, track or artist."""
    return catalog.catalog_orphans(read_tables(spark, folder))


CATALOG_ORPHANS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{parent}_id' AS column_name, {parent}_id AS missing_id,
       {other_key} AS other_key
FROM {table} ANTI JOIN {parent}s USING ({parent}_id)"""
    for table, parent, other_key in [
        ("artist_genre", "artist", "genre"),
        ("album_artist", "album", "artist_id"),
        ("album_artist", "artist", "album_id"),
        ("album_track", "album", "track_id"),
        ("album_track", "track", "album_id"),
        ("track_artist", "track", "artist_id"),
        ("track_artist", "artist", "track_id"),
    ]
)


def unannounced_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored albums and singles omitted from digests because they have no matching artist."""
    return catalog.unannounced_items(read_tables(spark, folder))


UNANNOUNCED_ITEMS_SQL = f"""
WITH {ITEMS_CTE}
SELECT kind, item_id, name, run_date AS collection_date, count(artist_id) AS links,
       if(links = 0, 'no_link', 'artists_missing') AS reason
FROM items ANTI JOIN credits USING (kind, item_id) LEFT JOIN item_links USING (kind, item_id)
GROUP BY kind, item_id, name, run_date
"""


def tracklist_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each album for gaps or duplicates in track numbers and for missing tracks or previews."""
    return catalog.tracklist_audit(read_tables(spark, folder))


TRACKLIST_AUDIT_SQL = """
WITH lists AS (
    SELECT album_id, count(l.track_id) AS links,
           coalesce(list(track_number) FILTER (track_number >= 1), []) AS numbers,
           count(l.track_id) - count(t.track_id) AS missing_tracks,
           count(*) FILTER (preview_url != '') AS playable
    FROM albums LEFT JOIN album_track l USING (album_id)
    LEFT JOIN tracks t ON t.track_id = l.track_id GROUP BY ALL
)
SELECT album_id, links, links - len(numbers) AS unnumbered,
       len(numbers) - len(list_distinct(numbers)) AS repeated_numbers,
       coalesce(list_max(numbers), 0) - len(list_distinct(numbers)) AS missing_numbers,
       missing_tracks, playable,
       links > 0 AND missing_tracks = 0 AND list_sort(numbers) = range(1, links + 1) AS complete
FROM lists
"""


def duplicate_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Return albums stored under multiple IDs with the same title and artists."""
    return duplicates.duplicate_albums(read_tables(spark, folder))


DUPLICATE_ALBUMS_SQL = """
SELECT album_id, first(album_id) OVER copies AS original_id, count(*) OVER copies AS group_size,
       (collection_date - min(collection_date) OVER copies)::INTEGER AS days_after
FROM (SELECT album_id, collection_date, lower(trim(name, ' ')) AS title,
             list(artist_id ORDER BY artist_id) AS line_up
      FROM albums JOIN album_artist USING (album_id) WHERE title != '' GROUP BY ALL)
WINDOW copies AS (PARTITION BY title, line_up ORDER BY collection_date, album_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY group_size > 1
"""


def near_duplicate_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Return album pairs with at least three shared track titles and Jaccard similarity >= 0.7."""
    return duplicates.find_near_duplicate_albums(read_tables(spark, folder))


NEAR_DUPLICATE_ALBUMS_SQL = """
WITH titles AS (
    SELECT *, count(*) OVER (PARTITION BY album_id) AS size
    FROM (SELECT DISTINCT album_id, lower(trim(tracks.name, ' ')) AS title
          FROM albums JOIN album_track USING (album_id) JOIN tracks USING (track_id)
          WHERE title != '')
)
SELECT a.album_id AS album_a, b.album_id AS album_b, count(*) AS shared_titles,
       shared_titles / (a.size + b.size - shared_titles) AS jaccard
FROM titles a JOIN titles b ON a.title = b.title AND a.album_id < b.album_id
GROUP BY a.album_id, b.album_id, a.size, b.size
HAVING shared_titles >= 3 AND shared_titles * 10 >= (a.size + b.size - shared_titles) * 7
"""
