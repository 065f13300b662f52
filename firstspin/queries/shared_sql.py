"""Common table expressions shared by the SQL versions of several queries (DuckDB dialect)."""

from firstspin.queries.trial import RUN_DATE
from firstspin.schemas import CATALOG

RUN_DATE_LITERAL = f"DATE '{RUN_DATE}'"


def union_over_tables(template: str) -> str:
    """Fill in ``{name}``, ``{key}`` and ``{id}`` per catalog table and UNION ALL the results."""
    return "\nUNION ALL ".join(
        template.format(name=name, key=", ".join(table.key), id=table.key[0])
        for name, table in CATALOG.items()
    )


LANDING_CTES = """
feed AS (
    SELECT collection_date, landed_at, page_offset + n - 1 AS feed_pos, item.id AS release_id,
           item.album_type, item.name, item.release_date, item.images[1].url AS image_url,
           item.artists
    FROM (SELECT *, unnest(albums.items) AS item, generate_subscripts(albums.items, 1) AS n
          FROM release_pages)
    WHERE item IS NOT NULL
), sightings AS (
    SELECT * FROM feed WHERE release_id IS NOT NULL AND album_type IN ('album', 'single')
), listings AS (
    SELECT release_id, landed_at, item.id AS track_id, item.name, item.track_number,
           item.preview_url, item.artists
    FROM (SELECT *, unnest(items) AS item FROM track_pages)
    WHERE item IS NOT NULL
), sighted_tracks AS (
    SELECT l.*, s.collection_date, s.feed_pos, s.album_type, s.release_date, s.image_url
    FROM sightings s JOIN listings l USING (release_id)
    WHERE track_id IS NOT NULL
), mentions AS (
    SELECT * EXCLUDE (artist), artist.id AS artist_id, artist.name
    FROM (SELECT collection_date, feed_pos, release_id, NULL AS track_id, 'album' AS source,
                 unnest(artists) AS artist
          FROM sightings WHERE album_type = 'album'
          UNION ALL
          SELECT collection_date, feed_pos, release_id, track_id, album_type || '_track',
                 unnest(artists)
          FROM sighted_tracks)
    WHERE artist.id IS NOT NULL
), daily_profiles AS (
    SELECT artist_id, collection_date, count(*) AS lookups,
           first(popularity ORDER BY popularity IS NULL, landed_at, popularity) AS popularity,
           list_sort(list_distinct(flatten(list(coalesce(genres, []))))) AS genres
    FROM artist_profiles GROUP BY ALL
)"""

CANDIDATE_CTES = f"""{LANDING_CTES}, offered_albums AS (
    SELECT release_id AS album_id, collection_date, name, release_date, image_url,
           collection_date AS added_on
    FROM sightings WHERE album_type = 'album'
    QUALIFY row_number() OVER (PARTITION BY release_id
        ORDER BY collection_date, feed_pos, name, release_date, image_url) = 1
), offered_artists AS (
    SELECT artist_id, name, popularity, collection_date AS added_on
    FROM mentions LEFT JOIN daily_profiles USING (artist_id, collection_date)
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY collection_date, feed_pos, name) = 1
), offered_artist_genre AS (
    SELECT artist_id, genre, min(collection_date) AS added_on
    FROM (SELECT artist_id, collection_date, unnest(genres) AS genre
          FROM daily_profiles SEMI JOIN mentions USING (artist_id, collection_date))
    GROUP BY ALL
), offered_album_artist AS (
    SELECT release_id AS album_id, artist_id, min(collection_date) AS added_on
    FROM mentions WHERE source = 'album' GROUP BY ALL
), offered_tracks AS (
    SELECT track_id, if(album_type = 'single', collection_date, NULL) AS single_collection_date,
           name, preview_url, if(album_type = 'single', track_number, NULL) AS single_track_number,
           if(album_type = 'single', release_date, NULL) AS single_release_date,
           if(album_type = 'single', image_url, NULL) AS single_image_url,
           collection_date AS added_on
    FROM sighted_tracks
    QUALIFY row_number() OVER (PARTITION BY track_id
        ORDER BY collection_date, feed_pos, album_type DESC, landed_at, name, preview_url,
                 single_track_number, single_release_date, single_image_url) = 1
), offered_track_artist AS (
    SELECT track_id, artist_id, min(collection_date) AS added_on
    FROM mentions WHERE source != 'album' GROUP BY ALL
), offered_album_track AS (
    SELECT release_id AS album_id, track_id,
           first(track_number ORDER BY landed_at, track_number) AS track_number,
           min(collection_date) AS added_on
    FROM sighted_tracks WHERE album_type = 'album' GROUP BY release_id, track_id
), additions AS (
    {union_over_tables(
        "SELECT '{name}' AS table_name, added_on FROM offered_{name} ANTI JOIN {name} USING ({key})"
    )}
), sizes AS (
    {union_over_tables('''
        SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before,
               (SELECT count(*) FROM offered_{name}) AS keys_offered,
               (SELECT count(*) FROM additions WHERE table_name = '{name}') AS rows_added''')}
)"""

ITEMS_CTE = """
items AS (
    SELECT 'album' AS kind, album_id AS item_id, collection_date AS run_date, name, release_date
    FROM albums
    UNION ALL
    SELECT 'single', track_id, single_collection_date, name, single_release_date
    FROM tracks WHERE single_collection_date IS NOT NULL
), item_links AS (
    SELECT 'album' AS kind, album_id AS item_id, artist_id FROM album_artist
    UNION ALL
    SELECT 'single', track_id, artist_id FROM track_artist
), credits AS (
    SELECT kind, item_id, run_date, artist_id, artists.name AS artist_name, popularity,
           row_number() OVER (PARTITION BY kind, item_id
                              ORDER BY popularity DESC, artist_id) AS credit_pos
    FROM items JOIN item_links USING (kind, item_id) JOIN artists USING (artist_id)
), ranked AS (
    SELECT run_date, kind, item_id, artist_id AS top_artist_id, popularity,
           row_number() OVER (PARTITION BY run_date, kind ORDER BY popularity DESC, item_id) AS rank
    FROM credits WHERE credit_pos = 1
), card_counts AS (
    SELECT run_date, count(*) FILTER (kind = 'album') AS album_cards,
           count(*) FILTER (kind = 'single') AS single_cards,
           count(*) FILTER (rank > 100) AS cards_omitted
    FROM ranked GROUP BY ALL
)"""

CARD_CTES = f"""{ITEMS_CTE}, track_credits AS (
    SELECT album_id, track_id, track_number,
           dense_rank() OVER (PARTITION BY album_id ORDER BY track_number, track_id) AS track_pos,
           tracks.name AS track_name, preview_url, artist_id, artists.name AS artist_name,
           own IS NULL AS featured, collection_date AS run_date
    FROM albums JOIN album_track USING (album_id) JOIN tracks USING (track_id)
    JOIN track_artist USING (track_id) JOIN artists USING (artist_id)
    LEFT JOIN (SELECT *, true AS own FROM album_artist) USING (album_id, artist_id)
), track_lines AS (
    SELECT album_id, track_id, track_pos, track_number, track_name, preview_url,
           string_agg(coalesce(artist_name, ''), ', ' ORDER BY artist_id)
               FILTER (featured) AS guests
    FROM track_credits GROUP BY ALL
), card_genres AS (
    SELECT kind, item_id, string_agg(genre, ', ' ORDER BY credit_pos, genre) AS genres
    FROM (SELECT kind, item_id, genre, min(credit_pos) AS credit_pos
          FROM credits JOIN artist_genre USING (artist_id) GROUP BY kind, item_id, genre)
    GROUP BY ALL
), bylines AS (
    SELECT kind, item_id, max(popularity) AS popularity,
           string_agg(coalesce(artist_name, ''), ', ' ORDER BY credit_pos) AS artists
    FROM credits GROUP BY kind, item_id
), cards AS (
    SELECT * FROM bylines LEFT JOIN card_genres USING (kind, item_id)
)"""

GRAPH_CTES = """
edges AS MATERIALIZED (
    SELECT DISTINCT a.artist_id, b.artist_id AS neighbour_id
    FROM track_artist a JOIN track_artist b USING (track_id)
    WHERE a.artist_id != b.artist_id
      AND a.artist_id IN (SELECT artist_id FROM artists)
      AND b.artist_id IN (SELECT artist_id FROM artists)
), degrees AS MATERIALIZED (
    SELECT artist_id, count(neighbour_id) AS neighbours
    FROM artists LEFT JOIN edges USING (artist_id) GROUP BY ALL
)"""
