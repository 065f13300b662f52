"""Queries that expose each step of normalizing landed responses into catalog rows, before writing."""

from pyspark.sql import DataFrame, SparkSession

from firstspin.functions.text import join_with_commas
from firstspin.operators import keys, normalize
from firstspin.operators.feed import split_releases_by_type
from firstspin.operators.normalize import PollNormalizer
from firstspin.queries.shared_sql import LANDING_CTES, CANDIDATE_CTES
from firstspin.schemas import CATALOG
from firstspin.sources.tables import read_tables

_TRACK_COLUMNS = CATALOG["tracks"].schema.names

_ATTACHED_CTE = f"""{LANDING_CTES}, attached AS (
    SELECT l.*, s.collection_date, s.feed_pos, s.album_type, s.release_date, s.image_url
    FROM (SELECT * FROM sightings
          QUALIFY row_number() OVER (PARTITION BY release_id, album_type
              ORDER BY collection_date, feed_pos, release_date, image_url) = 1) s
    JOIN listings l USING (release_id)
    WHERE track_id IS NOT NULL
)"""


def _load_poll_normalizer(spark: SparkSession, folder: str) -> PollNormalizer:
    return PollNormalizer(read_tables(spark, folder))


def attach_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Join album and single track listings to the earliest feed entry per release and type."""
    release_tracks = _load_poll_normalizer(spark, folder).tracks(["name"])
    return release_tracks.select(
        "release_id", "album_type", "collection_date", "feed_pos", "track_id", "name"
    )


ATTACH_TRACKS_SQL = f"""
WITH {_ATTACHED_CTE}
SELECT release_id, album_type, collection_date, feed_pos, track_id, name FROM attached
"""


def project_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Return a candidate album row for each album feed entry."""
    album_feed, _ = split_releases_by_type(_load_poll_normalizer(spark, folder).feed())
    return normalize.project_albums(album_feed).drop("added_on", "feed_pos")


PROJECT_ALBUMS_SQL = f"""
WITH {LANDING_CTES}
SELECT release_id AS album_id, collection_date, name, release_date, image_url
FROM sightings WHERE album_type = 'album'
"""


def project_album_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return a candidate track row for each track listed on an album."""
    album_tracks, _ = split_releases_by_type(
        _load_poll_normalizer(spark, folder).tracks(normalize.TRACK_FIELDS)
    )
    return normalize.project_album_tracks(album_tracks).select(*_TRACK_COLUMNS)


PROJECT_ALBUM_TRACKS_SQL = f"""
WITH {_ATTACHED_CTE}
SELECT track_id, NULL::DATE AS single_collection_date, name, preview_url,
       NULL::INTEGER AS single_track_number, NULL::VARCHAR AS single_release_date,
       NULL::VARCHAR AS single_image_url
FROM attached WHERE album_type = 'album'
"""


def project_single_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return a candidate row for each track on a single, with the release's dates and cover."""
    _, single_tracks = split_releases_by_type(
        _load_poll_normalizer(spark, folder).tracks(normalize.TRACK_FIELDS)
    )
    return normalize.project_single_tracks(single_tracks).select(*_TRACK_COLUMNS)


PROJECT_SINGLE_TRACKS_SQL = f"""
WITH {_ATTACHED_CTE}
SELECT track_id, collection_date AS single_collection_date, name, preview_url,
       track_number AS single_track_number, release_date AS single_release_date,
       image_url AS single_image_url
FROM attached WHERE album_type = 'single'
"""


def union_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Union the candidate track rows from albums and singles, keeping duplicates."""
    return keys.union_rows(
        project_album_tracks(spark, folder), project_single_tracks(spark, folder)
    )


UNION_ROWS_SQL = f"({PROJECT_ALBUM_TRACKS_SQL}) UNION ALL ({PROJECT_SINGLE_TRACKS_SQL})"


def link_album_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return a candidate album-track link for each track listed on an album."""
    album_tracks, _ = split_releases_by_type(
        _load_poll_normalizer(spark, folder).tracks(["track_number"])
    )
    return normalize.link_album_tracks(album_tracks).drop("added_on", "landed_at")


LINK_ALBUM_TRACKS_SQL = f"""
WITH {_ATTACHED_CTE}
SELECT release_id AS album_id, track_id, track_number FROM attached WHERE album_type = 'album'
"""


def link_album_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate album-artist links for each album feed entry."""
    album_feed, _ = split_releases_by_type(
        _load_poll_normalizer(spark, folder).feed(["album_type", "artists"])
    )
    return normalize.link_album_artists(album_feed).drop("added_on")


LINK_ALBUM_ARTISTS_SQL = f"""
WITH {LANDING_CTES}
SELECT release_id AS album_id, artist_id FROM mentions WHERE source = 'album'
"""


def link_track_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate track-artist links for each track listing."""
    return normalize.link_track_artists(
        _load_poll_normalizer(spark, folder).tracks(["artists"])
    ).drop("added_on")


LINK_TRACK_ARTISTS_SQL = f"""
WITH {_ATTACHED_CTE}
SELECT track_id, artist.id AS artist_id
FROM (SELECT track_id, unnest(artists) AS artist FROM attached) WHERE artist.id IS NOT NULL
"""


def artist_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the artists credited on albums, album tracks and singles per collection date."""
    mentions = _load_poll_normalizer(spark, folder).mentions()
    return mentions.select(
        "collection_date", "release_id", "source", "artist_id", "name"
    )


ARTIST_MENTIONS_SQL = f"""
WITH {LANDING_CTES}
SELECT collection_date, release_id, source, artist_id, name FROM mentions WHERE source = 'album'
UNION ALL
SELECT collection_date, release_id, source, artist_id, min(name)
FROM mentions WHERE source != 'album' GROUP BY ALL
"""


def enrich_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each distinct credit with the artist's popularity and genres on its collection date."""
    normalizer = _load_poll_normalizer(spark, folder)
    credits = normalize.build_enriched_credits(
        normalizer.mentions(), normalizer.profiles()
    )
    return credits.withColumn("genres", join_with_commas("genres"))


ENRICH_CREDITS_SQL = f"""
WITH {LANDING_CTES}
SELECT collection_date, release_id, source, artist_id, min(name) AS name, popularity,
       coalesce(array_to_string(genres, ', '), '') AS genres
FROM mentions LEFT JOIN daily_profiles USING (artist_id, collection_date) GROUP BY ALL
"""


def enrich_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first credited name per artist and date, with that date's popularity and genres."""
    artists = _load_poll_normalizer(spark, folder).artists()
    return artists.drop("feed_pos").withColumn("genres", join_with_commas("genres"))


ENRICH_ARTISTS_SQL = f"""
WITH {LANDING_CTES}
SELECT artist_id, collection_date, first(name ORDER BY feed_pos, name) AS name, popularity,
       coalesce(array_to_string(genres, ', '), '') AS genres
FROM mentions LEFT JOIN daily_profiles USING (artist_id, collection_date) GROUP BY ALL
"""


def unnest_artist_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Explode genres into one row per credited artist, collection date and genre."""
    return normalize.unnest_artist_genres(
        _load_poll_normalizer(spark, folder).artists()
    )


UNNEST_ARTIST_GENRES_SQL = f"""
WITH {LANDING_CTES}
SELECT artist_id, unnest(genres) AS genre, collection_date AS added_on
FROM daily_profiles SEMI JOIN mentions USING (artist_id, collection_date)
"""


def distinct_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest record for each credited artist, whether new or already in the catalog."""
    return normalize.deduplicate_artists(_load_poll_normalizer(spark, folder).artists())


DISTINCT_ARTISTS_SQL = f"WITH {CANDIDATE_CTES} SELECT * FROM offered_artists"


def distinct_artist_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per credited artist and genre, new or existing, with its first-seen date."""
    return normalize.distinct_artist_genres(
        _load_poll_normalizer(spark, folder).artists()
    )


DISTINCT_ARTIST_GENRES_SQL = f"WITH {CANDIDATE_CTES} SELECT * FROM offered_artist_genre"
