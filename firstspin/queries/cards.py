"""Queries that select albums and singles from the catalog and aggregate them into cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, inline

from firstspin.functions import text
from firstspin.functions.releases import ALBUM, SINGLE
from firstspin.functions.text import join_with_commas
from firstspin.operators import cards, credits
from firstspin.plans.export import export_cards
from firstspin.queries.shared_sql import CARD_CTES, ITEMS_CTE, RUN_DATE_LITERAL
from firstspin.queries.trial import RUN_DATE
from firstspin.runtime.staging import new_scratch_path
from firstspin.sources.tables import read_tables


def album_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one card per album, with its artists, genres and track list as strings.

    ``operators.cards.album_cards`` returns the same cards with ordered nested arrays.
    """
    return cards.flatten_cards(cards.album_cards(read_tables(spark, data_dir)))


ALBUM_CARDS_SQL = f"""
WITH {CARD_CTES}, tracklists AS (
    SELECT album_id, count(*) AS track_count,
           string_agg(concat(track_number, '. ', track_name, ' ft. ' || guests), chr(10)
                      ORDER BY track_pos) AS tracks
    FROM track_lines GROUP BY ALL
)
SELECT album_id, collection_date AS run_date, name, release_date, image_url, popularity, artists,
       coalesce(genres, '') AS genres, coalesce(track_count, 0) AS track_count,
       coalesce(tracks, '') AS tracks
FROM albums JOIN cards ON kind = 'album' AND item_id = album_id
LEFT JOIN tracklists USING (album_id)
"""


def single_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one card per single, with its artists and genres as strings.

    ``operators.cards.single_cards`` returns the same cards with ordered nested arrays.
    """
    return cards.flatten_cards(cards.single_cards(read_tables(spark, data_dir)))


SINGLE_CARDS_SQL = f"""
WITH {CARD_CTES}
SELECT track_id, single_collection_date AS run_date, name, preview_url,
       single_release_date AS release_date, single_image_url AS image_url, popularity, artists,
       coalesce(genres, '') AS genres
FROM tracks JOIN cards ON kind = 'single' AND item_id = track_id
"""


def albums_collected_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the albums first collected on the run date."""
    return credits.albums_collected_on(read_tables(spark, data_dir), RUN_DATE)


ALBUMS_COLLECTED_ON_SQL = (
    f"SELECT * FROM albums WHERE collection_date = {RUN_DATE_LITERAL}"
)


def singles_collected_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the singles first collected on the run date."""
    return credits.singles_collected_on(read_tables(spark, data_dir), RUN_DATE)


SINGLES_COLLECTED_ON_SQL = (
    f"SELECT * FROM tracks WHERE single_collection_date = {RUN_DATE_LITERAL}"
)


def album_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist credits for the run date's albums, most popular artist first."""
    credits_df = credits.album_credits(read_tables(spark, data_dir), RUN_DATE)
    return credits.order_credits(credits_df.drop("run_date"), "album_id")


ALBUM_CREDITS_SQL = f"""
WITH {ITEMS_CTE}
SELECT album_id, name AS album_name, release_date, image_url, artist_id, artist_name, popularity,
       credit_pos
FROM albums JOIN credits ON kind = 'album' AND item_id = album_id WHERE run_date = {RUN_DATE_LITERAL}
"""


def single_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist credits for the run date's singles, most popular artist first."""
    credits_df = credits.single_credits(read_tables(spark, data_dir), RUN_DATE)
    return credits.order_credits(credits_df.drop("run_date"), "track_id")


SINGLE_CREDITS_SQL = f"""
WITH {ITEMS_CTE}
SELECT track_id, name AS track_name, preview_url, single_release_date, single_image_url, artist_id,
       artist_name, popularity, credit_pos
FROM tracks JOIN credits ON kind = 'single' AND item_id = track_id WHERE run_date = {RUN_DATE_LITERAL}
"""


def album_track_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track-level credits for the run date's albums, with featured artists flagged."""
    credits_df = credits.album_track_credits(read_tables(spark, data_dir), RUN_DATE)
    return credits.order_album_tracks(credits_df).select(
        "album_id",
        "track_id",
        "track_number",
        "track_pos",
        "track_name",
        "preview_url",
        "artist_id",
        "artist_name",
        "featured",
    )


ALBUM_TRACK_CREDITS_SQL = f"""
WITH {CARD_CTES} SELECT * EXCLUDE (run_date) FROM track_credits WHERE run_date = {RUN_DATE_LITERAL}
"""


def order_album_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each credited track within its album."""
    credits_df = credits.album_track_credits(read_tables(spark, data_dir))
    tracks = credits_df.select("album_id", "track_id", "track_number").distinct()
    return credits.order_album_tracks(tracks)


ORDER_ALBUM_TRACKS_SQL = f"""
WITH {CARD_CTES} SELECT album_id, track_id, track_number, track_pos FROM track_lines
"""


def attach_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all album and single credits, enriched with the artist's genres."""
    df = credits.item_credits(credits.attach_genres(read_tables(spark, data_dir)))
    return df.select(
        "kind", "item_id", "artist_id", join_with_commas("genres").alias("genres")
    )


ATTACH_GENRES_SQL = f"""
WITH {ITEMS_CTE}
SELECT kind, item_id, artist_id, coalesce(string_agg(genre, ', ' ORDER BY genre), '') AS genres
FROM credits LEFT JOIN artist_genre USING (artist_id) GROUP BY kind, item_id, artist_id, credit_pos
"""


def album_artist_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album's artists, most popular first."""
    albums = cards.album_cards(read_tables(spark, data_dir))
    return albums.select("album_id", join_with_commas("artists.name").alias("artists"))


ALBUM_ARTIST_LISTS_SQL = f"SELECT album_id, artists FROM ({ALBUM_CARDS_SQL})"


def album_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album's genres in artist credit order, ignoring featured artists."""
    albums = cards.album_cards(read_tables(spark, data_dir))
    return albums.select("album_id", join_with_commas("genres").alias("genres"))


ALBUM_GENRE_LISTS_SQL = f"SELECT album_id, genres FROM ({ALBUM_CARDS_SQL})"


def single_artist_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each single's artists, most popular first."""
    return single_cards(spark, data_dir).select("track_id", "artists")


SINGLE_ARTIST_LISTS_SQL = f"SELECT track_id, artists FROM ({SINGLE_CARDS_SQL})"


def single_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each single's genres in artist credit order."""
    return single_cards(spark, data_dir).select("track_id", "genres")


SINGLE_GENRE_LISTS_SQL = f"SELECT track_id, genres FROM ({SINGLE_CARDS_SQL})"


def track_artist_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists for each track on each album."""
    tracks = cards.track_artist_lists(
        credits.album_track_credits(read_tables(spark, data_dir))
    )
    return tracks.select(
        "album_id", "track_id", join_with_commas("artists.name").alias("artists")
    )


TRACK_ARTIST_LISTS_SQL = f"""
WITH {CARD_CTES}
SELECT album_id, track_id,
       string_agg(coalesce(artist_name, ''), ', ' ORDER BY artist_id) AS artists
FROM track_credits GROUP BY ALL
"""


def album_tracklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered track IDs for each album with at least one credited track."""
    tracks = cards.track_artist_lists(
        credits.album_track_credits(read_tables(spark, data_dir))
    )
    return cards.album_tracklists(tracks).select(
        "album_id", array_join("tracks.track_id", ",").alias("track_ids")
    )


ALBUM_TRACKLISTS_SQL = f"""
WITH {CARD_CTES}
SELECT album_id, string_agg(track_id, ',' ORDER BY track_pos) AS track_ids
FROM track_lines GROUP BY ALL
"""


def attach_tracklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album card's formatted track list, including albums with no tracks."""
    return album_cards(spark, data_dir).select("album_id", "track_count", "tracks")


ATTACH_TRACKLISTS_SQL = f"SELECT album_id, track_count, tracks FROM ({ALBUM_CARDS_SQL})"


def featured_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the featured artists for each track on each album card."""
    albums = cards.album_cards(read_tables(spark, data_dir))
    tracks = albums.select("album_id", explode("tracks").alias("track"))
    return tracks.select("album_id", "track.track_id", inline("track.guests"))


FEATURED_ARTISTS_SQL = f"""
WITH {CARD_CTES}
SELECT album_id, track_id, artist_id, artist_name AS name
FROM track_credits SEMI JOIN cards ON kind = 'album' AND item_id = album_id WHERE featured
"""


def labelled_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each single's byline and genre line. The genre line is null without genres."""
    return cards.single_cards(read_tables(spark, data_dir)).select(
        "track_id",
        text.format_labelled_list("by ", col("artists.name")).alias("byline"),
        text.format_labelled_list("Genres: ", col("genres")).alias("genre_line"),
    )


LABELLED_LIST_SQL = f"""
WITH {CARD_CTES}
SELECT item_id AS track_id, 'by ' || artists AS byline, 'Genres: ' || genres AS genre_line
FROM cards WHERE kind = 'single'
"""


def rank_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank albums and singles by maximum artist popularity within each date and kind."""
    index = credits.build_card_index(read_tables(spark, data_dir))
    return credits.rank_releases(index.drop("artist_count"))


RANK_RELEASES_SQL = f"WITH {ITEMS_CTE} SELECT * FROM ranked"


def _ranked_on_run_date(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    index = credits.build_card_index(read_tables(spark, data_dir), RUN_DATE).filter(
        col("kind") == kind
    )
    return credits.rank_releases(index).select("item_id", "popularity", "rank")


def rank_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the run date's albums in digest order."""
    return _ranked_on_run_date(spark, data_dir, ALBUM).withColumnRenamed(
        "item_id", "album_id"
    )


RANK_ALBUMS_SQL = f"""
WITH {ITEMS_CTE}
SELECT item_id AS album_id, popularity, rank
FROM ranked WHERE kind = 'album' AND run_date = {RUN_DATE_LITERAL}
"""


def rank_singles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the run date's singles in digest order."""
    return _ranked_on_run_date(spark, data_dir, SINGLE).withColumnRenamed(
        "item_id", "track_id"
    )


RANK_SINGLES_SQL = f"""
WITH {ITEMS_CTE}
SELECT item_id AS track_id, popularity, rank
FROM ranked WHERE kind = 'single' AND run_date = {RUN_DATE_LITERAL}
"""


def export_nested_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all cards to a nested table, then read it back and explode its arrays."""
    card_table = export_cards(
        spark, catalog=data_dir, output=new_scratch_path(spark, "cards")
    )
    return cards.explode_cards(card_table.read())


EXPORT_NESTED_CARDS_SQL = f"""
WITH album_artist AS (SELECT DISTINCT * FROM album_artist),
album_track AS (SELECT DISTINCT * FROM album_track),
track_artist AS (SELECT DISTINCT * FROM track_artist), {CARD_CTES}, elements AS (
    SELECT kind, item_id, 'artists' AS list_name, 0::BIGINT AS track_pos, credit_pos AS pos,
           artist_id AS element_id, artist_name AS name
    FROM credits
    UNION ALL
    SELECT kind, item_id, 'genres', 0,
           row_number() OVER (PARTITION BY kind, item_id ORDER BY min(credit_pos), genre),
           genre, genre
    FROM credits JOIN artist_genre USING (artist_id) GROUP BY kind, item_id, genre
    UNION ALL
    SELECT 'album', album_id, 'tracks', 0, track_pos, track_id, track_name FROM track_lines
    UNION ALL
    SELECT 'album', album_id, 'guests', track_pos,
           row_number() OVER (PARTITION BY album_id, track_id ORDER BY artist_id),
           artist_id, artist_name
    FROM track_credits WHERE featured
)
SELECT kind, item_id, run_date, list_name, track_pos, pos, element_id, name
FROM elements JOIN ranked USING (kind, item_id)
"""
