"""Analytics queries for the feed, releases, artists and genres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from firstspin.analytics import artists, estimates, feed, genres, popularity, releases
from firstspin.operators.feed import scan_release_tracks
from firstspin.operators.key_filter import (
    mark_maybe_stored,
    load_key_filter,
    save_key_filter,
)
from firstspin.queries.shared_sql import ITEMS_CTE, LANDING_CTES
from firstspin.runtime.staging import new_scratch_path
from firstspin.sources.tables import read_table, read_tables

_PRESENCE_CTE = f"""{LANDING_CTES}, polls AS (
    SELECT collection_date, lag(collection_date) OVER (ORDER BY collection_date) AS poll_before
    FROM (SELECT DISTINCT collection_date FROM release_pages)
), presence AS (
    SELECT release_id, collection_date, poll_before, min(feed_pos) AS position,
           lag(collection_date) OVER (PARTITION BY release_id ORDER BY collection_date) AS last_seen
    FROM feed JOIN polls USING (collection_date) WHERE release_id IS NOT NULL
    GROUP BY release_id, collection_date, poll_before
)"""

_DAILY_POPULARITY_CTE = """days AS (
    SELECT *, lag(popularity) OVER history AS before,
           lag(collection_date) OVER history AS previous_date
    FROM (SELECT artist_id, collection_date,
                 first(popularity ORDER BY landed_at, popularity) AS popularity
          FROM artist_profiles WHERE popularity BETWEEN 0 AND 100
          GROUP BY artist_id, collection_date)
    WINDOW history AS (PARTITION BY artist_id ORDER BY collection_date)
)"""

_ITEM_GENRES_CTE = f"""{ITEMS_CTE}, item_genres AS (
    SELECT DISTINCT date_trunc('week', run_date)::DATE AS week, kind, item_id, genre
    FROM credits LEFT JOIN artist_genre USING (artist_id)
)"""


def feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's runs of consecutive polls, with its best feed position per run."""
    return feed.feed_runs(read_table(spark, data_dir, "release_pages"))


FEED_RUNS_SQL = f"""
WITH {_PRESENCE_CTE}
SELECT release_id, run_number, min(collection_date) AS first_date,
       max(collection_date) AS last_date, count(*) AS polls, min(position) AS best_position
FROM (SELECT *, count(*) FILTER (last_seen IS NULL OR last_seen != poll_before)
                    OVER (PARTITION BY release_id ORDER BY collection_date) AS run_number
      FROM presence)
GROUP BY ALL
"""


def feed_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and dropped releases between consecutive polls."""
    return feed.feed_churn(read_table(spark, data_dir, "release_pages"))


FEED_CHURN_SQL = f"""
WITH {_PRESENCE_CTE}
SELECT p.collection_date, count(release_id) AS present,
       count(release_id) FILTER (last_seen IS NULL) AS entered,
       count(*) FILTER (last_seen = p.poll_before) AS stayed,
       count(*) FILTER (last_seen < p.poll_before) AS returned,
       lag(present, 1, 0) OVER (ORDER BY p.collection_date) - stayed AS departed
FROM polls p LEFT JOIN presence USING (collection_date) GROUP BY p.collection_date
"""


def popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's popularity history as SCD Type 2 validity intervals."""
    return popularity.popularity_history(read_table(spark, data_dir, "artist_profiles"))


POPULARITY_HISTORY_SQL = f"""
WITH {_DAILY_POPULARITY_CTE}
SELECT artist_id, min(collection_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY artist_id ORDER BY period) AS valid_to,
       popularity, count(*) AS days_observed
FROM (SELECT *, count(*) FILTER (before IS DISTINCT FROM popularity)
                    OVER (PARTITION BY artist_id ORDER BY collection_date) AS period
      FROM days)
GROUP BY artist_id, period, popularity
"""


def popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 artists by popularity gain for each day."""
    return popularity.popularity_movers(read_tables(spark, data_dir))


POPULARITY_MOVERS_SQL = f"""
WITH {_DAILY_POPULARITY_CTE}
SELECT collection_date,
       row_number() OVER (PARTITION BY collection_date
           ORDER BY d.popularity - before DESC, d.popularity DESC, artist_id) AS rank,
       artist_id, name, d.popularity, previous_date, d.popularity - before AS gain
FROM days d LEFT JOIN artists USING (artist_id) WHERE gain > 0 QUALIFY rank <= 10
"""


def release_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from release date to first collection for albums and singles."""
    return releases.release_lag(read_tables(spark, data_dir))


RELEASE_LAG_SQL = rf"""
WITH {ITEMS_CTE}, lags AS (
    SELECT *, CASE WHEN regexp_full_match(release_date, '\d\d\d\d(-\d\d)?(-\d\d)?')
                    AND release_date >= '0001'
              THEN (run_date - try_cast((release_date || '-01-01')[:10] AS DATE))::INTEGER
              END AS lag
    FROM items
)
SELECT kind, date_trunc('week', run_date)::DATE AS week,
       if(lag IS NULL, 'invalid', ['year', 'month', 'day'][length(release_date) // 3])
           AS date_precision,
       count(*) AS item_count, min(lag) AS min_lag, median(lag) AS median_lag, max(lag) AS max_lag
FROM lags GROUP BY ALL
"""


def singles_on_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each album's tracks already announced as singles and report the lead time."""
    return releases.singles_on_albums(read_tables(spark, data_dir))


SINGLES_ON_ALBUMS_SQL = """
SELECT album_id, count(*) AS track_count,
       count(*) FILTER (single_collection_date <= collection_date) AS single_count,
       first(track_id ORDER BY single_collection_date, track_id) AS lead_track_id,
       max(collection_date - single_collection_date)::INTEGER AS lead_days
FROM albums JOIN album_track USING (album_id) LEFT JOIN tracks USING (track_id)
GROUP BY ALL HAVING single_count > 0
"""


def artist_discography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's albums, singles, guest appearances and active date range."""
    return artists.artist_discography(read_tables(spark, data_dir))


ARTIST_DISCOGRAPHY_SQL = f"""
WITH {ITEMS_CTE}, work AS (
    SELECT artist_id, kind, item_id, run_date FROM credits
    UNION ALL
    SELECT artist_id, 'track', track_id, NULL FROM track_artist JOIN tracks USING (track_id)
    UNION ALL
    SELECT DISTINCT artist_id, 'guest', album_id, NULL
    FROM track_artist JOIN tracks USING (track_id) JOIN album_track USING (track_id)
    JOIN albums USING (album_id) ANTI JOIN album_artist USING (album_id, artist_id)
)
SELECT artist_id, name, count(*) FILTER (kind = 'album') AS album_count,
       count(*) FILTER (kind = 'track') AS track_count,
       count(*) FILTER (kind = 'single') AS single_count,
       count(*) FILTER (kind = 'guest') AS guest_album_count,
       min(run_date) AS first_date, max(run_date) AS last_date
FROM artists LEFT JOIN work USING (artist_id) GROUP BY ALL
"""


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist pairs that share tracks, with their Jaccard similarity."""
    return artists.artist_collaborations(read_tables(spark, data_dir))


ARTIST_COLLABORATIONS_SQL = """
WITH links AS (
    SELECT track_id, artist_id, single_collection_date,
           count(*) OVER (PARTITION BY artist_id) AS total
    FROM track_artist JOIN tracks USING (track_id) JOIN artists USING (artist_id)
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared_tracks,
       count(a.single_collection_date) AS shared_singles,
       shared_tracks / (a.total + b.total - shared_tracks) AS jaccard
FROM links a JOIN links b ON a.track_id = b.track_id AND a.artist_id < b.artist_id
GROUP BY a.artist_id, b.artist_id, a.total, b.total
"""


def genre_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly count and share of new albums and singles per genre."""
    return genres.genre_weekly_trends(read_tables(spark, data_dir))


GENRE_WEEKLY_TRENDS_SQL = f"""
WITH {_ITEM_GENRES_CTE}, counts AS (
    SELECT week, genre, count(*) FILTER (kind = 'album') AS album_count,
           count(*) FILTER (kind = 'single') AS single_count, count(*) AS n
    FROM item_genres WHERE genre IS NOT NULL GROUP BY ALL
)
SELECT c.* EXCLUDE (n), c.n / total AS share, c.n - coalesce(earlier.n, 0) AS weekly_change
FROM counts c
JOIN (SELECT week, count(DISTINCT (kind, item_id)) AS total FROM item_genres GROUP BY ALL)
    USING (week)
LEFT JOIN counts earlier ON earlier.genre = c.genre AND earlier.week = c.week - 7
"""


def genre_top_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 albums and top 10 singles by popularity per genre and week."""
    return genres.genre_top_releases(read_tables(spark, data_dir))


GENRE_TOP_RELEASES_SQL = f"""
WITH {_ITEM_GENRES_CTE}
SELECT week, genre, kind,
       row_number() OVER (PARTITION BY week, genre, kind ORDER BY popularity DESC, item_id) AS rank,
       item_id, name, popularity
FROM item_genres JOIN items USING (kind, item_id)
JOIN (SELECT kind, item_id, popularity FROM ranked) USING (kind, item_id)
WHERE genre IS NOT NULL QUALIFY rank <= 10
"""


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score genre pairs by their co-occurrence across artists."""
    return genres.genre_pairs(read_tables(spark, data_dir)["artist_genre"])


GENRE_PAIRS_SQL = """
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS n FROM artist_genre)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS artist_count,
       artist_count / (a.n + b.n - artist_count) AS jaccard,
       count(*) * (SELECT count(DISTINCT artist_id) FROM artist_genre) / (a.n * b.n) AS lift
FROM sized a JOIN sized b ON a.artist_id = b.artist_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.n, b.n
"""


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track and album counts per genre, based on artist genres."""
    return estimates.estimate_genre_reach(read_tables(spark, data_dir))


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 popularity per genre across all lookups."""
    return estimates.popularity_quantiles(
        read_table(spark, data_dir, "artist_profiles")
    )


APPROX_POPULARITY_QUANTILES_SQL = """
SELECT genre, len(sorted) AS lookups, sorted[(lookups * 50 + 99) // 100] AS p50,
       sorted[(lookups * 90 + 99) // 100] AS p90, sorted[(lookups * 99 + 99) // 100] AS p99
FROM (SELECT genre, list(popularity ORDER BY popularity) AS sorted
      FROM (SELECT popularity, unnest(list_distinct(genres)) AS genre
            FROM artist_profiles WHERE popularity BETWEEN 0 AND 100)
      GROUP BY ALL)
"""


def approx_frequent_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists that account for at least 0.1% of all lookups."""
    return estimates.find_frequent_artists(
        read_table(spark, data_dir, "artist_profiles")
    )


def approx_stored_track_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an approximate membership filter of stored track IDs and test each listed track."""
    tables = read_tables(spark, data_dir)
    path = new_scratch_path(spark, "track-filter")
    save_key_filter(tables["tracks"], "track_id", path)
    listings_by_track = scan_release_tracks(tables["track_pages"], []).groupBy(
        "track_id"
    )
    tracks = listings_by_track.agg(count("*").alias("listings"))
    return mark_maybe_stored(tracks, "track_id", load_key_filter(spark, path))
