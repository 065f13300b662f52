"""Report when new catalog rows became complete and how many were delayed by late responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
)

from firstspin.functions.releases import ALBUM
from firstspin.operators.feed import scan_release_feed, scan_release_tracks, sightings
from firstspin.operators.joins import skew_join, tiled_join
from firstspin.operators.keys import already_stored, new_rows, union_rows
from firstspin.runtime.staging import stage
from firstspin.schemas import CATALOG, Tables


def completion_report(landing: Tables, before: Tables, after: Tables) -> DataFrame:
    """Count ``rows_added`` and ``rows_waited`` between snapshots, per table and ``completed_on``.

    A candidate row is complete once all responses it needs have landed. A key is complete as soon
    as any of its candidates is. It counts toward ``rows_waited`` if a release page that yields the
    key landed on an earlier date.
    """
    candidates = _build_dated_candidates(landing)

    def get_added_rows(name: str) -> DataFrame:
        key = CATALOG[name].key
        new_candidates = new_rows(
            _earliest_dates_per_key(candidates[name], *key), before[name], key
        )
        added = already_stored(new_candidates, after[name], key)
        return added.select(lit(name).alias("table_name"), "paged_on", "completed_on")

    return (
        union_rows(*map(get_added_rows, CATALOG))
        .groupBy("table_name", "completed_on")
        .agg(
            count("*").alias("rows_added"),
            expr("count_if(paged_on < completed_on) AS rows_waited"),
        )
    )


def _earliest_dates_per_key(candidates: DataFrame, *key: str) -> DataFrame:
    min_dates = (F.min(column).alias(column) for column in ("paged_on", "completed_on"))
    return candidates.groupBy(*key).agg(*min_dates)


def _build_dated_candidates(landing: Tables) -> dict[str, DataFrame]:
    """Build each table's candidate rows with their release page landing and completion dates."""
    landed_on = col("landed_at").cast("date")
    artist_id = explode_outer("artists.id")

    def get_first_landing_dates(responses: DataFrame, *key: str) -> DataFrame:
        return responses.groupBy(*key).agg(F.min(landed_on).alias("landed_on"))

    def update_completion_date(joined: DataFrame) -> DataFrame:
        return joined.withColumn("completed_on", greatest("completed_on", "landed_on"))

    feed = sightings(
        scan_release_feed(landing["release_pages"], ["album_type", "artists"])
    )
    releases = feed.withColumns({"paged_on": landed_on, "completed_on": landed_on})
    release_tracks = scan_release_tracks(landing["track_pages"], ["artists"])
    track_artists = release_tracks.withColumn("artist_id", artist_id)
    joined_tracks = tiled_join(
        _earliest_dates_per_key(
            releases, "release_id", "album_type", "collection_date"
        ),
        get_first_landing_dates(track_artists, "release_id", "track_id", "artist_id"),
        ["release_id"],
    )
    tracks = stage(
        update_completion_date(joined_tracks).withColumnRenamed(
            "release_id", "album_id"
        )
    )
    albums = releases.filter(col("album_type") == ALBUM).withColumnRenamed(
        "release_id", "album_id"
    )
    album_credits = albums.withColumn("artist_id", artist_id).filter(
        "artist_id IS NOT NULL"
    )
    track_credits = tracks.filter("artist_id IS NOT NULL")

    profile_key = ["artist_id", "collection_date"]
    credits = stage(
        _earliest_dates_per_key(
            album_credits.unionByName(track_credits, True), *profile_key
        )
    )
    genres = landing["artist_profiles"].withColumn(
        "genre", explode(array_compact("genres"))
    )
    artist_genres = skew_join(
        get_first_landing_dates(genres, *profile_key, "genre"), credits, profile_key
    )
    return {
        "albums": albums,
        "artists": credits,
        "artist_genre": update_completion_date(artist_genres),
        "album_artist": album_credits,
        "tracks": tracks,
        "track_artist": track_credits,
        "album_track": tracks.filter(col("album_type") == ALBUM),
    }
