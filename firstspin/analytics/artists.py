"""Artist discography and collaboration reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from firstspin.functions.hashing import set_fingerprint
from firstspin.operators.joins import skew_join, tiled_join
from firstspin.operators.keys import new_rows
from firstspin.operators.pairs import co_occurrences
from firstspin.runtime.staging import stage
from firstspin.schemas import Tables


def _stored_track_credits(tables: Tables) -> DataFrame:
    """Return track-artist links for tracks in the catalog, with ``single_on`` set for singles."""
    tracks = tables["tracks"].selectExpr(
        "track_id", "single_collection_date AS single_on"
    )
    return skew_join(tables["track_artist"], tracks, "track_id")


def artist_discography(tables: Tables) -> DataFrame:
    """Return each artist's album, track, single and guest album counts.

    ``first_date`` and ``last_date`` cover only the artist's own albums and singles.
    """
    albums = tables["albums"].select("album_id", "collection_date")
    album_stats = (
        skew_join(tables["album_artist"], albums, "album_id")
        .groupBy("artist_id")
        .agg(
            count("*").alias("album_count"),
            F.min("collection_date").alias("first_album"),
            F.max("collection_date").alias("last_album"),
        )
    )
    credits = _stored_track_credits(tables)
    track_stats = credits.groupBy("artist_id").agg(
        count("*").alias("track_count"),
        count("single_on").alias("single_count"),
        F.min("single_on").alias("first_single"),
        F.max("single_on").alias("last_single"),
    )
    credit_key = ["album_id", "artist_id"]
    album_tracks = skew_join(tables["album_track"], albums, "album_id", "left_semi")
    appearances = (
        tiled_join(credits, album_tracks, ["track_id"]).select(*credit_key).distinct()
    )
    guest_counts = (
        new_rows(appearances, tables["album_artist"], credit_key)
        .groupBy("artist_id")
        .agg(count("*").alias("guest_album_count"))
    )
    count_columns = ["album_count", "track_count", "single_count", "guest_album_count"]
    return (
        tables["artists"]
        .join(album_stats, "artist_id", "left")
        .join(track_stats, "artist_id", "left")
        .join(guest_counts, "artist_id", "left")
        .fillna(0, count_columns)
        .select(
            "artist_id",
            "name",
            *count_columns,
            least("first_album", "first_single").alias("first_date"),
            greatest("last_album", "last_single").alias("last_date"),
        )
    )


def artist_collaborations(tables: Tables) -> DataFrame:
    """Return artist pairs with their shared track counts and Jaccard similarity.

    Only artists and tracks in the catalog are included. Tracks are pre-aggregated by line-up
    (their set of artists), so pairs are generated only once per line-up.
    """
    credits = stage(
        skew_join(
            _stored_track_credits(tables), tables["artists"], "artist_id", "left_semi"
        )
    )
    line_ups = (
        credits.groupBy("track_id", "single_on")
        .agg(set_fingerprint("artist_id").alias("line_up"))
        .filter("line_up.size > 1")
        .groupBy("line_up")
        .agg(
            F.min("track_id").alias("track_id"),
            count("*").alias("tracks"),
            count("single_on").alias("singles"),
        )
    )
    members = stage(
        skew_join(credits, line_ups, "track_id").drop("line_up", "single_on")
    )
    pairs = (
        co_occurrences(members, ["track_id", "tracks", "singles"], "artist_id")
        .groupBy(
            col("a.artist_id").alias("artist_a"), col("b.artist_id").alias("artist_b")
        )
        .agg(
            F.sum("tracks").alias("shared_tracks"),
            F.sum("singles").alias("shared_singles"),
        )
    )
    totals = credits.groupBy("artist_id").count()
    with_totals = pairs
    for side in "ab":
        join_key = f"artist_{side}"
        with_totals = skew_join(
            with_totals, totals.toDF(join_key, f"tracks_{side}"), join_key
        )
    jaccard = expr("shared_tracks / (tracks_a + tracks_b - shared_tracks)")
    return with_totals.select(*pairs.columns, jaccard.alias("jaccard"))
