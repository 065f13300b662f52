"""Normalize polls into candidate rows for the seven catalog tables.

``project_*`` and ``link_*`` return candidate rows, including duplicates. ``offered_*`` and
``distinct_*`` deduplicate them by key, keeping the values of the key's first sighting and that
sighting's date in ``added_on``. Because the first sighting takes precedence, processing several
polls in one batch yields the same rows as processing them sequentially.

If ``buckets`` is set, candidates are repartitioned to match a table with that many buckets before
deduplication.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, inline, lit

from firstspin.functions.releases import ALBUM
from firstspin.operators.feed import (
    split_releases_by_type,
    scan_artist_profiles,
    scan_release_feed,
    scan_release_tracks,
    sightings,
)
from firstspin.operators.joins import skew_join
from firstspin.operators.keys import first_per_key, union_rows
from firstspin.schemas import Tables

TRACK_FIELDS = ["name", "track_number", "preview_url"]

_ARTIST_DAY_KEY = ["artist_id", "collection_date"]
# One bit per day in a 64-bit integer, excluding the sign bit.
_PERIOD_DAYS = 63


def _explode_credits(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``artists`` into one row per artist, dropping null ids."""
    exploded = df.select(
        *passthrough_cols, inline("artists").alias("artist_id", "name")
    )
    return exploded.filter("artist_id IS NOT NULL")


def _min_added_on_per_key(candidates: DataFrame, *key_cols: str) -> DataFrame:
    return candidates.groupBy(*key_cols).agg(F.min("added_on").alias("added_on"))


def _repartition_if_bucketed(
    candidates: DataFrame, key_cols: Sequence[str], buckets: int | None
) -> DataFrame:
    return candidates.repartition(buckets, *key_cols) if buckets else candidates


def _aggregate_date_bitmaps(
    df: DataFrame, output_col: str, *key_cols: str
) -> DataFrame:
    """Build a bitmap per key and ``period``, with one bit set for each ``collection_date``."""
    day = "unix_date(collection_date)"
    periods = df.groupBy(
        *key_cols, expr(f"{day} - pmod({day}, {_PERIOD_DAYS})").alias("period")
    )
    return periods.agg(
        expr(f"bit_or(shiftleft(1L, pmod({day}, {_PERIOD_DAYS})))").alias(output_col)
    )


def attach_tracks(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Join track listings to the first sighting of their release for each release type.

    Later sightings never supply a stored value. Dropping them before the join keeps its output
    linear when a release has many sightings and many listings.
    """
    all_sightings = sightings(feed).select(
        "release_id",
        "album_type",
        "collection_date",
        "feed_pos",
        "release_date",
        "image_url",
    )
    first_sightings = first_per_key(
        all_sightings, ["release_id", "album_type"], ["collection_date", "feed_pos"]
    )
    return skew_join(
        listings.filter("track_id IS NOT NULL"), first_sightings, "release_id"
    )


def project_albums(album_feed: DataFrame) -> DataFrame:
    """Return one album row per sighting, keeping the release date as the raw string."""
    return album_feed.selectExpr(
        "release_id AS album_id",
        "collection_date",
        "name",
        "release_date",
        "image_url",
        "collection_date AS added_on",
        "feed_pos",
    )


def project_album_tracks(album_listings: DataFrame) -> DataFrame:
    """Return track rows with null ``single_`` columns, so they are never announced as singles."""
    return _project_tracks(album_listings, as_singles=False)


def project_single_tracks(single_listings: DataFrame) -> DataFrame:
    """Return track rows that inherit the dates and cover image of their release."""
    return _project_tracks(single_listings, as_singles=True)


def _project_tracks(listings: DataFrame, as_singles: bool) -> DataFrame:
    def build_single_expr(column: str) -> str:
        return f"CASE WHEN {as_singles} THEN {column} END AS single_{column}"

    return listings.selectExpr(
        "track_id",
        build_single_expr("collection_date"),
        "name",
        "preview_url",
        build_single_expr("track_number"),
        build_single_expr("release_date"),
        build_single_expr("image_url"),
        "collection_date AS added_on",
        "feed_pos",
        "landed_at",
    )


def link_album_tracks(album_listings: DataFrame) -> DataFrame:
    """Return one album-track link per listing, with its track number."""
    return album_listings.selectExpr(
        "release_id AS album_id",
        "track_id",
        "track_number",
        "collection_date AS added_on",
        "landed_at",
    )


def link_album_artists(album_feed: DataFrame) -> DataFrame:
    """Return one album-artist link per sighting and album-level artist."""
    credits = _explode_credits(album_feed, "release_id", "collection_date")
    return credits.selectExpr(
        "release_id AS album_id", "artist_id", "collection_date AS added_on"
    )


def link_track_artists(attached: DataFrame) -> DataFrame:
    """Return one track-artist link per listing and artist, for both albums and singles."""
    credits = _explode_credits(attached, "track_id", "collection_date")
    return credits.selectExpr("track_id", "artist_id", "collection_date AS added_on")


def offered_albums(feed: DataFrame) -> DataFrame:
    """Deduplicate albums, keeping the row with the earliest poll and lowest feed position."""
    album_feed, _ = split_releases_by_type(feed)
    return first_per_key(
        project_albums(album_feed), ["album_id"], ["added_on", "feed_pos"]
    )


def offered_album_artists(feed: DataFrame) -> DataFrame:
    """Return distinct album-artist links from all sightings, so existing albums can gain artists."""
    album_feed, _ = split_releases_by_type(feed)
    return _min_added_on_per_key(
        link_album_artists(album_feed), "album_id", "artist_id"
    )


def offered_tracks(attached: DataFrame, buckets: int | None = None) -> DataFrame:
    """Deduplicate album tracks and singles by ``track_id``. Singles win ties on feed position."""
    album_listings, single_listings = split_releases_by_type(attached)
    candidates = union_rows(
        project_album_tracks(album_listings), project_single_tracks(single_listings)
    )
    order = ["added_on", "feed_pos", "single_collection_date", "landed_at"]
    return first_per_key(
        _repartition_if_bucketed(candidates, ["track_id"], buckets), ["track_id"], order
    )


def offered_album_tracks(attached: DataFrame, buckets: int | None = None) -> DataFrame:
    """Deduplicate album-track links, keeping the track number from the listing that landed first."""
    album_listings, _ = split_releases_by_type(attached)
    key_cols = ["album_id", "track_id"]
    return first_per_key(
        _repartition_if_bucketed(link_album_tracks(album_listings), key_cols, buckets),
        key_cols,
        ["landed_at"],
    )


def offered_track_artists(attached: DataFrame, buckets: int | None = None) -> DataFrame:
    """Return distinct track-artist links from all listings of sighted releases."""
    key_cols = ["track_id", "artist_id"]
    return _min_added_on_per_key(
        _repartition_if_bucketed(link_track_artists(attached), key_cols, buckets),
        *key_cols,
    )


def artist_mentions(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the artists credited by each sighting, tagged with their ``source``.

    The source is ``album``, ``album_track`` or ``single_track``. Singles credit only their track
    artists, not their release-level artists. Both sides of the join are pre-aggregated, to each
    release's dates and artists, so duplicates do not fan out and no row has more matches than
    there are polls.
    """
    album_feed, _ = split_releases_by_type(feed)
    album_credits = _explode_credits(
        album_feed, "collection_date", "feed_pos", "release_id"
    )
    daily_sightings = (
        sightings(feed)
        .groupBy(
            "release_id",
            "collection_date",
            expr("album_type || '_track'").alias("source"),
        )
        .agg(F.min("feed_pos").alias("feed_pos"))
    )
    track_artists = (
        _explode_credits(listings.filter("track_id IS NOT NULL"), "release_id")
        .groupBy("release_id", "artist_id")
        .agg(F.min("name").alias("name"))
    )
    # Hint a sort-merge join: both sides grow with the number of polls, but Spark underestimates
    # their size and would broadcast one.
    track_credits = skew_join(
        track_artists, daily_sightings.hint("merge"), "release_id"
    )
    return union_rows(album_credits.withColumn("source", lit(ALBUM)), track_credits)


def enrich_artists(mentions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add same-day ``popularity`` and ``genres``, keeping credits that have no profile."""
    profile_lookup = profiles.select(*_ARTIST_DAY_KEY, "popularity", "genres")
    enriched = skew_join(mentions, profile_lookup, _ARTIST_DAY_KEY, "left")
    return enriched.withColumn("genres", coalesce("genres", array()))


def build_enriched_credits(mentions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per date, release, source and artist, with the artist's same-day profile."""
    credits = mentions.groupBy("release_id", "source", *_ARTIST_DAY_KEY)
    return enrich_artists(credits.agg(F.min("name").alias("name")), profiles).select(
        "collection_date",
        "release_id",
        "source",
        "artist_id",
        "name",
        "popularity",
        "genres",
    )


def get_first_daily_credits(mentions: DataFrame) -> DataFrame:
    """Return the first credit per artist and date, by feed position."""
    credits = mentions.select(*_ARTIST_DAY_KEY, "feed_pos", "name")
    return first_per_key(credits, _ARTIST_DAY_KEY, ["feed_pos"])


def enrich_first_daily_credits(mentions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich the result of ``get_first_daily_credits`` with same-day profiles."""
    return enrich_artists(get_first_daily_credits(mentions), profiles)


def deduplicate_artists(enriched: DataFrame) -> DataFrame:
    """Return one row per artist, with the name and popularity as of its first credit."""
    candidates = enriched.selectExpr(
        "artist_id", "name", "popularity", "collection_date AS added_on", "feed_pos"
    )
    return first_per_key(candidates, ["artist_id"], ["added_on", "feed_pos"]).drop(
        "feed_pos"
    )


def credited_genre_lists(mentions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each artist's ``genres`` lists, with the first date per period that matches a credit.

    Dates are encoded as bitmaps, so an artist with unchanged genres needs one row for many polls.
    """
    genre_bitmaps = _aggregate_date_bitmaps(
        profiles.filter("array_size(genres) > 0"), "listed", "artist_id", "genres"
    )
    joined = skew_join(
        genre_bitmaps,
        _aggregate_date_bitmaps(mentions, "credited", "artist_id"),
        ["artist_id", "period"],
    )
    overlapping = joined.withColumn("days", expr("listed & credited")).filter(
        "days != 0"
    )
    first_day = "date_from_unix_date(period + bit_count((days & -days) - 1))"
    return overlapping.selectExpr(
        "artist_id",
        "array_compact(genres) AS genres",
        f"{first_day} AS collection_date",
    )


def unnest_artist_genres(enriched: DataFrame) -> DataFrame:
    """Return one row per credit and genre. Artists without genres produce no rows."""
    return enriched.selectExpr(
        "artist_id", "explode(genres) AS genre", "collection_date AS added_on"
    )


def distinct_artist_genres(enriched: DataFrame) -> DataFrame:
    """Return the distinct genres each artist had on the dates it was credited."""
    return _min_added_on_per_key(unnest_artist_genres(enriched), "artist_id", "genre")


@dataclass(frozen=True)
class PollNormalizer:
    """Lazily applies the normalization steps to the three landing tables.

    ``fields`` limits the nested fields that are read.
    """

    landing: Tables

    def feed(self, fields: Sequence[str] | None = None) -> DataFrame:
        return scan_release_feed(self.landing["release_pages"], fields)

    def listings(self, fields: Sequence[str] | None = None) -> DataFrame:
        return scan_release_tracks(self.landing["track_pages"], fields)

    def profiles(self) -> DataFrame:
        return scan_artist_profiles(self.landing["artist_profiles"])

    def tracks(self, fields: Sequence[str] | None = None) -> DataFrame:
        feed = self.feed(["album_type", "release_date", "images"])
        return attach_tracks(feed, self.listings(fields))

    def mentions(self) -> DataFrame:
        return artist_mentions(
            self.feed(["album_type", "artists"]), self.listings(["artists"])
        )

    def artists(self) -> DataFrame:
        return enrich_first_daily_credits(self.mentions(), self.profiles())

    def offered(self, table: str) -> DataFrame:
        """Return the candidate rows for one catalog table, reading only the data it needs."""
        match table:
            case "albums":
                return offered_albums(
                    self.feed(["album_type", "name", "release_date", "images"])
                )
            case "artists":
                return deduplicate_artists(self.artists())
            case "artist_genre":
                return distinct_artist_genres(self.artists())
            case "album_artist":
                return offered_album_artists(self.feed(["album_type", "artists"]))
            case "tracks":
                return offered_tracks(self.tracks(TRACK_FIELDS))
            case "track_artist":
                return offered_track_artists(self.tracks(["artists"]))
            case "album_track":
                return offered_album_tracks(self.tracks(["track_number"]))
        raise KeyError(table)
