"""Check landed responses for missing data and for updates the insert-only catalog ignores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from firstspin.functions.dates import days_late
from firstspin.functions.releases import has_track_list
from firstspin.functions.text import has_text
from firstspin.operators.feed import (
    split_releases_by_type,
    scan_release_feed,
    scan_release_tracks,
    sightings,
)
from firstspin.operators.joins import skew_join
from firstspin.operators.keys import new_rows, union_rows
from firstspin.operators.normalize import artist_mentions
from firstspin.schemas import ARTIST_PROFILE, RELEASE_PAGE, ResponseSpec, Tables


def validate_feed(tables: Tables) -> DataFrame:
    """Count sightings missing data required for a card, per poll, release and ``problem``."""
    failure_conditions = {
        "no_name": ~has_text("name"),
        "no_release_date": ~has_text("release_date"),
        "no_cover": col("image_url").isNull(),
        "no_artist": array_max("artists.id").isNull(),
    }
    key = ["collection_date", "release_id"]
    failure_counts = [
        count_if(condition).alias(problem)
        for problem, condition in failure_conditions.items()
    ]
    release_stats = (
        sightings(scan_release_feed(tables["release_pages"]))
        .groupBy(*key)
        .agg(count("*").alias("seen"), *failure_counts)
    )
    releases_with_tracks = (
        tables["track_pages"]
        .filter(array_max("items.id").isNotNull())
        .select("release_id", lit(True).alias("is_listed"))
        .distinct()
    )
    return (
        release_stats.join(releases_with_tracks, "release_id", "left")
        .withColumn("no_tracks", when(col("is_listed").isNull(), col("seen")))
        .unpivot(key, [*failure_conditions, "no_tracks"], "problem", "sightings")
        .filter("sightings > 0")
    )


def lookup_backlog(tables: Tables) -> DataFrame:
    """Return missing or failed track list and artist requests, with counts of affected releases."""
    feed = scan_release_feed(tables["release_pages"], ["album_type", "artists"])

    required_lists = sightings(feed).select("release_id", "collection_date").distinct()
    fetched_lists = (
        tables["track_pages"].filter(has_track_list()).select("release_id").distinct()
    )
    missing_lists = new_rows(required_lists, fetched_lists, ["release_id"]).selectExpr(
        "'tracks' AS request",
        "release_id AS target_id",
        "collection_date",
        "1L AS releases",
    )

    profile_key = ["artist_id", "collection_date"]
    mentions = artist_mentions(
        feed, scan_release_tracks(tables["track_pages"], ["artists"])
    )
    required_profiles = mentions.groupBy(*profile_key).agg(
        count_distinct("release_id").alias("releases")
    )
    fetched_profiles = (
        tables["artist_profiles"]
        .filter("popularity IS NOT NULL")
        .select(*profile_key)
        .distinct()
    )
    missing_profiles = new_rows(
        required_profiles, fetched_profiles, profile_key
    ).selectExpr(
        "'artist' AS request", "artist_id AS target_id", "collection_date", "releases"
    )
    return union_rows(missing_lists, missing_profiles)


def late_landing_report(tables: Tables) -> DataFrame:
    """Summarize late-arriving and duplicate responses per source and poll."""

    def summarize_source(spec: ResponseSpec) -> DataFrame:
        documents = (
            tables[spec.table]
            .groupBy(*spec.schema.names)
            .agg(
                count("*").alias("copies"),
                count_if(days_late() > 0).alias("late"),
                F.max(days_late()).alias("days_late"),
            )
        )
        by_poll = documents.groupBy(lit(spec.table).alias("source"), "collection_date")
        return by_poll.agg(
            F.sum("copies").alias("row_count"),
            F.sum("late").alias("late_rows"),
            greatest(F.max("days_late"), lit(0)).alias("max_days_late"),
            count("*").alias("distinct_documents"),
        )

    return union_rows(summarize_source(RELEASE_PAGE), summarize_source(ARTIST_PROFILE))


def already_stored_albums(tables: Tables) -> DataFrame:
    """Return stored albums that reappear in the feed, flagging fields that differ in any entry."""

    def has_changed(column: str) -> Column:
        return expr(f"bool_or(NOT {column} <=> seen_{column})")

    fields = ["album_type", "name", "release_date", "images"]
    album_feed, _ = split_releases_by_type(
        scan_release_feed(tables["release_pages"], fields)
    )
    incoming_albums = album_feed.selectExpr(
        "release_id AS album_id",
        "collection_date AS seen_on",
        "name AS seen_name",
        "release_date AS seen_release_date",
        "image_url AS seen_image_url",
    )
    return (
        skew_join(incoming_albums, tables["albums"], "album_id")
        .groupBy("album_id", col("collection_date").alias("stored_on"))
        .agg(
            count_distinct("seen_on").alias("days_seen"),
            F.max("seen_on").alias("last_seen"),
            has_changed("name").alias("name_changed"),
            has_changed("release_date").alias("release_date_changed"),
            has_changed("image_url").alias("cover_changed"),
        )
    )


def suppressed_singles(tables: Tables) -> DataFrame:
    """Return singles that are never announced because the track was first stored from an album."""
    _, single_feed = split_releases_by_type(
        scan_release_feed(tables["release_pages"], ["album_type"])
    )
    releases = single_feed.groupBy("release_id").agg(
        F.min("collection_date").alias("first_seen")
    )
    single_tracks = (
        skew_join(
            scan_release_tracks(tables["track_pages"], []), releases, "release_id"
        )
        .groupBy("track_id")
        .agg(F.min(struct("first_seen", "release_id")).alias("sighting"))
    )
    album_stats = (
        skew_join(tables["album_track"], tables["albums"], "album_id")
        .groupBy("track_id")
        .agg(
            count("*").alias("album_count"),
            F.min("collection_date").alias("first_album_date"),
        )
    )
    return (
        tables["tracks"]
        .filter("single_collection_date IS NULL")
        .join(single_tracks, "track_id")
        .join(album_stats, "track_id", "left")
        .select("track_id", "name", "sighting.*", "album_count", "first_album_date")
        .fillna({"album_count": 0})
    )


def artist_name_variants(tables: Tables) -> DataFrame:
    """Return artists credited under multiple spellings, with the most frequent and stored names."""
    credit_lists = union_rows(
        tables["release_pages"].select(
            explode("albums.items.artists").alias("artists")
        ),
        tables["track_pages"].select(explode("items.artists").alias("artists")),
    )
    name_counts = (
        credit_lists.select(inline("artists").alias("artist_id", "name"))
        .dropna()
        .groupBy("artist_id", "name")
        .agg(count("*").alias("uses"))
    )
    variants = name_counts.groupBy("artist_id").agg(
        count("*").alias("spellings"),
        F.sum("uses").alias("credits"),
        expr("min(struct(-uses, name)).name AS usual_name"),
        F.max("uses").alias("usual_credits"),
    )
    stored_names = tables["artists"].selectExpr("artist_id", "name AS stored_name")
    return variants.filter("spellings > 1").join(stored_names, "artist_id", "left")


def track_list_sizes(releases: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``listed_at`` and the ``pages``, ``tracks`` and ``credits`` counts to each release.

    The ``pages`` input must be deduplicated and include the columns of ``releases``. Only distinct
    tracks and credits with non-null ids are counted. Releases without pages get zero counts.
    """
    key = releases.columns
    listed_at = F.min("landed_at").alias("listed_at")
    page_stats = pages.groupBy(*key).agg(count("*").alias("pages"), listed_at)
    tracks = scan_release_tracks(pages, ["artists"])
    credits = tracks.select(
        *key, "track_id", explode_outer("artists.id").alias("artist_id")
    )
    by_track = (
        credits.distinct().groupBy(*key, "track_id").agg(count("artist_id").alias("n"))
    )
    track_stats = by_track.groupBy(*key).agg(
        count("*").alias("tracks"), F.sum("n").alias("credits")
    )
    release_stats = releases.join(page_stats, key, "left").join(
        track_stats, key, "left"
    )
    return release_stats.fillna(0, ["pages", "tracks", "credits"])
