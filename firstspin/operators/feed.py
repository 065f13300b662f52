"""Flatten the three nested API responses: release feed, track listings and daily artist profiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_set,
    count,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
)

from firstspin.functions.releases import (
    ALBUM,
    SINGLE,
    cover_url,
    first_landed_popularity,
    is_valid_release,
)
from firstspin.operators.joins import skew_join
from firstspin.operators.ranking import top_per_group

DEFAULT_FEED_LIMIT = 10

_ENTRY_COLUMNS = ("collection_date", "feed_pos", "release_id", "album_type")


def _unnest(
    pages: DataFrame, array_path: str, fields: Sequence[str] | None
) -> DataFrame:
    """Explode the array at ``array_path`` into one row per element, with its index in ``item_pos``.

    Spark reads every field of an exploded struct once two or more are used. Zipping only the
    requested fields allows nested column pruning. The trade-off is that a null element cannot be
    distinguished from one with a null id, so both are dropped.
    """
    if fields is None:
        elements = col(array_path)
        not_null_predicate = "item IS NOT NULL"
    else:
        field_arrays = (
            col(f"{array_path}.{name}").alias(name) for name in ("id", *fields)
        )
        elements = arrays_zip(*field_arrays)
        not_null_predicate = "item.id IS NOT NULL"
    passthrough_columns = [
        name for name in pages.columns if name != array_path.partition(".")[0]
    ]
    exploded = pages.select(
        *passthrough_columns, posexplode(elements).alias("item_pos", "item")
    )
    return exploded.filter(not_null_predicate).select(
        *passthrough_columns, "item_pos", "item.*"
    )


def scan_release_feed(
    pages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Flatten feed pages into one row per release, with ``feed_pos`` and the cover ``image_url``.

    If ``fields`` is given, read only those fields and the id, and drop entries with a null id.
    """
    feed = _unnest(pages, "albums.items", fields).withColumnRenamed("id", "release_id")
    if "images" in feed.columns:
        feed = feed.withColumn("image_url", cover_url("images"))
    feed_with_pos = feed.withColumn("feed_pos", expr("page_offset + item_pos"))
    return feed_with_pos.drop("page_offset", "item_pos", "images")


def scan_release_tracks(
    pages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Flatten track listings into one row per track, with its index on the page in ``item_pos``.

    If ``fields`` is given, read only those fields and the id, and drop tracks with a null id.
    """
    return _unnest(pages, "items", fields).withColumnRenamed("id", "track_id")


def scan_artist_profiles(lookups: DataFrame) -> DataFrame:
    """Return the lookup count, earliest popularity and sorted distinct genres per artist and day."""
    distinct_responses = lookups.groupBy(
        "artist_id", "collection_date", "popularity", "genres"
    ).agg(count("*").alias("copies"), F.min("landed_at").alias("landed_at"))
    return (
        distinct_responses.select(
            "*", posexplode_outer("genres").alias("genre_pos", "genre")
        )
        .groupBy("artist_id", "collection_date")
        .agg(
            expr("sum(if(genre_pos > 0, 0, copies)) AS lookups"),
            first_landed_popularity().alias("popularity"),
            sort_array(collect_set("genre")).alias("genres"),
        )
    )


def with_collection_date(responses: DataFrame, run_date: date) -> DataFrame:
    """Set ``collection_date`` to ``run_date``, regardless of which poll a response came from."""
    return responses.withColumn("collection_date", lit(run_date))


def sightings(feed: DataFrame) -> DataFrame:
    """Filter the feed to the entries valid for ingestion: albums and singles with an id."""
    return feed.filter(is_valid_release())


def split_releases_by_type(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid feed entries into albums and singles. Other release types are dropped."""
    valid_releases = sightings(feed)
    album_type = col("album_type")
    return valid_releases.filter(album_type == ALBUM), valid_releases.filter(
        album_type == SINGLE
    )


def limit_feed_entries(feed: DataFrame, limit: int = DEFAULT_FEED_LIMIT) -> DataFrame:
    """Return the first ``limit`` distinct entries per poll, of any type, ranked in ``place``."""
    partition_column, *sort_columns = _ENTRY_COLUMNS
    order = [asc_nulls_last(name) for name in sort_columns]
    return top_per_group(
        feed.select(*_ENTRY_COLUMNS).distinct(),
        [partition_column],
        order,
        limit,
        "place",
    )


def limit_feed(feed: DataFrame, limit: int = DEFAULT_FEED_LIMIT) -> DataFrame:
    """Keep the rows of each poll's first ``limit`` entries, counting types that are dropped later."""
    return skew_join(
        feed, limit_feed_entries(feed, limit).drop("place"), _ENTRY_COLUMNS, "left_semi"
    )
