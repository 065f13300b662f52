"""Select albums, singles and their artist credits from the catalog by run date.

An item's run date is the date it was first collected, regardless of its release date. Links to rows
missing from the catalog are ignored. ``run_dates`` is one date, a collection, or None for all dates.

If a table has an ``added_on`` column, its rows are excluded from earlier run dates. This lets a
single pass process several dates, each with a point-in-time view of the catalog.
"""

from collections import ChainMap
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    struct,
)

from firstspin.functions.ordering import (
    credit_sort_key,
    most_popular_first,
    collect_sorted,
)
from firstspin.functions.releases import ALBUM, SINGLE
from firstspin.operators.joins import skew_join
from firstspin.operators.keys import union_rows
from firstspin.operators.ranking import number_rows
from firstspin.operators.skimming import fetch_catalog, skim
from firstspin.runtime.staging import Staged, stage
from firstspin.schemas import Tables

RunDates = date | Collection[date] | None

# The id comes first because Spark sorts fastest when the leading key column has high cardinality.
ITEM_KEY = ["item_id", "kind"]


def _scan_run_dates(
    tables: Tables, table_name: str, date_column: str, run_dates: RunDates
) -> DataFrame:
    if run_dates is None:
        return tables[table_name].filter(col(date_column).isNotNull())
    dates = [run_dates] if isinstance(run_dates, date) else list(run_dates)
    return skim(tables, table_name, dates=dates).filter(col(date_column).isin(dates))


def _added_by_run_date(added_on: Column) -> Column:
    return added_on.isNull() | (added_on <= col("run_date"))


def exists_as_of_run_date(joined: DataFrame) -> Column:
    """Return a predicate for whether the joined catalog row existed as of ``run_date``."""
    return (
        _added_by_run_date(col("added_on"))
        if "added_on" in joined.columns
        else lit(True)
    )


def join_as_of_run_date(
    df: DataFrame, table: DataFrame, on: str | list[str]
) -> DataFrame:
    """Join to a catalog table, keeping only matches that existed as of each row's ``run_date``."""
    joined = skew_join(df, table, on)
    if "added_on" not in table.columns:
        return joined
    return joined.filter(exists_as_of_run_date(joined)).drop("added_on")


def _join_catalog_tables(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Join two catalog tables, keeping the later of their ``added_on`` dates if present."""
    if "added_on" not in left.columns:
        return left.join(right, on)
    joined = left.join(right.withColumnRenamed("added_on", "also_on"), on)
    return joined.withColumn("added_on", greatest("added_on", "also_on")).drop(
        "also_on"
    )


def with_artists(df: DataFrame, tables: Tables) -> DataFrame:
    """Join to artists to add ``artist_name``, ``popularity`` and any attached ``genres``."""
    artists = tables["artists"].withColumnRenamed("name", "artist_name")
    return filter_genres_as_of_run_date(join_as_of_run_date(df, artists, "artist_id"))


def filter_genres_as_of_run_date(credits: DataFrame) -> DataFrame:
    """Replace ``dated_genres``, if present, with the ``genres`` as of each row's ``run_date``."""
    if "dated_genres" not in credits.columns:
        return credits
    visible_genres = F.filter(
        "dated_genres", lambda entry: _added_by_run_date(entry["added_on"])
    )
    return credits.withColumn("genres", visible_genres["genre"]).drop("dated_genres")


def attach_genres(tables: Tables) -> Tables:
    """Return the tables with a sorted genre array on each artist, for credits to inherit.

    Attaching genres to artists rather than credits means that the many credits of a prolific artist
    go through one join instead of two.
    """
    artist_genres = tables["artist_genre"]
    if "added_on" in artist_genres.columns:
        column = "dated_genres"
        entry = struct("genre", "added_on")
    else:
        column, entry = "genres", col("genre")
    genre_lists = artist_genres.groupBy("artist_id").agg(
        collect_sorted(entry).alias(column)
    )
    artists = tables["artists"].join(genre_lists, "artist_id", "left")
    return ChainMap(
        {"artists": artists.withColumn(column, coalesce(column, array()))}, tables
    )


def albums_collected_on(tables: Tables, run_dates: RunDates = None) -> DataFrame:
    """Return albums first collected on the run dates."""
    return _scan_run_dates(tables, "albums", "collection_date", run_dates)


def singles_collected_on(tables: Tables, run_dates: RunDates = None) -> DataFrame:
    """Return singles first collected on the run dates. Album tracks have no date and never match."""
    return _scan_run_dates(tables, "tracks", "single_collection_date", run_dates)


def album_credits(tables: Tables, run_dates: RunDates = None) -> DataFrame:
    """Return one row per album and album-level artist."""
    albums = albums_collected_on(tables, run_dates).selectExpr(
        "album_id",
        "collection_date AS run_date",
        "name AS album_name",
        "release_date",
        "image_url",
    )
    return with_artists(
        join_as_of_run_date(albums, tables["album_artist"], "album_id"), tables
    )


def single_credits(tables: Tables, run_dates: RunDates = None) -> DataFrame:
    """Return one row per single and credited artist."""
    singles = singles_collected_on(tables, run_dates).selectExpr(
        "track_id",
        "single_collection_date AS run_date",
        "name AS track_name",
        "preview_url",
        "single_release_date",
        "single_image_url",
    )
    return with_artists(
        join_as_of_run_date(singles, tables["track_artist"], "track_id"), tables
    )


def album_track_credits(tables: Tables, run_dates: RunDates = None) -> DataFrame:
    """Return one row per album, track and track artist, with guests flagged as ``featured``."""
    albums = albums_collected_on(tables, run_dates).selectExpr(
        "album_id", "collection_date AS run_date"
    )
    album_tracks = join_as_of_run_date(albums, tables["album_track"], "album_id")
    tracks = tables["tracks"].withColumnRenamed("name", "track_name")
    track_details = tracks.drop(
        *(name for name in tracks.columns if name.startswith("single_"))
    )
    track_artists = _join_catalog_tables(
        track_details, tables["track_artist"], "track_id"
    )
    track_credits = join_as_of_run_date(album_tracks, track_artists, "track_id")
    return with_artists(mark_featured(track_credits, tables), tables)


def mark_featured(track_credits: DataFrame, tables: Tables) -> DataFrame:
    """Flag artists not credited on the album itself as ``featured``. Matches by id, not name."""
    album_artists = tables["album_artist"].withColumn("is_own", lit(True))
    is_album_artist = col("is_own").isNotNull()
    if "added_on" in album_artists.columns:
        is_album_artist &= _added_by_run_date(col("added_on"))
    joined = skew_join(track_credits, album_artists, ["album_id", "artist_id"], "left")
    return joined.select(*track_credits.columns, (~is_album_artist).alias("featured"))


def order_credits(credits: DataFrame, item_column: str) -> DataFrame:
    """Add ``credit_pos``, numbering each item's artists by descending popularity.

    Each item's credits are sorted in one task; they must already fit in a single card row.
    """
    window = Window.partitionBy(item_column).orderBy(*most_popular_first("artist_id"))
    return credits.withColumn("credit_pos", row_number().over(window).cast("bigint"))


def order_album_tracks(track_rows: DataFrame) -> DataFrame:
    """Add ``track_pos`` per album, by track number with nulls last. All rows of a track share it."""
    track_rows = stage(track_rows)
    tracks = track_rows.select("album_id", "track_id", "track_number").distinct()
    order = [asc_nulls_last("track_number"), "track_id"]
    positions = number_rows(tracks, ["album_id"], order, "track_pos").drop(
        "track_number"
    )
    return skew_join(track_rows, positions, ["track_id", "album_id"])


def get_dated_items(tables: Tables, run_dates: RunDates = None) -> DataFrame:
    """Union albums and singles as ``kind``, ``item_id``, ``run_date``, name and release date."""
    albums = albums_collected_on(tables, run_dates).selectExpr(
        f"'{ALBUM}' AS kind",
        "album_id AS item_id",
        "collection_date AS run_date",
        "name",
        "release_date",
    )
    singles = singles_collected_on(tables, run_dates).selectExpr(
        f"'{SINGLE}' AS kind",
        "track_id AS item_id",
        "single_collection_date AS run_date",
        "name",
        "single_release_date AS release_date",
    )
    return union_rows(albums, singles)


def stage_items(tables: Tables, run_dates: RunDates = None) -> Staged:
    """Stage the ``kind``, ``item_id`` and ``run_date`` of the run dates' albums and singles."""
    return Staged(get_dated_items(tables, run_dates).select(*ITEM_KEY, "run_date"))


def item_links(tables: Tables) -> DataFrame:
    """Union the album and track artist link tables, keyed by ``kind`` and ``item_id``."""
    album_links = tables["album_artist"].withColumnRenamed("album_id", "item_id")
    track_links = tables["track_artist"].withColumnRenamed("track_id", "item_id")
    return union_rows(
        album_links.withColumn("kind", lit(ALBUM)),
        track_links.withColumn("kind", lit(SINGLE)),
    )


def join_item_credits(items: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per item and credited artist, excluding guests on album tracks."""
    return with_artists(
        join_as_of_run_date(items, item_links(tables), ITEM_KEY), tables
    )


def item_credits(tables: Tables, run_dates: RunDates = None) -> DataFrame:
    """Return the credits of all albums and singles for the run dates."""
    return join_item_credits(get_dated_items(tables, run_dates), tables)


def build_card_index(tables: Tables, run_dates: RunDates = None) -> DataFrame:
    """Build a narrow index with one row per credited item, including its most popular artist."""
    return _index(item_credits(tables, run_dates))


def build_pruned_card_index(tables: Tables, run_dates: RunDates = None) -> DataFrame:
    """Build the card index from ``get_pruned_credits``, or use ``build_card_index`` for all dates."""
    return (
        build_card_index(tables)
        if run_dates is None
        else _index(get_pruned_credits(tables, run_dates))
    )


def get_pruned_credits(tables: Tables, run_dates: RunDates) -> DataFrame:
    """Return item credits for a few run dates, fetching only the referenced links and artists."""
    items = stage_items(tables, run_dates)
    link_tables = fetch_catalog(
        tables, ["album_artist", "track_artist"], items, "item_id"
    )
    # Force a sort-merge join: items grow with the polls, but their compressed files make them look
    # small enough to broadcast.
    item_artists = Staged(
        join_as_of_run_date(
            items.frame.hint("merge"), item_links(link_tables), ITEM_KEY
        )
    )
    return with_artists(
        item_artists.frame,
        fetch_catalog(tables, ["artists"], item_artists, "artist_id"),
    )


def _index(credits: DataFrame) -> DataFrame:
    return (
        credits.groupBy(*ITEM_KEY, "run_date")
        .agg(
            F.min(credit_sort_key())["artist_id"].alias("top_artist_id"),
            F.max("popularity").alias("popularity"),
            count("*").alias("artist_count"),
        )
        .select(
            "run_date", "kind", "item_id", "top_artist_id", "popularity", "artist_count"
        )
    )


def rank_releases(card_index: DataFrame) -> DataFrame:
    """Add each card's ``rank`` within its run date and kind, in digest order."""
    return number_rows(
        card_index, ["run_date", "kind"], most_popular_first("item_id"), "rank"
    )


def card_counts(card_index: DataFrame) -> DataFrame:
    """Count ``album_cards`` and ``single_cards`` for each run date with at least one card."""
    return card_index.groupBy("run_date").agg(
        count_if(col("kind") == ALBUM).alias("album_cards"),
        count_if(col("kind") == SINGLE).alias("single_cards"),
    )


def add_release_flags(counts: DataFrame) -> DataFrame:
    """Add flags for which sections each digest contains and whether it should be sent."""
    return counts.selectExpr(
        "*",
        "album_cards > 0 AS has_albums",
        "single_cards > 0 AS has_singles",
        "album_cards + single_cards > 0 AS should_send",
    )


def send_calendar(tables: Tables) -> DataFrame:
    """Return card counts and release flags for every date from the first collection to the last."""
    date_range = get_dated_items(tables).agg(
        sequence(F.min("run_date"), F.max("run_date")).alias("days")
    )
    date_spine = date_range.select(explode("days").alias("run_date"))
    counts = date_spine.join(
        card_counts(build_card_index(tables)), "run_date", "left"
    ).fillna(0)
    return add_release_flags(counts)
