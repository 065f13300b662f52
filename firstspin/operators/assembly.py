"""Build nested album and single cards, scanning each catalog table once.

Tables that share a join key are unioned and joined together, giving three joins: by album, by track
and by artist. The result is a long-format table of card parts, where each row is a ``title`` or a
credit for an item or one of its tracks. A single shuffle then co-locates the parts of each card.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from firstspin.functions.ordering import credit_sort_key, nulls_last_key, collect_sorted
from firstspin.functions.releases import ALBUM
from firstspin.operators.credits import (
    ITEM_KEY,
    attach_genres,
    exists_as_of_run_date,
    join_as_of_run_date,
    filter_genres_as_of_run_date,
)
from firstspin.operators.joins import skew_join
from firstspin.operators.skimming import fetch_catalog
from firstspin.runtime.staging import Staged
from firstspin.schemas import Tables

ARTIST_STRUCT_EXPR = "struct(artist_id, artist_name AS name)"


def build_nested_cards(tables: Tables, items: DataFrame | Staged) -> DataFrame:
    """Build a card for each item with an artist in the catalog. Singles have an empty track list.

    ``items`` must be distinct and contain ``kind``, ``item_id`` and ``run_date``. Other columns are
    preserved. Stage the items if they are a small subset of the catalog, so each join fetches only
    the rows referenced by the previous step. Otherwise the result is one lazy plan over full tables.
    """
    is_staged = isinstance(items, Staged)
    parts = items.frame if is_staged else items
    card_columns = parts.columns
    for join_step, key_column, table_names in (
        (_join_albums, "item_id", ("albums", "album_artist", "album_track")),
        (_join_tracks, "track_id", ("tracks", "track_artist")),
        (_join_artists, "artist_id", ("artists", "artist_genre")),
    ):
        catalog = tables
        if is_staged:
            staged_parts = items if parts is items.frame else Staged(parts)
            parts = staged_parts.frame
            catalog = fetch_catalog(tables, table_names, staged_parts, key_column)
        parts = join_step(parts, catalog)
    return _aggregate_cards(parts, card_columns)


def sortable_credit_struct() -> Column:
    """Return a struct of a credit's artist and genres that sorts by descending popularity."""
    return credit_sort_key(expr(ARTIST_STRUCT_EXPR).alias("artist"), "genres")


def byline(credits_column: str) -> list[str]:
    """Return SQL expressions for ``artists`` and ``genres``, deduplicating genres in order.

    ``credits_column`` must be a sorted array of ``sortable_credit_struct`` values.
    """
    return [
        f"{credits_column}.artist AS artists",
        f"array_distinct(flatten({credits_column}.genres)) AS genres",
    ]


def collect_tracklist(name_column: str, preview_url_column: str) -> Column:
    """Aggregate rows with a ``track_id`` into an array sorted by number (nulls last), then id."""
    track = expr(
        f"struct(track_id, track_number, {name_column} AS name, {preview_url_column}, guests)"
    )
    sortable_track = struct(
        nulls_last_key("track_number").alias("place"), track.alias("track")
    )
    return collect_sorted(when(isnotnull("track_id"), sortable_track))["track"].alias(
        "tracks"
    )


def _union_with_missing_columns(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _select_titles(table: DataFrame, key: str, *field_exprs: str) -> DataFrame:
    date_columns = ["added_on"] if "added_on" in table.columns else []
    return table.selectExpr(
        key, f"struct(name, {', '.join(field_exprs)}) AS title", *date_columns
    )


def _join_albums(items: DataFrame, tables: Tables) -> DataFrame:
    """Return album title and credit rows, plus a ``track_id`` row per album track or single."""
    null_preview_expr = "CAST(NULL AS STRING) AS preview_url"
    titles = _select_titles(
        tables["albums"], "album_id", "release_date", "image_url", null_preview_expr
    )
    album_parts = _union_with_missing_columns(
        titles, tables["album_artist"], tables["album_track"]
    )
    is_album = col("kind") == ALBUM
    parts_by_item = album_parts.withColumnRenamed("album_id", "item_id")
    return _union_with_missing_columns(
        join_as_of_run_date(items.filter(is_album), parts_by_item, "item_id"),
        items.filter(~is_album).withColumn("track_id", col("item_id")),
    )


def _join_tracks(parts: DataFrame, tables: Tables) -> DataFrame:
    """Expand each track into title and credit rows. For singles, these become item-level rows."""
    single_fields = (
        "single_release_date AS release_date",
        "single_image_url AS image_url",
    )
    titles = _select_titles(tables["tracks"], "track_id", *single_fields, "preview_url")
    tracks = parts.filter("track_id IS NOT NULL").drop("title", "artist_id")
    track_parts = join_as_of_run_date(
        tracks, _union_with_missing_columns(titles, tables["track_artist"]), "track_id"
    )
    album_track_id = when(col("kind") == ALBUM, col("track_id"))
    return _union_with_missing_columns(
        parts.filter("track_id IS NULL"),
        track_parts.withColumn("track_id", album_track_id),
    )


def _join_artists(parts: DataFrame, tables: Tables) -> DataFrame:
    """Add artist name, popularity and genres to credits, dropping those with no matching artist.

    Album and album track titles pass through the join keyed by their own ids, because branching
    around it would make a lazy plan recompute the two upstream joins.
    """
    is_single_title = (col("kind") != ALBUM) & isnotnull("title")
    parts_to_join = parts.filter((col("kind") == ALBUM) | isnotnull("artist_id"))
    keyed_parts = parts_to_join.withColumn(
        "by_artist_id", coalesce("artist_id", "track_id", "item_id")
    )
    artists = attach_genres(tables)["artists"].withColumn("is_stored", lit(True))
    keyed_artists = artists.withColumnsRenamed(
        {"artist_id": "by_artist_id", "name": "artist_name"}
    )
    joined = skew_join(keyed_parts, keyed_artists, "by_artist_id", "left")
    is_valid_credit = (
        isnotnull("artist_id") & col("is_stored") & exists_as_of_run_date(joined)
    )
    enriched_parts = filter_genres_as_of_run_date(
        joined.filter(isnotnull("title") | is_valid_credit)
    )
    return _union_with_missing_columns(parts.filter(is_single_title), enriched_parts)


def _aggregate_cards(parts: DataFrame, card_columns: list[str]) -> DataFrame:
    """Aggregate parts into one row per item and per track, then into one row per card."""
    is_item_level = isnull("track_id")
    is_credit = isnotnull("artist_id")
    is_item_artist = F.max(is_item_level).over(
        Window.partitionBy(*ITEM_KEY, "artist_id")
    )
    item_and_track_rows = (
        parts.repartition(*ITEM_KEY)
        .withColumn("is_own", is_item_artist)
        .groupBy(*card_columns, "track_id", "track_number")
        .agg(
            F.max("title").alias("title"),
            F.max(when(is_credit, col("popularity"))).alias("popularity"),
            F.max(is_credit).alias("has_artist"),
            collect_sorted(
                when(is_credit & is_item_level, sortable_credit_struct())
            ).alias("credits"),
            collect_sorted(
                when(is_credit & ~col("is_own"), expr(ARTIST_STRUCT_EXPR))
            ).alias("guests"),
        )
        .filter("title IS NOT NULL AND has_artist")
    )
    heading = when(is_item_level, struct("title", "popularity", "credits"))
    cards = item_and_track_rows.groupBy(*card_columns).agg(
        first(heading, ignorenulls=True).alias("heading"),
        collect_tracklist("title.name", "title.preview_url"),
    )
    return cards.filter("heading IS NOT NULL").selectExpr(
        *card_columns,
        "heading.title.*",
        "heading.popularity",
        *byline("heading.credits"),
        "tracks",
    )
