"""Build and reshape cards: one nested row per album or single, with all of its display fields.

Each array collected here is bounded by the size of one item's credits or track list. Nothing is
collected per artist, genre or date beyond what a card displays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from firstspin.functions.ordering import collect_sorted
from firstspin.functions.releases import ALBUM, SINGLE
from firstspin.functions.text import join_with_commas, joined, format_labelled_list
from firstspin.operators.assembly import (
    ARTIST_STRUCT_EXPR,
    byline,
    build_nested_cards,
    sortable_credit_struct,
    collect_tracklist,
)
from firstspin.operators.credits import ITEM_KEY, RunDates, get_dated_items
from firstspin.runtime.staging import Staged
from firstspin.schemas import Tables

_DETAIL_COLUMNS = ("release_date", "image_url", "popularity", "artists", "genres")
_ARTIST_COLUMNS = ("artist_id", "artist_name", "popularity", "genres")


def aggregate_credits(credits: DataFrame, *key_columns: str) -> DataFrame:
    """Aggregate credits and their genres into one row per item, grouped by ``key_columns``.

    ``artists`` is sorted by descending popularity and ``popularity`` is the maximum. ``genres``
    follows artist order and is deduplicated, keeping the first occurrence.
    """
    detail_columns = [
        name for name in credits.columns if name not in (*key_columns, *_ARTIST_COLUMNS)
    ]
    aggregated = credits.groupBy(*key_columns).agg(
        *(any_value(name).alias(name) for name in detail_columns),
        F.max("popularity").alias("popularity"),
        collect_sorted(sortable_credit_struct()).alias("credits"),
    )
    return aggregated.selectExpr(
        *key_columns, *detail_columns, "popularity", *byline("credits")
    )


def track_artist_lists(track_credits: DataFrame) -> DataFrame:
    """Collect each album track's ``artists`` and the featured subset, ``guests``, sorted by id."""
    track_columns = [
        "track_id",
        "album_id",
        "track_number",
        "track_name",
        "preview_url",
    ]
    return track_credits.groupBy(*track_columns).agg(
        collect_sorted(expr(ARTIST_STRUCT_EXPR)).alias("artists"),
        collect_sorted(when(col("featured"), expr(ARTIST_STRUCT_EXPR))).alias("guests"),
    )


def album_tracklists(track_rows: DataFrame) -> DataFrame:
    """Collect each album's ``tracks``, sorted by track number (nulls last), then id."""
    return track_rows.groupBy("album_id").agg(
        collect_tracklist("track_name", "preview_url")
    )


def album_cards(tables: Tables, run_dates: RunDates = None) -> DataFrame:
    """Build one card per album with an artist in the catalog.

    Cards contain ordered ``artists``, ``genres`` and ``tracks``. A track's ``guests`` are its
    artists who are not credited on the album itself.
    """
    return _build_cards_for_kind(ALBUM, tables, run_dates).selectExpr(
        "item_id AS album_id", "run_date", "name", *_DETAIL_COLUMNS, "tracks"
    )


def single_cards(tables: Tables, run_dates: RunDates = None) -> DataFrame:
    """Build one card per single with a catalog artist, with ordered ``artists`` and ``genres``."""
    return _build_cards_for_kind(SINGLE, tables, run_dates).selectExpr(
        "item_id AS track_id", "run_date", "name", "preview_url", *_DETAIL_COLUMNS
    )


def _build_cards_for_kind(kind: str, tables: Tables, run_dates: RunDates) -> DataFrame:
    items = get_dated_items(tables, run_dates).filter(col("kind") == kind)
    items = items.select(*ITEM_KEY, "run_date")
    return build_nested_cards(tables, items if run_dates is None else Staged(items))


def explode_cards(cards: DataFrame) -> DataFrame:
    """Explode the arrays of nested cards into one row per element, with a 1-based ``pos``.

    ``list_name`` is ``artists``, ``genres``, ``tracks`` or ``guests``. ``track_pos`` is the position
    of the parent track for guests, and 0 otherwise.
    """

    def build_list_struct(
        list_name: str, ids: Column, names: Column, track_pos: Column | int = 0
    ) -> Column:
        return struct(
            lit(list_name).alias("list_name"),
            lit(track_pos).cast("bigint").alias("track_pos"),
            ids.alias("ids"),
            names.alias("names"),
        )

    def build_guest_list(track: Column, index: Column) -> Column:
        return build_list_struct(
            "guests", track["guests"]["artist_id"], track["guests"]["name"], index + 1
        )

    item_lists = array(
        build_list_struct("artists", col("artists.artist_id"), col("artists.name")),
        build_list_struct("genres", col("genres"), col("genres")),
        build_list_struct("tracks", col("tracks.track_id"), col("tracks.name")),
    )
    card_key = ["kind", "item_id", "run_date"]
    lists = cards.select(
        *card_key, inline(concat(item_lists, transform("tracks", build_guest_list)))
    )
    list_key = [*card_key, "list_name", "track_pos"]
    return lists.select(*list_key, posexplode(arrays_zip("ids", "names"))).selectExpr(
        *list_key, "pos + 1L AS pos", "col.ids AS element_id", "col.names AS name"
    )


def flatten_cards(cards: DataFrame) -> DataFrame:
    """Format the arrays of album or single cards as plain text, with one line per track."""

    def format_track(track: Column) -> Column:
        guests = format_labelled_list(" ft. ", track["guests"]["name"])
        return joined(track["track_number"].cast("string"), ". ", track["name"], guests)

    flattened_columns = {
        "artists": join_with_commas("artists.name"),
        "genres": join_with_commas("genres"),
    }
    if "tracks" in cards.columns:
        flattened_columns["track_count"] = size("tracks").cast("bigint")
        flattened_columns["tracks"] = array_join(
            transform("tracks", format_track), "\n"
        )
    passthrough_columns = [
        name for name in cards.columns if name not in flattened_columns
    ]
    return cards.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in flattened_columns.items()),
    )
