"""Render cards as HTML."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, transform, when

from firstspin.functions.html import (
    cover_image,
    wrap_in_tag,
    escape,
    preview_link,
    track_line,
)
from firstspin.functions.releases import ALBUM
from firstspin.functions.text import joined, format_labelled_list

# Width and height of the square cover images.
ALBUM_COVER_PIXELS = 300
SINGLE_COVER_PIXELS = 200


def _render_card(cover_pixels: int | Column, title: Column, *body: Column) -> Column:
    return joined(
        "<table><tr><td>",
        cover_image(col("image_url"), cover_pixels),
        "</td><td><h2>",
        title,
        "</h2>",
        wrap_in_tag("h3", escape(format_labelled_list("by ", col("artists.name")))),
        *body,
        wrap_in_tag("h3", escape(format_labelled_list("Genres: ", col("genres")))),
        "<h3>Released: ",
        escape(col("release_date")),
        "</h3></td></tr></table>",
    ).alias("html")


def _render_track_lines() -> Column:
    return array_join(transform("tracks", track_line), "")


def _render_linked_title() -> Column:
    return preview_link(col("name"), col("preview_url"))


def render_album_cards(cards: DataFrame) -> DataFrame:
    """Return ``album_id`` and ``html`` with cover, title, byline, tracks, genres and release date."""
    html = _render_card(ALBUM_COVER_PIXELS, escape(col("name")), _render_track_lines())
    return cards.select("album_id", html)


def render_single_cards(cards: DataFrame) -> DataFrame:
    """Return ``track_id`` and ``html`` with cover, linked title, byline, genres and release date."""
    return cards.select(
        "track_id", _render_card(SINGLE_COVER_PIXELS, _render_linked_title())
    )


def render_cards(cards: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the rendered ``html`` for nested album and single cards.

    Both kinds share one template, since albums have no preview and singles have no track list.
    """
    pixels = when(col("kind") == ALBUM, ALBUM_COVER_PIXELS).otherwise(
        SINGLE_COVER_PIXELS
    )
    return cards.select(
        *passthrough_cols,
        _render_card(pixels, _render_linked_title(), _render_track_lines()),
    )
