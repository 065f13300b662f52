"""HTML fragments for the digest. All data values are passed through ``escape``."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, replace, when

from firstspin.functions.text import has_text, joined, format_labelled_list

# HTML special characters. The ampersand must come first to avoid double-escaping entities.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def escape(value: Column) -> Column:
    """Escape text for HTML content and quoted attributes. Nulls are preserved."""
    for character, entity in ENTITIES.items():
        value = replace(value, lit(character), lit(entity))
    return value


def wrap_in_tag(tag: str, content: Column) -> Column:
    """Wrap ``content`` in a tag. Null content returns null, so the element is omitted."""
    return concat(lit(f"<{tag}>"), content, lit(f"</{tag}>"))


def cover_image(url: Column, pixels: int | Column) -> Column:
    """Render a square image tag, or return null if the URL is null."""
    size_attrs = format_string("' width='%1$s' height='%1$s'>", lit(pixels))
    return concat(lit("<img src='"), escape(url), size_attrs)


def preview_link(title: Column, url: Column) -> Column:
    """Render the title as an audio preview link, or as plain text if the URL is null or empty."""
    text = joined(escape(title))
    link = joined("<a href='", escape(url), "'>", text, "</a>")
    return when(has_text(url), link).otherwise(text)


def track_line(track: Column) -> Column:
    """Render one track of an album card: number, linked title and featured artists."""
    return joined(
        "<h4>",
        track["track_number"].cast("string"),
        ". ",
        preview_link(track["name"], track["preview_url"]),
        escape(format_labelled_list(" ft. ", track["guests"]["name"])),
        "</h4>",
    )
