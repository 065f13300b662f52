"""Build each run date's digest, email headers and delivery list."""

import html
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
)

from firstspin.functions.ordering import most_popular_first, collect_sorted
from firstspin.functions.releases import ALBUM, SINGLE
from firstspin.functions.text import joined
from firstspin.operators.assembly import build_nested_cards
from firstspin.operators.credits import ITEM_KEY, card_counts
from firstspin.operators.keys import union_rows
from firstspin.operators.ranking import top_per_group
from firstspin.operators.render import render_cards
from firstspin.runtime.staging import Staged
from firstspin.schemas import Tables

DEFAULT_TITLE = "New Releases"
DEFAULT_MAX_CARDS = 100


def build_digest(
    tables: Tables,
    card_index: DataFrame,
    title: str = DEFAULT_TITLE,
    max_cards: int = DEFAULT_MAX_CARDS,
) -> DataFrame:
    """Build one digest per date in ``card_index``: albums, then singles, most popular first.

    Each section is limited to ``max_cards``, with the rest counted in ``cards_omitted``. The limit
    is applied to the narrow index, so only the selected cards are built and rendered. The index is
    read twice, so staging it is recommended.
    """
    order = most_popular_first("item_id")
    top_items = top_per_group(card_index, ["run_date", "kind"], order, max_cards)
    staged_items = Staged(top_items.select("run_date", *ITEM_KEY, "rank"))
    sections = collect_digest_cards(render_item_cards(tables, staged_items), "run_date")
    # Both sides are already partitioned by date, so a broadcast would only add an exchange.
    return sections.join(
        card_counts(card_index).hint("shuffle_hash"), "run_date"
    ).select(
        "run_date",
        array_join("albums.item_id", ",").alias("album_ids"),
        array_join("singles.item_id", ",").alias("single_ids"),
        "album_cards",
        "single_cards",
        expr(
            "album_cards + single_cards - size(albums) - size(singles) AS cards_omitted"
        ),
        digest_html(title),
    )


def render_item_cards(tables: Tables, items: Staged) -> DataFrame:
    """Add card ``html`` to ``items``, identified by ``kind``, ``item_id`` and ``run_date``."""
    return render_cards(build_nested_cards(tables, items), *items.frame.columns)


def collect_digest_cards(
    cards: DataFrame, digest_key: str, *extra_aggs: Column
) -> DataFrame:
    """Collect ``albums`` and ``singles`` in ``rank`` order per digest, along with ``extra_aggs``."""
    sections = _collect_cards_for_kind(ALBUM).alias("albums"), _collect_cards_for_kind(
        SINGLE
    ).alias("singles")
    return cards.groupBy(digest_key).agg(*sections, *extra_aggs)


def digest_html(title: str) -> Column:
    """Render a ``collect_digest_cards`` row as an HTML page, omitting empty sections."""
    return joined(
        f"<html><head></head><body><h1>{html.escape(title, quote=False)}</h1>",
        _render_section("Albums", col("albums")),
        _render_section("Singles", col("singles")),
        "</body></html>",
    ).alias("html")


def _collect_cards_for_kind(kind: str) -> Column:
    return collect_sorted(when(col("kind") == kind, struct("rank", "item_id", "html")))


def _render_section(heading: str, cards: Column) -> Column:
    content = joined(f"<h2><u>{heading}</u></h2>", array_join(cards["html"], ""))
    return when(size(cards) > 0, content)


def add_message_headers(digests: DataFrame, sender: str, subject: str) -> DataFrame:
    """Add email header columns. Messages are addressed to the sender to keep recipients hidden."""
    headers = {"subject": subject, "from_address": sender, "to_address": sender}
    return digests.withColumns({name: lit(value) for name, value in headers.items()})


def delivery_list(
    run_dates: Collection[date], recipients: DataFrame, sender: str
) -> DataFrame:
    """Return one delivery per run date for the sender and each recipient with a non-null address."""
    recipient_addresses = recipients.selectExpr("email_address AS address").filter(
        "address IS NOT NULL"
    )
    sender_address = recipients.sparkSession.sql(
        "SELECT :sender AS address", {"sender": sender}
    )
    dates = array(*map(lit, run_dates)).cast("array<date>")
    return union_rows(sender_address, recipient_addresses).select(
        explode(dates).alias("run_date"), "address"
    )
