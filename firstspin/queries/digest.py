"""Queries that render cards, build digests and queue them in a scratch outbox."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, lit

from firstspin.functions import html
from firstspin.operators import cards, credits, digest, render
from firstspin.operators.credits import ITEM_KEY
from firstspin.operators.keys import mark_stored, union_rows
from firstspin.plans.announce import announce, stage_card_index
from firstspin.plans.daily import run_daily, run_daily_from_json
from firstspin.queries.shared_sql import (
    CARD_CTES,
    ITEMS_CTE,
    CANDIDATE_CTES,
    RUN_DATE_LITERAL,
)
from firstspin.queries.trial import (
    MAILING,
    RUN_DATE,
    create_scratch_catalog,
    create_scratch_outbox,
)
from firstspin.runtime.staging import new_scratch_path
from firstspin.schemas import CATALOG
from firstspin.sources import tables as stores
from firstspin.sources.json_lines import land_lines
from firstspin.sources.tables import read_table, read_tables, table_path

RAW_RUN_DATES = (date(2024, 1, 24), date(2024, 1, 25), date(2024, 1, 26))


def _html_escape_sql(value: str) -> str:
    """Build a SQL expression that HTML-escapes ``value``."""
    return (
        f"replace(replace(replace(replace(replace({value}, '&', '&amp;'), '<', '&lt;'), "
        "'>', '&gt;'), '\"', '&quot;'), '''', '&#39;')"
    )


def _preview_link_sql(title: str) -> str:
    """Build a SQL expression that links ``title`` to the row's ``preview_url``, if set."""
    link = f"concat('<a href=''', {_html_escape_sql('preview_url')}, '''>', {_html_escape_sql(title)}, '</a>')"
    return f"if(preview_url != '', {link}, concat({_html_escape_sql(title)}))"


_RENDERED_CTE = f"""{CARD_CTES}, rendered_lines AS (
    SELECT album_id, track_id, track_pos,
           concat('<h4>', track_number, '. ', {_preview_link_sql("track_name")},
                  ' ft. ' || {_html_escape_sql("guests")}, '</h4>') AS html
    FROM track_lines
), card_parts AS (
    SELECT 'album' AS kind, album_id AS item_id, image_url, 300 AS pixels, release_date,
           {_html_escape_sql("name")} AS title, string_agg(html, '' ORDER BY track_pos) AS body
    FROM albums LEFT JOIN rendered_lines USING (album_id) GROUP BY ALL
    UNION ALL
    SELECT 'single', track_id, single_image_url, 200, single_release_date, {_preview_link_sql("name")}, ''
    FROM tracks
), rendered AS (
    SELECT kind, item_id, concat(
        '<table><tr><td>',
        '<img src=''' || {_html_escape_sql("image_url")}
            || ''' width=''' || pixels || ''' height=''' || pixels || '''>',
        '</td><td><h2>', title, '</h2><h3>by ', {_html_escape_sql("artists")}, '</h3>', body,
        '<h3>Genres: ' || {_html_escape_sql("genres")} || '</h3>',
        '<h3>Released: ', {_html_escape_sql("release_date")}, '</h3></td></tr></table>') AS html
    FROM cards JOIN card_parts USING (kind, item_id)
)"""

_ADDRESSES_CTE = f"""addresses AS (
    SELECT email_address AS address FROM recipients WHERE email_address IS NOT NULL
    UNION ALL SELECT '{MAILING.sender}'
)"""


def render_album_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each album card as escaped HTML."""
    return render.render_album_cards(cards.album_cards(read_tables(spark, data_dir)))


RENDER_ALBUM_CARDS_SQL = f"""
WITH {_RENDERED_CTE} SELECT item_id AS album_id, html FROM rendered WHERE kind = 'album'
"""


def render_single_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each single's card as escaped HTML."""
    return render.render_single_cards(cards.single_cards(read_tables(spark, data_dir)))


RENDER_SINGLE_CARDS_SQL = f"""
WITH {_RENDERED_CTE} SELECT item_id AS track_id, html FROM rendered WHERE kind = 'single'
"""


def preview_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each track title as HTML, linked to its preview URL if it has one."""
    title = html.preview_link(col("name"), col("preview_url"))
    return read_tables(spark, data_dir)["tracks"].select(
        "track_id", title.alias("html")
    )


PREVIEW_LINK_SQL = f"SELECT track_id, {_preview_link_sql('name')} AS html FROM tracks"


def track_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each track list entry on the album cards as HTML."""
    albums = cards.album_cards(read_tables(spark, data_dir))
    tracks = albums.select("album_id", explode("tracks").alias("track"))
    line = html.track_line(col("track"))
    return tracks.select("album_id", "track.track_id", line.alias("html"))


TRACK_LINE_SQL = f"""
WITH {_RENDERED_CTE}
SELECT album_id, track_id, html
FROM rendered_lines SEMI JOIN cards ON kind = 'album' AND item_id = album_id
"""


def build_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the HTML digest for each date, limited to 100 albums and 100 singles."""
    tables = read_tables(spark, data_dir)
    return digest.build_digest(tables, stage_card_index(tables)).drop(
        "album_cards", "single_cards"
    )


BUILD_DIGEST_SQL = f"""
WITH {_RENDERED_CTE}, sections AS (
    SELECT run_date, kind, string_agg(item_id, ',' ORDER BY rank) AS ids,
           if(kind = 'album', '<h2><u>Albums</u></h2>', '<h2><u>Singles</u></h2>')
               || string_agg(html, '' ORDER BY rank) AS section
    FROM ranked JOIN rendered USING (kind, item_id) WHERE rank <= 100 GROUP BY run_date, kind
)
SELECT run_date, max(if(kind = 'album', ids, '')) AS album_ids,
       max(if(kind = 'single', ids, '')) AS single_ids, cards_omitted,
       '<html><head></head><body><h1>New Releases</h1>' || string_agg(section, '' ORDER BY kind)
           || '</body></html>' AS html
FROM sections JOIN card_counts USING (run_date) GROUP BY run_date, cards_omitted
"""


def has_new_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which digest sections are present for each date with at least one card."""
    counts = credits.card_counts(credits.build_card_index(read_tables(spark, data_dir)))
    return credits.add_release_flags(counts).drop("album_cards", "single_cards")


HAS_NEW_RELEASES_SQL = f"""
WITH {ITEMS_CTE}
SELECT run_date, album_cards > 0 AS has_albums, single_cards > 0 AS has_singles,
       has_albums OR has_singles AS should_send
FROM card_counts
"""


def send_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether to send a digest on each date in the catalog's date range."""
    return credits.send_calendar(read_tables(spark, data_dir))


SEND_CALENDAR_SQL = f"""
WITH {ITEMS_CTE}, days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM items
)
SELECT run_date, count(*) FILTER (kind = 'album') AS album_cards,
       count(*) FILTER (kind = 'single') AS single_cards, album_cards > 0 AS has_albums,
       single_cards > 0 AS has_singles, has_albums OR has_singles AS should_send
FROM days LEFT JOIN ranked USING (run_date) GROUP BY run_date
"""


def scan_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the digest subscribers, raising an error if the table is missing."""
    return stores.scan_recipients(spark, table_path(data_dir, "recipients"))


SCAN_RECIPIENTS_SQL = "SELECT email_address, name FROM recipients"


def delivery_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run date's delivery addresses: the sender and all subscribers."""
    return digest.delivery_list(
        [RUN_DATE], scan_recipients(spark, data_dir), MAILING.sender
    )


DELIVERY_LIST_SQL = f"WITH {_ADDRESSES_CTE} SELECT {RUN_DATE_LITERAL} AS run_date, address FROM addresses"


def send_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the run date's digest and return each delivery with its message headers."""
    outbox = create_scratch_outbox(spark)
    announce(
        read_tables(spark, data_dir),
        scan_recipients(spark, data_dir),
        outbox,
        MAILING,
        RUN_DATE,
    )
    return outbox.envelopes().drop("cards_omitted")


SEND_DIGEST_SQL = f"""
WITH {ITEMS_CTE}
SELECT run_date, address, 'New Releases' AS subject, '{MAILING.sender}' AS from_address,
       from_address AS to_address, album_cards, single_cards
FROM card_counts JOIN ({DELIVERY_LIST_SQL}) USING (run_date)
"""


def rebuild_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the outbox for all dates, requeue the run date and return summary counts."""
    tables = read_tables(spark, data_dir)
    recipients = scan_recipients(spark, data_dir)
    outbox = create_scratch_outbox(spark)
    announce(tables, recipients, outbox, MAILING)
    announce(tables, recipients, outbox, MAILING, RUN_DATE)
    return outbox.summary()


REBUILD_OUTBOX_SQL = f"""
WITH {ITEMS_CTE}, {_ADDRESSES_CTE}
SELECT run_date, 1::BIGINT AS messages, (SELECT count(*) FROM addresses) AS deliveries,
       least(album_cards, 100) + least(single_cards, 100) AS cards_shown, cards_omitted
FROM card_counts
"""


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and announce the run date. Return its ranked cards, flagging inserts as ``added``."""
    report = run_daily(
        spark,
        RUN_DATE,
        landing=data_dir,
        catalog=create_scratch_catalog(spark, data_dir).root,
        recipients=table_path(data_dir, "recipients"),
        outbox=new_scratch_path(spark, "outbox"),
        mailing=MAILING,
    )
    existing_items = credits.get_dated_items(read_tables(spark, data_dir), RUN_DATE)
    return mark_stored(
        credits.rank_releases(report.cards), existing_items, ITEM_KEY
    ).selectExpr("kind", "item_id", "popularity", "rank", "NOT is_stored AS added")


# Catalog tables after ingestion. Pre-existing rows have a null ``added_on``.
INGESTED_CTE = ", ".join(
    f"""ingested_{name} AS (
        SELECT *, NULL::DATE AS added_on FROM {name} UNION ALL BY NAME
        SELECT * FROM offered_{name} ANTI JOIN {name} USING ({", ".join(table.key)}))"""
    for name, table in CATALOG.items()
)

ANNOUNCED_CTE = f"""{CANDIDATE_CTES}, {INGESTED_CTE}, announced AS (
    SELECT run_date, kind, item_id, added, max(popularity) AS popularity, count(*) AS artist_count
    FROM (SELECT collection_date AS run_date, 'album' AS kind, album_id AS item_id, artist_id,
                 item.added_on IS NOT NULL AS added, link.added_on AS linked_on
          FROM ingested_albums item JOIN ingested_album_artist link USING (album_id)
          UNION ALL
          SELECT single_collection_date, 'single', track_id, artist_id,
                 item.added_on IS NOT NULL, link.added_on
          FROM ingested_tracks item JOIN ingested_track_artist link USING (track_id))
    JOIN ingested_artists USING (artist_id)
    WHERE run_date IN (SELECT collection_date FROM release_pages)
      AND greatest(run_date, linked_on, added_on) = run_date
    GROUP BY run_date, kind, item_id, added
)"""

DAILY_RUN_SQL = f"""
WITH poll AS (SELECT * FROM release_pages WHERE collection_date = {RUN_DATE_LITERAL}),
release_pages AS (SELECT * FROM poll), {ANNOUNCED_CTE}
SELECT kind, item_id, popularity,
       row_number() OVER (PARTITION BY kind ORDER BY popularity DESC, item_id) AS rank, added
FROM announced
"""


def daily_run_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily batches from raw JSON, writing each day's landing files before its run.

    The last batch also includes all later records. Returns every announced item with its rank.
    """
    lines = read_table(spark, data_dir, "landed_lines")
    catalog = create_scratch_catalog(spark, data_dir)
    scratch_names = "files", "state", "quarantine", "outbox"
    paths = {name: new_scratch_path(spark, name) for name in scratch_names}
    paths |= {"catalog": catalog.root, "recipients": table_path(data_dir, "recipients")}
    first, *_, last = map(lit, RAW_RUN_DATES)
    batch_date = least(greatest(col("landed_at").cast("date"), first), last)
    card_dfs = []
    for run_date in RAW_RUN_DATES:
        land_lines(
            lines.filter(batch_date == run_date), paths["files"], join_lines=True
        )
        card_dfs.append(
            run_daily_from_json(spark, run_date, mailing=MAILING, **paths).cards
        )
    names = credits.get_dated_items(catalog.tables(), RAW_RUN_DATES).select(
        *ITEM_KEY, "name"
    )
    ranked = credits.rank_releases(union_rows(*card_dfs)).join(names, ITEM_KEY)
    return ranked.select("run_date", "kind", "item_id", "name", "popularity", "rank")
