"""Integrity checks for problems left by interrupted runs, as catalog keys are not enforced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    expr,
    lit,
    when,
)

from firstspin.functions.text import has_text
from firstspin.operators.credits import ITEM_KEY, get_dated_items, item_links
from firstspin.operators.joins import skew_join
from firstspin.operators.keys import union_rows
from firstspin.schemas import CATALOG, PARENT_TABLE, Tables


def audit_catalog_keys(tables: Tables) -> DataFrame:
    """Count total rows, duplicate-key rows and null-key rows for each table.

    The last two are zero unless two ingests ran concurrently or rows were loaded externally.
    """

    def audit_table(name: str) -> DataFrame:
        key = CATALOG[name].key
        has_null = " OR ".join(f"{column} IS NULL" for column in key)
        key_counts = tables[name].groupBy(*key).agg(count("*").alias("copies"))
        return key_counts.selectExpr(
            f"'{name}' AS table_name",
            "sum(copies) AS row_count",
            "sum(copies - 1) AS repeated_keys",
            f"sum(if({has_null}, copies, 0)) AS null_keys",
        )

    return union_rows(*map(audit_table, CATALOG)).fillna(0)


def compute_table_checksums(tables: Tables) -> DataFrame:
    """Return each non-empty table's row count and the sum of the CRC-32s of its rows as strings.

    Both are independent of file layout, so they can verify that a rewrite preserved the data.
    """

    def compute_row_checksums(name: str) -> DataFrame:
        columns = CATALOG[name].schema.names
        values = (
            coalesce(col(column).cast("string"), lit("<null>")) for column in columns
        )
        crc = crc32(concat_ws("|", *values)).alias("crc")
        return tables[name].select(lit(name).alias("table_name"), crc)

    by_table = union_rows(*map(compute_row_checksums, CATALOG)).groupBy("table_name")
    return by_table.agg(count("*").alias("row_count"), F.sum("crc").alias("checksum"))


def catalog_orphans(tables: Tables) -> DataFrame:
    """Return one row for each foreign key violation in the link tables."""

    def find_orphans(name: str, column: str) -> DataFrame:
        (other_key,) = set(CATALOG[name].key) - {column}
        parents = tables[PARENT_TABLE[column]].select(column)
        return skew_join(tables[name], parents, column, "left_anti").select(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("missing_id"),
            col(other_key).alias("other_key"),
        )

    link_tables = [name for name in CATALOG if name not in PARENT_TABLE.values()]
    foreign_keys = [
        (name, column)
        for name in link_tables
        for column in CATALOG[name].key
        if column in PARENT_TABLE
    ]
    return union_rows(*(find_orphans(name, column) for name, column in foreign_keys))


def unannounced_items(tables: Tables) -> DataFrame:
    """Return albums and singles omitted from digests because none of their artists is stored."""
    stored_artists = tables["artists"].select("artist_id", lit(True).alias("is_stored"))
    link_stats = (
        skew_join(item_links(tables), stored_artists, "artist_id", "left")
        .groupBy(*ITEM_KEY)
        .agg(count("*").alias("links"), F.max("is_stored").alias("has_artist"))
    )
    return (
        get_dated_items(tables)
        .join(link_stats, ITEM_KEY, "left")
        .filter("has_artist IS NULL")
        .selectExpr(
            "kind",
            "item_id",
            "name",
            "run_date AS collection_date",
            "coalesce(links, 0) AS links",
            "if(links IS NULL, 'no_link', 'artists_missing') AS reason",
        )
    )


def tracklist_audit(tables: Tables) -> DataFrame:
    """Count track number gaps and duplicates, missing tracks and playable previews per album."""
    tracks = tables["tracks"].select(
        "track_id", has_text("preview_url").alias("is_playable")
    )
    album_stats = (
        skew_join(tables["album_track"], tracks, "track_id", "left")
        .withColumn("number", when(col("track_number") >= 1, col("track_number")))
        .groupBy("album_id")
        .agg(
            count("*").alias("links"),
            expr("count_if(number IS NULL) AS unnumbered"),
            expr("count(number) - count(DISTINCT number) AS repeated_numbers"),
            expr("max(number) - count(DISTINCT number) AS missing_numbers"),
            expr("count_if(is_playable IS NULL) AS missing_tracks"),
            count_if("is_playable").alias("playable"),
        )
    )
    issue_count = expr(
        "unnumbered + repeated_numbers + missing_numbers + missing_tracks"
    )
    audited = (
        tables["albums"]
        .select("album_id")
        .join(album_stats, "album_id", "left")
        .fillna(0)
    )
    return audited.withColumn("complete", (col("links") > 0) & (issue_count == 0))
