"""Append new records from landed polls to the seven catalog tables.

``landing`` holds ``release_pages``, ``track_pages`` and ``artist_profiles``. The seven appends are
not one transaction. Each table is therefore deduplicated against its own keys only, which makes
ingestion idempotent: a rerun completes an interrupted run and otherwise adds nothing.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, when

from firstspin.operators import normalize
from firstspin.operators.feed import (
    limit_feed,
    scan_artist_profiles,
    scan_release_feed,
    scan_release_tracks,
    sightings,
    with_collection_date,
)
from firstspin.operators.joins import KeyScanFilter
from firstspin.operators.keys import first_per_key, mark_stored, new_rows, union_rows
from firstspin.operators.skimming import Dates, LazyTables, fetch, skim
from firstspin.runtime.concurrency import map_concurrently, run_concurrently
from firstspin.runtime.staging import Staged, stage, staging_scope
from firstspin.schemas import CATALOG, Tables
from firstspin.sources.catalog import Catalog, Layout, row_counts

# Candidate row builders by table. Album tables use release sightings; track tables use track lists.
_ALBUM_CANDIDATE_BUILDERS = {
    "albums": normalize.offered_albums,
    "album_artist": normalize.offered_album_artists,
}
_TRACK_CANDIDATE_BUILDERS = {
    "tracks": normalize.offered_tracks,
    "track_artist": normalize.offered_track_artists,
    "album_track": normalize.offered_album_tracks,
}

# A batch is mostly random ids and links, which the default codec compresses poorly.
_stage_compressed = partial(Staged, codec="zstd")


@dataclass(frozen=True)
class IngestReport:
    """Counts of distinct candidate keys and appended rows for each table."""

    keys_offered: dict[str, int]
    rows_added: dict[str, int]


@dataclass(frozen=True)
class Delta:
    """New rows for each table from a batch of polls, with their poll date in ``added_on``.

    ``mentions`` holds the artists credited in those polls, with date, feed position and name.
    ``dealt`` names the tables whose rows are already bucketed, with one file per bucket.
    """

    tables: dict[str, Staged]
    mentions: DataFrame
    dealt: tuple[str, ...] = ()

    def append_to(self, catalog: Catalog) -> IngestReport:
        """Append the new rows to the seven tables in order, parent tables first."""
        added = {
            name: rows.frame if rows.row_count else None
            for name, rows in self.tables.items()
        }
        catalog.append_all(added, self.dealt)
        return IngestReport(
            keys_offered={
                name: rows.metrics["offered"] for name, rows in self.tables.items()
            },
            rows_added={name: rows.row_count for name, rows in self.tables.items()},
        )

    def preview(self, existing: Tables) -> Tables:
        """Return a view of the catalog after the append. Existing rows have a null ``added_on``."""

        def read_table(
            name: str, key_filter: KeyScanFilter | None, dates: Dates
        ) -> DataFrame:
            added = self.tables[name].frame.drop("is_stored")
            return skim(existing, name, key_filter, dates).unionByName(
                added, allowMissingColumns=True
            )

        return LazyTables(CATALOG, read_table)


def collected_on(landing: Tables, run_date: date) -> Tables:
    """Treat all polls as one poll dated ``run_date``, so missed days end up in a single digest."""
    return {
        "release_pages": with_collection_date(landing["release_pages"], run_date),
        "track_pages": landing["track_pages"],
        "artist_profiles": with_collection_date(landing["artist_profiles"], run_date),
    }


def compute_delta(
    landing: Tables,
    existing: Tables,
    limit: int | None = None,
    layout: Layout | None = None,
) -> Delta:
    """Compute the new rows from the landed polls without writing to the catalog.

    If ``limit`` is set, only the first ``limit`` entries of each poll's feed are considered.
    """
    feed = scan_release_feed(landing["release_pages"].drop("landed_at"))
    sightings_df = sightings(feed if limit is None else limit_feed(feed, limit))
    return compute_sightings_delta(sightings_df, landing, existing, layout=layout)


def compute_sightings_delta(
    sightings_df: DataFrame,
    lookups: Tables,
    existing: Tables,
    collected_on: date | None = None,
    earlier_credits: DataFrame | None = None,
    layout: Layout | None = None,
) -> Delta:
    """Compute the new rows from release sightings, ``track_pages`` and ``artist_profiles``.

    Scans of the lookup and existing tables are pruned to the batch's keys. ``collected_on``
    overrides the poll date of new albums and singles. ``earlier_credits`` are also joined to the
    artist profiles. Given the ``layout`` of the existing tables, a large batch of tracks needs only
    one shuffle to be deduplicated, compared with existing keys and later appended.
    """
    spark = sightings_df.sparkSession
    releases = _stage_compressed(sightings_df)
    release_filter = KeyScanFilter(releases, "release_id")

    def stage_new_rows(name: str, df: DataFrame, key_filter: KeyScanFilter) -> Staged:
        key = CATALOG[name].key
        flagged = mark_stored(df, fetch(existing, name, key[0], key_filter), key)
        return _stage_compressed(flagged, keep="NOT is_stored", offered=count("*"))

    def stage_table_delta(
        name: str, df: DataFrame, key_filter: KeyScanFilter
    ) -> Staged:
        table = CATALOG[name]
        candidates = df.select(*table.schema.names, "added_on")
        for column in table.partition_by if collected_on else ():
            candidates = candidates.withColumn(
                column, when(col(column).isNotNull(), collected_on)
            )
        return stage_new_rows(name, candidates, key_filter)

    def compute_album_delta(name: str) -> Staged:
        return stage_table_delta(
            name, _ALBUM_CANDIDATE_BUILDERS[name](releases.frame), release_filter
        )

    def stage_release_tracks() -> Staged:
        pages = fetch(lookups, "track_pages", "release_id", release_filter)
        return _stage_compressed(
            normalize.attach_tracks(releases.frame, scan_release_tracks(pages))
        )

    album_deltas, tracks = run_concurrently(
        spark,
        lambda: map_concurrently(spark, compute_album_delta, _ALBUM_CANDIDATE_BUILDERS),
        stage_release_tracks,
    )

    def compute_track_deltas() -> tuple[tuple[str, ...], dict[str, Staged]]:
        track_filter = KeyScanFilter(tracks, "track_id")
        should_bucket = (
            layout
            and not track_filter.is_selective
            and _is_evenly_distributed(tracks, layout.buckets)
        )

        def compute_table_delta(name: str) -> Staged:
            candidates = _TRACK_CANDIDATE_BUILDERS[name](
                tracks.frame, layout.buckets_of(name) if should_bucket else None
            )
            return stage_table_delta(
                name,
                candidates,
                release_filter if name == "album_track" else track_filter,
            )

        return (
            tuple(_TRACK_CANDIDATE_BUILDERS) if should_bucket else ()
        ), map_concurrently(spark, compute_table_delta, _TRACK_CANDIDATE_BUILDERS)

    def stage_new_artists(mentions: DataFrame, artist_filter: KeyScanFilter) -> Staged:
        first_mentions = first_per_key(
            mentions, ["artist_id"], ["collection_date", "feed_pos"]
        )
        new_artists = stage_new_rows("artists", first_mentions, artist_filter)
        enriched = normalize.deduplicate_artists(with_profiles(new_artists, lookups))
        return _stage_compressed(enriched, offered=lit(new_artists.metrics["offered"]))

    def stage_new_genres(
        staged_mentions: Staged, artist_filter: KeyScanFilter
    ) -> Staged:
        profiles = _fetch_artist_lookups(
            lookups, artist_filter, staged_mentions.metrics["polls"]
        )
        genre_lists = normalize.credited_genre_lists(staged_mentions.frame, profiles)
        return stage_table_delta(
            "artist_genre", normalize.distinct_artist_genres(genre_lists), artist_filter
        )

    def compute_artist_deltas() -> tuple[DataFrame, dict[str, Staged]]:
        columns = "artist_id", "collection_date", "feed_pos", "name"
        mentions = normalize.artist_mentions(releases.frame, tracks.frame).select(
            *columns
        )
        if earlier_credits is not None:
            mentions = union_rows(mentions, earlier_credits)
        staged_mentions = _stage_compressed(
            mentions, polls=collect_set("collection_date")
        )
        artist_filter = KeyScanFilter(staged_mentions, "artist_id")
        deltas = run_concurrently(
            spark,
            lambda: stage_new_artists(staged_mentions.frame, artist_filter),
            lambda: stage_new_genres(staged_mentions, artist_filter),
        )
        return staged_mentions.frame, dict(zip(["artists", "artist_genre"], deltas))

    (mentions, artist_deltas), (bucketed_tables, track_deltas) = run_concurrently(
        spark, compute_artist_deltas, compute_track_deltas
    )
    deltas = album_deltas | artist_deltas | track_deltas
    return Delta({name: deltas[name] for name in CATALOG}, mentions, bucketed_tables)


def with_profiles(credits: Staged, lookups: Tables) -> DataFrame:
    """Join credits to profiles by artist and poll date, reading only the profiles needed."""
    poll_dates = credits.frame.agg(collect_set("collection_date")).first()[0]
    profiles = _fetch_artist_lookups(
        lookups, KeyScanFilter(credits, "artist_id"), poll_dates
    )
    return normalize.enrich_artists(credits.frame, scan_artist_profiles(profiles))


def _fetch_artist_lookups(
    lookups: Tables, artist_filter: KeyScanFilter, poll_dates: list[date]
) -> DataFrame:
    profiles = fetch(lookups, "artist_profiles", "artist_id", artist_filter, poll_dates)
    return profiles.filter(col("collection_date").isin(poll_dates))


def _is_evenly_distributed(tracks: Staged, num_buckets: int | None) -> bool:
    """Return whether ``track_id`` skew is low enough to bucket without deduplicating first."""
    if not num_buckets or num_buckets < 2:
        return False
    bucket_sizes = tracks.frame.groupBy(
        pmod(F.hash("track_id"), lit(num_buckets))
    ).count()
    return bucket_sizes.filter(
        col("count") > 1.5 * tracks.row_count / num_buckets
    ).isEmpty()


def ingest_batch(
    landing: Tables, catalog: Catalog, limit: int | None = None
) -> IngestReport:
    """Ingest any number of polls as one batch. All seven deltas are computed before any append."""
    with staging_scope():
        return compute_delta(
            landing, catalog.tables(), limit, catalog.layout
        ).append_to(catalog)


def merge_table(candidates: DataFrame, catalog: Catalog, name: str) -> DataFrame:
    """Run an insert-only merge into one table and return the inserted rows."""
    table = CATALOG[name]
    added = stage(
        new_rows(candidates, catalog.read(name), table.key).select(*table.schema.names)
    )
    catalog.append_rows(name, added)
    return added


def backfill(landing: Tables, catalog: Catalog, limit: int | None = None) -> DataFrame:
    """Ingest many days in one pass and return rows added and running totals per poll and table."""
    existing = catalog.tables()
    initial_counts = row_counts(existing)
    with staging_scope():
        delta = compute_delta(landing, existing, limit, catalog.layout)
        delta.append_to(catalog)
        # Collect the report (only seven rows per day) so it remains valid after staging cleanup.
        growth = _growth_by_poll(delta, landing["release_pages"], initial_counts)
        return catalog.spark.createDataFrame(growth.toArrow(), growth.schema)


def _growth_by_poll(
    delta: Delta, pages: DataFrame, initial_counts: dict[str, int]
) -> DataFrame:
    poll_dates = pages.selectExpr("collection_date AS added_on").distinct()
    increments = (
        df.selectExpr(
            "added_on",
            f"'{name}' AS table_name",
            f"{initial_counts[name]}L AS size",
            added_expr,
        )
        for name in CATALOG
        for df, added_expr in (
            (poll_dates, "0 AS added"),
            (delta.tables[name].frame, "1 AS added"),
        )
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("collection_date")
    return (
        union_rows(*increments)
        .groupBy(col("added_on").alias("collection_date"), "table_name", "size")
        .agg(F.sum("added").alias("rows_added"))
        .withColumn(
            "rows_after", col("size") + F.sum("rows_added").over(cumulative_window)
        )
        .drop("size")
    )
