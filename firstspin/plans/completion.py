"""Ingest late and out-of-order responses, at a cost proportional to the batch size.

A sighting depends on its release's track lists, and a credit on its artist's same-day profile. They
can arrive in any order, and a release can be listed again at any time. Sightings and credits are
therefore stored by key alongside the catalog and never expire. Each batch looks up and reprocesses
only those affected by its responses. The catalog ignores rows it already contains.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from firstspin.operators.feed import scan_release_feed, sightings
from firstspin.operators.joins import KeyScanFilter, skew_join
from firstspin.operators.keys import first_per_key, union_rows
from firstspin.operators.normalize import get_first_daily_credits
from firstspin.plans.ingest import IngestReport, compute_sightings_delta, with_profiles
from firstspin.runtime.concurrency import run_concurrently
from firstspin.runtime.staging import Staged, staging_scope
from firstspin.schemas import PENDING_TABLES, Tables
from firstspin.sources.catalog import Catalog
from firstspin.sources.indexed_table import IndexedTable
from firstspin.sources.lookups import LookupStores

_ARTIST_DAY_KEY = ["artist_id", "collection_date"]


def get_pending_tables(catalog: Catalog) -> dict[str, IndexedTable]:
    """Return the late-arrival state tables: ``sightings``, ``credits`` and ``unrated_artists``."""
    root = f"{catalog.root}/waiting"
    buckets = catalog.layout.buckets
    return {
        name: IndexedTable(
            catalog.spark, f"{root}/{name}", spec, buckets, page_rows=200
        )
        for name, spec in PENDING_TABLES.items()
    }


class LateArrivalIngestor:
    """Appends each key to a catalog as soon as all the responses it depends on have landed.

    Artists do not require a profile and are stored before any link that references them. With
    ``late_popularity``, missing popularity is backfilled from late-arriving profiles. Other stored
    values and rows written by other jobs are never modified.
    """

    def __init__(self, catalog: Catalog, late_popularity: bool = True):
        self.spark = catalog.spark
        self.catalog = catalog
        self.late_popularity = late_popularity
        self._lookups = LookupStores(catalog)
        self._waiting = get_pending_tables(catalog)

    def ingest(self, batch: Tables, collected_on: date | None = None) -> IngestReport:
        """Ingest newly landed responses of all three kinds. Replaying a batch adds no rows.

        If set, ``collected_on`` overrides the poll date for new albums and singles.
        """
        with staging_scope():
            new_sightings, affected_sightings, affected_credits = run_concurrently(
                self.spark,
                lambda: Staged(sightings(scan_release_feed(batch["release_pages"]))),
                lambda: self._sightings_listed_by(batch["track_pages"]),
                lambda: self._credits_answered_by(batch["artist_profiles"]),
            )
            sightings_to_process = union_rows(
                new_sightings.frame.select(*affected_sightings.columns),
                affected_sightings,
            )
            lookups = self._lookups.tables()
            catalog_tables = self.catalog.tables()
            delta = compute_sightings_delta(
                sightings_to_process,
                lookups,
                catalog_tables,
                collected_on,
                affected_credits,
                self.catalog.layout,
            )
            credits = Staged(get_first_daily_credits(delta.mentions))
            # Save state before the append, after which a rerun could not tell which artists are new.
            run_concurrently(
                self.spark,
                lambda: self._waiting["sightings"].append_staged(new_sightings),
                lambda: self._waiting["credits"].append_staged(credits),
                lambda: self._note_unrated(delta.tables["artists"]),
            )
            report = delta.append_to(self.catalog)
            self._fill_in_popularity(credits, lookups)
            return report

    def unrated_artists(self) -> DataFrame:
        """Return this ingestor's artists with null popularity, with the poll date in ``added_on``."""
        missing_popularity = (
            self.catalog.read("artists")
            .filter("popularity IS NULL")
            .select("artist_id", "name")
        )
        pending_artists = self._waiting["unrated_artists"].snapshot().read()
        return missing_popularity.join(
            first_per_key(pending_artists, ["artist_id"], ["added_on"]), "artist_id"
        )

    def _note_unrated(self, new_artists: Staged) -> None:
        if self.late_popularity:
            unrated = Staged(new_artists.frame, keep="popularity IS NULL")
            self._waiting["unrated_artists"].append_staged(unrated)

    def _sightings_listed_by(self, track_pages: DataFrame) -> DataFrame:
        pages = self._lookups.stores["track_pages"].add(track_pages)
        return self._recall("sightings", pages, ["release_id"])

    def _credits_answered_by(self, artist_profiles: DataFrame) -> DataFrame:
        profiles = self._lookups.stores["artist_profiles"].add(artist_profiles)
        poll_dates = profiles.frame.agg(collect_set("collection_date")).first()[0]
        return self._recall("credits", profiles, _ARTIST_DAY_KEY, poll_dates)

    def _recall(
        self,
        name: str,
        lookup_keys: Staged,
        key_cols: list[str],
        dates: list[date] | None = None,
    ) -> DataFrame:
        """Return the rows of a pending table that match ``lookup_keys`` on ``key_cols``."""
        key_filter = KeyScanFilter(lookup_keys, key_cols[0])
        candidates = key_filter.narrow(
            self._waiting[name].snapshot().skim(key_filter, dates), key_cols[0]
        )
        return skew_join(
            candidates,
            lookup_keys.frame.select(*key_cols).distinct(),
            key_cols,
            "left_semi",
        )

    def _fill_in_popularity(self, credits: Staged, lookups: Tables) -> None:
        """Backfill null popularity from the poll of each artist's first credit, or an earlier one."""
        if not (
            self.late_popularity and self._waiting["unrated_artists"].snapshot().files
        ):
            return
        unrated = self._recall("unrated_artists", credits, ["artist_id"])
        unrated_credits = credits.frame.select(*_ARTIST_DAY_KEY).join(
            unrated, "artist_id"
        )
        eligible_credits = Staged(unrated_credits.filter("collection_date <= added_on"))
        if not eligible_credits.row_count:
            return
        daily_popularity = (
            with_profiles(eligible_credits, lookups)
            .select(*_ARTIST_DAY_KEY, "popularity")
            .dropna()
        )
        earliest_popularity = Staged(
            first_per_key(daily_popularity, ["artist_id"], ["collection_date"])
        )
        if not earliest_popularity.row_count:
            return
        artists = self.catalog.stored["artists"]
        candidates = (
            artists.snapshot()
            .holding(KeyScanFilter(earliest_popularity, "artist_id"))
            .read()
        )
        missing_popularity = candidates.filter("popularity IS NULL").drop("popularity")
        updates = Staged(
            missing_popularity.join(earliest_popularity.frame, "artist_id")
        )
        if updates.row_count:
            artists.upsert(updates)
