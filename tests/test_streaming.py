"""Streams must give the same result across batch boundaries, restarts and replayed batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from firstspin.plans.announce import MailingConfig
from firstspin.plans.daily import run_daily
from firstspin.quality.catalog import catalog_orphans
from firstspin.queries import streams
from firstspin.schemas import LONG, RESPONSES, TEXT, build_struct
from firstspin.sources.batch_tables import BatchTable, KeyedTable
from firstspin.sources.catalog import Layout, copy_catalog, init_catalog, row_counts
from firstspin.sources.outbox import Outbox
from firstspin.sources.tables import read_tables, table_path
from firstspin.streaming.completion import CompletionIngest
from firstspin.streaming.feed import FeedRouter, ListingMatcher, UnseenAlbumEmitter
from firstspin.streaming.ingest import CatalogIngest, DailyRuns
from firstspin.streaming.lookups import LatestProfiles, LookupRate
from firstspin.streaming.replay import replay
from firstspin.streaming.runner import Schedule
from tests.builders import (
    append_rows,
    at,
    collect_catalog_rows,
    day,
    listing,
    page,
    profile,
    release,
    collect_sorted_rows,
    track,
)
from tests.comparison import assert_same_table, run_sql


@pytest.fixture
def crashing(tmp_path):
    """Wrap a job's ``start`` to replay each run's last batch, simulating a crash before commit."""
    checkpoint_dir = tmp_path / "progress"

    def wrap(start):
        def start_twice(*args):
            args = [*args[:-1], Schedule(str(checkpoint_dir))]
            start(*args).awaitTermination()
            last_batch_id = max(
                int(commit.name)
                for commit in (checkpoint_dir / "commits").glob("[0-9]*")
            )
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (checkpoint_dir / "commits" / name).unlink()
            return start(*args)

        return start_twice

    return wrap


@pytest.fixture
def session(session_with):
    """Return a session in a time zone with a fractional-hour offset and DST.

    No-data micro-batches are disabled so that the replayed batch is never an empty one.
    """
    return session_with(
        {
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
    )


@pytest.fixture
def tables(session, awkward_folder):
    return read_tables(session, awkward_folder)


@pytest.fixture
def assert_equals_sql(awkward_folder):
    return lambda df, sql: assert_same_table(df.toArrow(), run_sql(sql, awkward_folder))


def test_unseen_albums(tables, crashing, tmp_path, assert_equals_sql):
    job = UnseenAlbumEmitter(tables["albums"], str(tmp_path / "out"))
    replay(crashing(job.start), tables["release_pages"], waves=3)
    assert_equals_sql(job.read(), streams.STREAM_UNSEEN_ALBUMS_SQL)


def test_router_handles_out_of_order_pages(
    session, tables, crashing, tmp_path, assert_equals_sql
):
    job = FeedRouter(session, str(tmp_path / "out"))
    replay(
        crashing(job.start), tables["release_pages"], order_by="page_offset", waves=3
    )
    assert_equals_sql(job.counts(), streams.STREAM_ROUTE_COUNTS_SQL)
    entry_counts_df = job.entries.read().groupBy("collection_date", "route").count()
    assert collect_sorted_rows(entry_counts_df) == collect_sorted_rows(
        job.counts().drop("releases")
    )


def test_router_reads_only_date_partitions_in_current_batch(session, tmp_path):
    job = FeedRouter(session, str(tmp_path / "out"))
    schedule = Schedule(str(tmp_path / "progress"))
    source_dir = append_rows(
        tmp_path, "release_pages", [page(3, release("x")), page(4, release("x"))]
    )
    job.start(source_dir, schedule).awaitTermination()
    unrelated_files = [*tmp_path.glob(f"out/seen/*={day(4)}/*.parquet")]
    unrelated_files += tmp_path.glob("out/entries/**/*.parquet")
    for file in unrelated_files:
        file.write_text("Corrupted on purpose: reading this file would fail the test.")

    append_rows(tmp_path, "release_pages", [page(3, release("x"), release("y"))])
    job.start(source_dir, schedule).awaitTermination()
    assert len(unrelated_files) >= 2
    assert collect_sorted_rows(job.counts()) == [
        (day(3), "album", 3, 2),
        (day(4), "album", 1, 1),
    ]


def test_late_responses_complete_release_without_new_feed_entry(
    session, make_folder, crashing, tmp_path
):
    existing_artist = ("old", "Stored before", None)
    landing_dir = make_folder(
        release_pages=[page(3, release("lp"))], artists=[existing_artist]
    )
    root = str(tmp_path / "catalog")
    layout = Layout(buckets=2)
    catalog = copy_catalog(session, read_tables(session, landing_dir), root, layout)

    def run_ingest():
        job = CompletionIngest(catalog)
        source_dirs = (
            table_path(landing_dir, response.table) for response in RESPONSES
        )
        crashing(job.start)(*source_dirs, None).awaitTermination()
        assert catalog_orphans(catalog.tables()).isEmpty()
        return job, collect_catalog_rows(catalog)

    job, catalog_rows = run_ingest()
    assert (len(catalog_rows["albums"]), catalog_rows["tracks"]) == (1, [])
    assert catalog_rows["artists"] == [("a", "A", None), existing_artist]

    track_page = listing("lp", track("t", ["a", "b", "old"]), landed=at(40))
    profiles = [profile(3, "a", 70, ["folk"], landed=at(90)), profile(3, "old", 5)]
    append_rows(landing_dir, "track_pages", [track_page])
    append_rows(
        landing_dir,
        "artist_profiles",
        [*profiles, profile(9, "b", 30, ["of another poll"])],
    )
    job, catalog_rows = run_ingest()
    assert catalog_rows["album_track"] == [("lp", "t", 1)]
    assert catalog_rows["artists"] == [
        ("a", "A", 70),
        ("b", "B", None),
        existing_artist,
    ]
    assert catalog_rows["artist_genre"] == [("a", "folk")]
    assert collect_sorted_rows(job.unrated_artists()) == [("b", "B", day(3))]


def test_latest_profiles(session, tables, crashing, tmp_path, assert_equals_sql):
    job = LatestProfiles(session, str(tmp_path / "out"))
    replay(crashing(job.start), tables["artist_profiles"], waves=3)
    assert_equals_sql(job.read(), streams.STREAM_LATEST_PROFILES_SQL)


def test_listing_matcher(session, tables, crashing, tmp_path, assert_equals_sql):
    job = ListingMatcher(session, str(tmp_path / "out"))
    replay(crashing(job.start), tables["release_pages"], tables["track_pages"], waves=3)
    assert_equals_sql(job.read(), streams.STREAM_AWAIT_LISTINGS_SQL)


def test_lookup_rate_across_dst_transition(session, make_folder, crashing, tmp_path):
    sixth_of_october = 280
    times = [at(sixth_of_october, tenths / 10) for tenths in range(-120, 60)]
    folder = make_folder(
        artist_profiles=[profile(279, "a", None, landed=time) for time in times]
    )
    job = LookupRate(session, str(tmp_path / "out"), disorder="1 minute")
    replay(
        crashing(job.start), read_tables(session, folder)["artist_profiles"], waves=3
    )
    assert_same_table(
        job.read().toArrow(), run_sql(streams.STREAM_LOOKUP_RATE_SQL, folder)
    )


def test_catalog_ingest(session, tables, awkward_folder, crashing, tmp_path):
    catalog = copy_catalog(session, tables, str(tmp_path / "catalog"))
    job = CatalogIngest(catalog, lookups=awkward_folder)
    replay(crashing(job.start), tables["release_pages"], order_by="page_offset")
    expected = run_sql(streams.STREAM_INGEST_CATALOG_SQL, awkward_folder).to_pylist()
    expected_counts = {row["table_name"]: row["rows_after"] for row in expected}
    assert row_counts(catalog.tables()) == expected_counts


class FailingOutbox(Outbox):
    def write(self, messages, deliveries):
        raise OSError("made-up failure")


def test_daily_stream_matches_batch_runs_after_failure_recovery(
    session, make_folder, tmp_path
):
    folder = make_folder(
        release_pages=[
            page(3, release("lp")),
            page(4, release("lp", artists=["a", "star"]), release("s", "single")),
        ],
        track_pages=[
            listing("lp", track("t")),
            listing("s", track("t", ["star"]), track("u")),
        ],
        artist_profiles=[profile(3, "a", 5, ["folk"]), profile(4, "a", 6, ["pop"])],
    )
    mailing = MailingConfig("digest@example.com")
    recipients = table_path(folder, "recipients")
    catalog = init_catalog(session, str(tmp_path / "catalog"))

    def run_stream(outbox):
        paths = {
            "lookups": folder,
            "recipients": recipients,
            "journal": str(tmp_path / "journal"),
        }
        job = DailyRuns(catalog, outbox=outbox, mailing=mailing, **paths)
        schedule = Schedule(str(tmp_path / "progress"))
        job.start(table_path(folder, "release_pages"), schedule).awaitTermination()
        return job

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_stream(FailingOutbox(session, str(tmp_path / "outbox")))
    job = run_stream(Outbox(session, str(tmp_path / "outbox")))

    batch_paths = {
        "catalog": str(tmp_path / "daily-catalog"),
        "outbox": str(tmp_path / "daily-outbox"),
    }
    for number in (3, 4):
        run_daily(
            session,
            day(number),
            landing=folder,
            recipients=recipients,
            mailing=mailing,
            **batch_paths,
        )
    assert collect_catalog_rows(catalog) == collect_catalog_rows(
        init_catalog(session, batch_paths["catalog"])
    )
    assert collect_sorted_rows(job.outbox.messages()) == collect_sorted_rows(
        Outbox(session, batch_paths["outbox"]).messages()
    )
    assert collect_sorted_rows(job.announced_items(), "item_id", "artist_count") == [
        ("lp", 1),
        ("u", 1),
    ]


def test_batch_table_ignores_uncommitted_writes(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), build_struct(id=LONG))
    table.append(spark.range(5), 0)
    (Path(table.batches()[0].removeprefix("file:")) / "_SUCCESS").unlink()
    assert table.read().isEmpty()

    table.append(spark.range(2), 0)
    table.append(spark.range(9), 0)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0)]


def test_keyed_table_keeps_latest_row_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), build_struct(id=LONG, value=TEXT), ["id"], merge_every=3
    )
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 3, 4):
        batch_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"'v{batch_id}' AS value"
        )
        table.upsert(batch_df, batch_id)
        expected.update(batch_df.collect())
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert not any("batch_id=0" in file for file in table.read().inputFiles())
