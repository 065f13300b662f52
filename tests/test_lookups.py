"""Test the response lookup stores and that jobs' read volume stays flat as history grows."""

import os
from hashlib import sha256
from pathlib import Path

import pytest

from firstspin.plans.announce import MailingConfig
from firstspin.plans.daily import run_daily
from firstspin.runtime.concurrency import map_concurrently
from firstspin.runtime.staging import Staged
from firstspin.schemas import RESPONSES
from firstspin.sources.catalog import Layout, init_catalog, row_counts
from firstspin.sources.indexed_table import IndexedTable
from firstspin.sources.lookups import open_track_lists
from firstspin.sources.tables import table_path
from firstspin.streaming.completion import CompletionIngest
from firstspin.streaming.ingest import CatalogIngest
from firstspin.streaming.runner import Schedule
from tests.builders import (
    append_rows,
    at,
    day,
    listing,
    page,
    profile,
    release,
    collect_sorted_rows,
    track,
)
from tests.meters import metered


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that reopens the store, lands one track page file and ingests new files."""

    def land_pages(*pages):
        store = open_track_lists(spark, str(tmp_path / "store"), buckets=2)
        store.take(append_rows(tmp_path / "landing 100%", "track_pages", pages))
        return store

    return land_pages


def fetch_track_lists(store, *release_ids):
    keys_df = store.spark.createDataFrame(
        [(id_,) for id_ in release_ids], "release_id string"
    )
    return collect_sorted_rows(
        store.fetch(Staged(keys_df)), "release_id", "items.id", "landed_at"
    )


def test_pages_are_deduplicated_keeping_earliest_landed_at(land):
    def make_page(day_number):
        return listing("lp", track("a"), track("b"), landed=at(day_number))

    all_null_track = dict.fromkeys(track("a"))
    land(
        make_page(5),
        make_page(4),
        listing("other", track("c")),
        ("failed", None, at(1)),
    )
    land(make_page(6), listing("lp", track("b"), track("a")), listing("lp"))
    store = land(
        make_page(2), listing("lp", None), listing("lp", all_null_track), listing("lp")
    )

    assert fetch_track_lists(store, "lp", "lp", "failed", "unheard", None) == [
        ("lp", ["a", "b"], at(2)),
        ("lp", ["b", "a"], at(1)),
        ("lp", [None], at(1)),
        ("lp", [None], at(1)),
        ("lp", [], at(1)),
    ]


def test_landed_file_is_read_by_exactly_one_successful_run(land, tmp_path, monkeypatch):
    land(listing("first", track("a")))
    for file in tmp_path.glob("landing*/*/*.parquet"):
        # Corrupt the file so that a reread fails. Keep its size and mtime so it looks unchanged.
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(IndexedTable, "publish")
        land(listing("second", track("b")))

    store = land(listing("third", track("c")))
    assert [row[1] for row in fetch_track_lists(store, "first", "second", "third")] == [
        ["a"],
        ["b"],
        ["c"],
    ]


def test_overwritten_file_is_reingested(land, tmp_path):
    store = land(listing("first", track("a")))
    (landed_file,) = tmp_path.glob("landing*/*/*.parquet")
    append_rows(
        tmp_path, "track_pages", [listing("first", track("a")), listing("second")]
    )
    landed_file.write_bytes(next(tmp_path.glob("track_pages.parquet/*")).read_bytes())

    store.take(str(landed_file))
    assert [row[:2] for row in fetch_track_lists(store, "first", "second")] == [
        ("first", ["a"]),
        ("second", []),
    ]


def test_initial_load_ingests_files_in_nested_directories(spark, tmp_path):
    landing_path = append_rows(tmp_path, "track_pages", [listing("flat", track("a"))])
    append_rows(
        f"{landing_path}/2024/01", "track_pages", [listing("nested", track("b"))]
    )

    store = open_track_lists(spark, str(tmp_path / "store"), buckets=1)
    store.take(landing_path)
    assert [row[0] for row in fetch_track_lists(store, "flat", "nested")] == [
        "flat",
        "nested",
    ]


def test_reopened_store_keeps_original_bucket_count(spark, land):
    store = land(listing("lp", track("a")))
    assert open_track_lists(spark, store.table.root).table.buckets == 2


def land_poll(folder: str, day_number: int, num_releases: int) -> None:
    """Write one poll of albums, each with four tracks and one artist, using realistic-length IDs."""

    def make_id(*parts) -> str:
        return sha256(repr((day_number, *parts)).encode()).hexdigest()[:22]

    ids = [make_id(index) for index in range(num_releases)]
    albums = [release(id_, artists=[id_]) for id_ in ids]
    offsets = range(0, num_releases, 10)
    release_pages = [
        page(day_number, *albums[offset : offset + 10], offset=offset)
        for offset in offsets
    ]
    track_pages = [
        listing(id_, *(track(make_id(id_, n), [id_]) for n in range(4))) for id_ in ids
    ]
    profiles = [profile(day_number, id_, 50, ["pop"]) for id_ in ids]
    for response, rows in zip(RESPONSES, (release_pages, track_pages, profiles)):
        append_rows(folder, response.table, rows)


def daily_job(catalog, folder, day_number):
    paths = {
        "recipients": table_path(folder, "recipients"),
        "outbox": f"{folder}/outbox",
    }
    paths |= {"landing": folder, "catalog": catalog.root}
    assert run_daily(
        catalog.spark, day(day_number), mailing=MailingConfig("a@b.c"), **paths
    ).announced


def ingesting_stream(catalog, folder, _day_number):
    job = CatalogIngest(catalog, lookups=folder)
    schedule = Schedule(f"{folder}/progress")
    job.start(table_path(folder, "release_pages"), schedule).awaitTermination()


def completing_stream(catalog, folder, _day_number):
    landing_paths = (table_path(folder, response.table) for response in RESPONSES)
    CompletionIngest(catalog).start(
        *landing_paths, Schedule(f"{folder}/progress")
    ).awaitTermination()


@pytest.mark.parametrize("job", [daily_job, ingesting_stream, completing_stream])
def test_bytes_read_stay_flat_when_history_grows_tenfold(spark, make_folder, job):
    folders = {num_releases: make_folder() for num_releases in (5000, 50_000)}

    def seed_catalog(num_releases):
        land_poll(folders[num_releases], 3, num_releases)
        catalog = init_catalog(
            spark, f"{folders[num_releases]}/catalog", Layout(buckets=2)
        )
        job(catalog, folders[num_releases], 3)
        return catalog

    bytes_read, bytes_landed = [], []
    for num_releases, catalog in map_concurrently(spark, seed_catalog, folders).items():
        folder = folders[num_releases]
        bytes_landed.append(
            sum(file.stat().st_size for file in Path(folder).glob("*.parquet/*"))
        )
        land_poll(folder, 4, 3)
        with metered(spark) as metrics:
            job(catalog, folder, 4)
        assert row_counts(catalog.tables())["track_artist"] == 4 * (num_releases + 3)
        bytes_read.append(metrics.bytes)
    assert bytes_read[1] < 1.5 * bytes_read[0] and bytes_read[1] < bytes_landed[1] / 10
