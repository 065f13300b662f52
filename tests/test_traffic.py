"""Tests that bound how much data the jobs shuffle and collect to the driver."""

from hashlib import md5

import pytest

from firstspin.learning.names import group_similar_names
from firstspin.operators import joins
from firstspin.plans.announce import stage_card_index
from firstspin.plans.ingest import compute_delta, ingest_batch
from firstspin.sources.catalog import Layout, init_catalog
from firstspin.sources.tables import read_tables
from firstspin.streaming.ingest import CatalogIngest
from tests import builders as made
from tests.meters import traffic


@pytest.fixture
def large(session_with):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    return session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_large_card_index_does_not_collect_items_to_driver(large, make_folder):
    track_ids = [f"song{n}" for n in range(30_000)]
    folder = make_folder(
        tracks=[made.single(track_id) for track_id in track_ids],
        track_artist=[(track_id, "a") for track_id in track_ids],
        artists=[("a", "A", 1)],
    )
    with traffic(large) as metrics:
        index_df = stage_card_index(read_tables(large, folder), made.day(3))
    assert index_df.count() == len(track_ids)
    assert metrics.collected < 8 * len(track_ids)


def test_items_with_small_on_disk_size_are_not_broadcast(spark, make_folder):
    track_ids = [f"song{n}" for n in range(30_000)]
    folder = make_folder(
        tracks=[made.single(track_id) for track_id in track_ids],
        track_artist=[(track_id, "a") for track_id in track_ids],
        artists=[("a", "A", 1)],
    )
    with traffic(spark) as metrics:
        index_df = stage_card_index(read_tables(spark, folder), made.day(3))
    assert index_df.count() == len(track_ids)
    assert metrics.collected < 4 * len(track_ids)


def test_micro_batch_does_not_collect_feed_entries_to_driver(
    large, make_folder, tmp_path
):
    albums = [made.release(f"album{n}") for n in range(8000)]
    folder = make_folder(release_pages=[made.page(day, *albums) for day in (3, 4)])
    catalog = init_catalog(large, str(tmp_path), Layout(buckets=1))
    pages_df = read_tables(large, folder)["release_pages"]
    with traffic(large) as metrics:
        CatalogIngest(catalog, lookups=folder).run_batch(pages_df, 0)
    assert catalog.read("albums").count() == len(albums)
    assert metrics.collected < 16 * len(albums)


def test_micro_batch_does_not_broadcast_track_credits(spark, make_folder, tmp_path):
    albums = [md5(str(n).encode()).hexdigest() for n in range(8000)]
    folder = make_folder(
        release_pages=[made.page(day, *map(made.release, albums)) for day in (3, 4)],
        track_pages=[
            made.listing(album, made.track(album, ["guest"])) for album in albums
        ],
    )
    catalog = init_catalog(spark, str(tmp_path), Layout(buckets=1))
    pages_df = read_tables(spark, folder)["release_pages"]
    with traffic(spark) as metrics:
        CatalogIngest(catalog, lookups=folder).run_batch(pages_df, 0)
    assert made.collect_sorted_rows(catalog.read("artists"), "artist_id") == [
        ("a",),
        ("guest",),
    ]
    assert catalog.read("track_artist").count() == len(albums)
    assert metrics.collected < 8 * len(albums)


def test_replay_does_not_shuffle_one_row_per_artist_per_day(
    large, make_folder, tmp_path
):
    artists = [f"artist{n}" for n in range(200)]
    days = range(1, 101)
    folder = make_folder(
        release_pages=[
            made.page(day, made.release("x", artists=artists)) for day in days
        ],
        artist_profiles=[
            made.profile(
                day, artist, day, ["pop" if day in days else "uncredited", None]
            )
            for day in range(102)
            for artist in artists
        ],
    )
    landing_tables = read_tables(large, folder)
    catalog = init_catalog(large, str(tmp_path), Layout(buckets=1))
    ingest_batch(landing_tables, catalog)
    assert made.collect_sorted_rows(catalog.read("artist_genre")) == [
        (a, "pop") for a in sorted(artists)
    ]
    assert {*made.collect_sorted_rows(catalog.read("artists"), "popularity")} == {(1,)}

    with traffic(large) as metrics:
        report = ingest_batch(landing_tables, catalog)
    assert report.keys_offered["artists"] == len(artists) and not any(
        report.rows_added.values()
    )
    assert metrics.shuffled_rows < len(artists) * len(days) / 2


def test_large_batch_is_bucketed_without_extra_shuffle(
    large, make_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    catalog = init_catalog(large, str(tmp_path), Layout(buckets=3))

    def build_delta(numbers):
        track_page = made.listing("x", *(made.track(f"t{n}") for n in numbers))
        folder = make_folder(
            release_pages=[made.page(3, made.release("x"))], track_pages=[track_page]
        )
        return compute_delta(
            read_tables(large, folder), catalog.tables(), layout=catalog.layout
        )

    with traffic(large) as metrics:
        for numbers in (range(2000), range(1000, 3000)):
            build_delta(numbers).append_to(catalog)
    for name in ("tracks", "track_artist", "album_track"):
        assert catalog.read(name).count() == 3000
        assert len(catalog.stored[name].snapshot().files) == 2 * 3
    # Each track is shuffled once for the release join and once for each of the three tables.
    assert metrics.shuffled_rows < 4.1 * 4000
    assert not build_delta([7] * 500).dealt


def test_name_variants_are_shuffled_once(large):
    artists_df = large.range(600).selectExpr(
        "id AS artist_id", "md5(string(id DIV 2)) AS name"
    )
    with traffic(large) as metrics:
        assert {
            *made.collect_sorted_rows(group_similar_names(artists_df), "group_size")
        } == {(2,)}
    char_count = 300 * 32
    assert metrics.shuffled_rows < 3 * char_count
