from hashlib import sha256
from zlib import crc32

import pytest

from firstspin.plans.compaction import compact_catalog, find_expired_paths
from firstspin.plans.completion import LateArrivalIngestor
from firstspin.queries import storage
from firstspin.schemas import CATALOG
from firstspin.sources.catalog import Layout, init_catalog
from firstspin.sources.tables import read_tables
from firstspin.streaming.ingest import CatalogIngest
from firstspin.streaming.runner import Schedule
from tests.builders import (
    album,
    append_rows,
    collect_catalog_rows,
    listing,
    page,
    profile,
    release,
    collect_sorted_rows,
    single,
    track,
)


def checksum(rows) -> int:
    serialized_rows = (
        "|".join("<null>" if value is None else str(value) for value in row)
        for row in rows
    )
    return sum(crc32(text.encode()) for text in serialized_rows)


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_compaction_preserves_rows_and_leaves_one_file_per_date(
    spark, awkward_folder, make_folder, data
):
    folder = awkward_folder if data == "awkward" else make_folder()
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(storage.compact_catalog(spark, folder))
    }
    assert len(actual) == 21

    for name, table in CATALOG.items():
        source_df = read_tables(spark, folder)[name]
        rows = collect_sorted_rows(source_df)
        initial_rows = [row for row in rows if ord(row[0][-1:] or "\0") % 10 < 9]
        assert actual["loaded", name][:2] == actual["stopped", name][:2]
        assert actual["loaded", name][:2] == (len(initial_rows), checksum(initial_rows))
        partition_count = (
            source_df.selectExpr("0", *table.partition_by).distinct().count()
        )
        assert actual["compacted", name] == (len(rows), checksum(rows), partition_count)
    assert actual["stopped", "tracks"] == actual["loaded", "tracks"]


def test_small_partitioned_tables_use_fewer_buckets_than_large_ones(
    spark, make_folder, monkeypatch
):
    monkeypatch.setattr("firstspin.queries.trial._BYTES_PER_BUCKET", 100_000)
    ids = [sha256(bytes(n)).hexdigest() for n in range(2000)]
    folder = make_folder(
        albums=[album(key) for key in ids[:100]],
        tracks=[single(key) for key in ids],
        track_pages=[listing(key, track(key)) for key in ids],
    )
    layout = storage.choose_scratch_layout(spark, folder)
    init_catalog(spark, root := f"{folder}/copy", layout).load(
        read_tables(spark, folder)
    )

    reopened = init_catalog(spark, root)
    assert reopened.layout == layout and reopened.read("albums").count() == 100
    assert len(reopened.stored["albums"].snapshot().files) == 1
    assert len(reopened.stored["tracks"].snapshot().files) == layout.buckets > 3
    assert (
        storage.choose_scratch_layout(spark, folder, ingests=False).buckets_of("tracks")
        == 2
    )


def test_ingest_continues_after_compaction(spark, make_tables, tmp_path):
    catalog = init_catalog(spark, str(tmp_path), Layout(buckets=1))
    job = LateArrivalIngestor(catalog)
    for name in "xy":
        pages = [page(3, release(name, artists=[name]))]
        job.ingest(
            make_tables(release_pages=pages, track_pages=[listing(f"next-{name}")])
        )
    before = collect_catalog_rows(catalog)
    assert not find_expired_paths(spark, catalog.root)

    report = compact_catalog(spark, catalog.root)
    assert all(stats.data_files <= 1 for stats in report.values())
    assert {
        report[name].files_merged for name in ("albums", "track_pages", "credits")
    } == {2}
    assert collect_catalog_rows(catalog) == before and find_expired_paths(
        spark, catalog.root
    )
    assert not any(
        stats.files_merged for stats in compact_catalog(spark, catalog.root).values()
    )

    late_arrivals = {
        "track_pages": [listing("x", track("t", "x"))],
        "artist_profiles": [profile(3, "y", 9)],
    }
    job.ingest(make_tables(**late_arrivals))
    assert collect_sorted_rows(catalog.read("album_track")) == [("x", "t", 1)]
    assert collect_sorted_rows(catalog.read("artists")) == [
        ("x", "X", None),
        ("y", "Y", 9),
    ]


def test_stream_compacts_files_on_schedule(spark, make_folder, tmp_path):
    landing = make_folder()
    catalog = init_catalog(spark, str(tmp_path), Layout(buckets=1))
    job = CatalogIngest(catalog, lookups=landing)
    file_counts = []
    schedule = Schedule(f"{landing}/progress", compact_every=2)
    for name in "xyz":
        pages = append_rows(landing, "release_pages", [page(3, release(name))])
        job.start(pages, schedule).awaitTermination()
        file_counts.append(len(catalog.stored["albums"].snapshot().files))
    assert file_counts == [1, 1, 2]
    assert collect_sorted_rows(catalog.read("albums"), "album_id") == [
        ("x",),
        ("y",),
        ("z",),
    ]


def test_missing_catalog_raises_and_is_not_created(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        compact_catalog(spark, str(tmp_path))
    assert not list(tmp_path.iterdir())
