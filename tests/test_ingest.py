import pytest
from pyspark import TaskContext

from firstspin.plans.ingest import backfill, collected_on, ingest_batch
from firstspin.plans.refresh import refresh_artists
from firstspin.queries.digest import INGESTED_CTE
from firstspin.queries.ingest import FaultInjectingCatalog
from firstspin.queries.shared_sql import CANDIDATE_CTES
from firstspin.queries.trial import InjectedFailure
from firstspin.schemas import CATALOG, RESPONSES
from firstspin.sources.catalog import Layout, copy_catalog, init_catalog, row_counts
from firstspin.sources.indexed_table import IndexedTable
from firstspin.sources.tables import read_tables
from tests.builders import (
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
def catalog(spark, tmp_path):
    return init_catalog(spark, str(tmp_path / "catalog"))


@pytest.fixture
def awkward(spark, awkward_folder):
    return read_tables(spark, awkward_folder)


def filter_to_poll(landing, poll_date):
    """Filter responses to one poll date. Track pages have no collection date, so all are kept."""
    dated_tables = ("release_pages", "artist_profiles")
    filtered = {
        name: landing[name].filter(f"collection_date = '{poll_date}'")
        for name in dated_tables
    }
    return filtered | {"track_pages": landing["track_pages"]}


def assert_fully_ingested(catalog, folder):
    for name in CATALOG:
        sql = f"WITH {CANDIDATE_CTES}, {INGESTED_CTE} SELECT * EXCLUDE (added_on) FROM ingested_{name}"
        assert_same_table(catalog.read(name).toArrow(), run_sql(sql, folder))


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(False, 3), Layout(buckets=None)], ids=str
)
def test_ingest_writes_expected_rows_and_is_idempotent(
    spark, awkward, awkward_folder, tmp_path, layout
):
    catalog = copy_catalog(spark, awkward, str(tmp_path / "catalog"), layout)
    first_report = ingest_batch(awkward, catalog)
    second_report = ingest_batch(awkward, init_catalog(spark, catalog.root))

    assert all(first_report.rows_added.values())
    assert not any(second_report.rows_added.values())
    assert second_report.keys_offered == first_report.keys_offered
    assert_fully_ingested(catalog, awkward_folder)


def test_backfill_matches_daily_ingests(spark, awkward, tmp_path):
    backfill_catalog, daily_catalog = (
        copy_catalog(spark, awkward, str(tmp_path / name)) for name in "ab"
    )
    report = backfill(awkward, backfill_catalog).collect()

    for poll_date in sorted({row.collection_date for row in report}):
        expected = {
            row.table_name: row.rows_added
            for row in report
            if row.collection_date == poll_date
        }
        assert (
            ingest_batch(filter_to_poll(awkward, poll_date), daily_catalog).rows_added
            == expected
        )
    assert collect_catalog_rows(daily_catalog) == collect_catalog_rows(backfill_catalog)


def test_rerun_completes_partially_failed_ingest(
    spark, awkward, awkward_folder, tmp_path
):
    catalog = copy_catalog(spark, awkward, str(tmp_path / "catalog"))
    before = collect_catalog_rows(catalog)
    with pytest.raises(InjectedFailure):
        ingest_batch(awkward, FaultInjectingCatalog(catalog, 3))
    changed_tables = [
        name
        for name, rows in collect_catalog_rows(catalog).items()
        if rows != before[name]
    ]
    assert changed_tables == ["albums", "artists", "artist_genre"]

    ingest_batch(awkward, init_catalog(spark, catalog.root))
    assert_fully_ingested(catalog, awkward_folder)


@pytest.mark.parametrize("step", ["write", "publish"])
def test_failed_append_leaves_all_later_tables_untouched(
    awkward, catalog, monkeypatch, step
):
    original_method = getattr(IndexedTable, step)

    def fail_on_artist_genre(table, *args):
        if table is catalog.stored["artist_genre"]:
            raise OSError("made-up failure")
        original_method(table, *args)

    monkeypatch.setattr(IndexedTable, step, fail_on_artist_genre)
    with pytest.raises(OSError, match="made-up failure"):
        ingest_batch(awkward, catalog)
    assert not any(list(row_counts(catalog.tables()).values())[2:])
    assert not any(table.unreferenced() for table in catalog.stored.values())


def test_injected_failure_is_raised_for_empty_batch(make_tables, catalog):
    with pytest.raises(InjectedFailure):
        ingest_batch(make_tables(), FaultInjectingCatalog(catalog, 3))


def test_task_retries_do_not_change_rows_or_counts(
    spark, awkward, awkward_folder, tmp_path
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    def make_flaky_table(name):
        return awkward[name].mapInArrow(fail_on_first_attempt, awkward[name].schema)

    catalog = copy_catalog(spark, awkward, str(tmp_path / "catalog"))
    report = ingest_batch(
        {response.table: make_flaky_table(response.table) for response in RESPONSES},
        catalog,
    )

    assert_fully_ingested(catalog, awkward_folder)
    before = row_counts(awkward)
    after = row_counts(catalog.tables())
    assert report.rows_added == {name: after[name] - before[name] for name in CATALOG}


def test_ingest_deduplicates_by_id_keeping_first_occurrence(make_tables, catalog):
    landing = make_tables(
        release_pages=[
            page(
                3,
                release("s", "single", artists=["label"]),
                release("lp"),
                release("lp"),
            ),
            page(
                3,
                release("lp", name="Renamed"),
                release("mix", "compilation"),
                offset=10,
            ),
        ],
        track_pages=[
            listing("s", track("hit")),
            listing("lp", track("hit"), track("i1", name="Intro")),
            listing("lp", track("i2", ["b"], name="Intro")),
            listing("mix", track("skipped")),
        ],
        artist_profiles=[profile(3, "a", 30, landed=at(3, 9)), profile(3, "a", 40)],
    )
    ingest_batch(landing, catalog)

    stored = collect_catalog_rows(catalog)
    assert stored["albums"] == [("lp", day(3), "Title lp", "2024", "cover/lp")]
    assert stored["tracks"] == [
        ("hit", day(3), "Song hit", None, 1, "2024", "cover/s"),
        ("i1", None, "Intro", None, None, None, None),
        ("i2", None, "Intro", None, None, None, None),
    ]
    assert stored["album_track"] == [("lp", "hit", 1), ("lp", "i1", 1), ("lp", "i2", 1)]
    assert stored["artists"] == [("a", "A", 40), ("b", "B", None)]


def test_ingest_preserves_existing_rows_and_appends_new_genres(make_tables, catalog):
    landing = make_tables(
        release_pages=[page(3, release("lp")), page(4, release("s", "single"))],
        track_pages=[listing("lp", track("t")), listing("s", track("t"))],
        artist_profiles=[profile(3, "a", 40, ["folk"]), profile(4, "a", 90, ["pop"])],
    )
    for poll_date in (day(3), day(4)):
        ingest_batch(filter_to_poll(landing, poll_date), catalog)

    stored = collect_catalog_rows(catalog)
    assert stored["artists"] == [("a", "A", 40)]
    assert stored["artist_genre"] == [("a", "folk"), ("a", "pop")]
    assert collect_sorted_rows(catalog.read("tracks"), "single_collection_date") == [
        (None,)
    ]


def test_feed_limit_applies_per_poll_and_before_routing(make_tables, catalog):
    first_page = page(
        3, release("mix", "compilation"), release(None), release("too-late")
    )
    second_page = page(4, None, release("kept"), release("also-kept"), release("cut"))
    ingest_batch(
        make_tables(release_pages=[first_page, second_page, second_page]),
        catalog,
        limit=2,
    )
    assert collect_sorted_rows(catalog.read("albums"), "album_id") == [
        ("also-kept",),
        ("kept",),
    ]


def test_missed_polls_can_be_ingested_under_one_collection_date(make_tables, catalog):
    landing = make_tables(
        release_pages=[page(3, release("x")), page(4, release("y"))],
        artist_profiles=[profile(4, "a", 55)],
    )
    ingest_batch(collected_on(landing, day(9)), catalog)
    assert (
        collect_sorted_rows(catalog.read("albums"), "collection_date")
        == [(day(9),)] * 2
    )
    assert collect_sorted_rows(catalog.read("artists")) == [("a", "A", 55)]


def test_refresh_artists_is_idempotent(spark, awkward, tmp_path):
    first_path = str(tmp_path / "once")
    second_path = str(tmp_path / "twice")
    first_df = refresh_artists(
        awkward["artists"], awkward["artist_profiles"], first_path
    )
    second_df = refresh_artists(
        spark.read.parquet(first_path), awkward["artist_profiles"], second_path
    )

    assert not first_df.filter("changed").isEmpty()
    assert second_df.filter("changed").isEmpty()
    assert collect_sorted_rows(spark.read.parquet(second_path)) == collect_sorted_rows(
        first_df, "artist_id", "name", "popularity"
    )
