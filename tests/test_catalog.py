import pytest

from firstspin.operators.credits import build_card_index
from firstspin.operators.keys import mark_stored
from firstspin.quality.catalog import audit_catalog_keys
from firstspin.schemas import CATALOG
from firstspin.sources.catalog import Layout, copy_catalog, init_catalog, row_counts
from firstspin.sources.tables import read_tables
from tests.builders import album, collect_catalog_rows, day, collect_sorted_rows, single
from tests.plans import final_plan


@pytest.mark.parametrize("layout", [Layout(), Layout(buckets=None)], ids=str)
def test_catalog_starts_empty_and_preserves_rows_on_reopen(
    spark, awkward_folder, tmp_path, layout
):
    root = str(tmp_path / "the label's catalog")
    source_tables = read_tables(spark, awkward_folder)
    catalog = init_catalog(spark, root, layout)
    assert row_counts(catalog.tables()) == dict.fromkeys(CATALOG, 0)
    assert all(
        catalog.read(name).schema == table.schema for name, table in CATALOG.items()
    )

    catalog.load(source_tables)
    for table in spark.catalog.listTables(pattern="firstspin_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened = init_catalog(spark.newSession(), root)

    assert reopened.layout == layout
    assert collect_catalog_rows(reopened) == {
        name: collect_sorted_rows(source_tables[name]) for name in CATALOG
    }


def test_copy_rejects_existing_directory(spark, make_tables, tmp_path):
    with pytest.raises(FileExistsError):
        copy_catalog(spark, make_tables(), str(tmp_path))


def test_init_rejects_tables_with_unknown_layout(spark, make_folder):
    with pytest.raises(ValueError, match="unknown layout"):
        init_catalog(spark, make_folder())


def test_key_audit_counts_duplicate_and_null_keys(make_tables):
    tables = make_tables(
        album_track=[("a", "t", 1), ("a", "t", 2), ("a", None, 3), ("b", "t", 1)]
    )
    assert collect_sorted_rows(audit_catalog_keys(tables).filter("row_count > 0")) == [
        ("album_track", 4, 1, 1)
    ]


def test_date_filter_prunes_other_partitions(spark, make_tables, tmp_path):
    source_tables = make_tables(
        albums=[album("old", 2), album("new", 3)],
        tracks=[single("old-song", 2), single("new-song", 3)],
        artists=[("a", "A", 1)],
        album_artist=[("old", "a"), ("new", "a")],
        track_artist=[("old-song", "a"), ("new-song", "a")],
    )
    catalog = copy_catalog(spark, source_tables, str(tmp_path / "catalog"))
    other_date_files = list(tmp_path.glob(f"catalog/**/*={day(2)}/*.parquet"))
    assert len(other_date_files) == 2
    for file in other_date_files:
        file.write_text("Corrupted on purpose: reading this file would fail the test.")

    assert collect_sorted_rows(
        build_card_index(catalog.tables(), day(3)), "item_id"
    ) == [("new",), ("new-song",)]


def test_bucketing_avoids_shuffling_stored_keys(session_with, awkward_folder, tmp_path):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source_tables = read_tables(spark, awkward_folder)
    catalog = copy_catalog(
        spark, source_tables, str(tmp_path / "c"), Layout(buckets=8), ["tracks"]
    )

    marked_df = mark_stored(
        source_tables["tracks"], catalog.read("tracks"), ["track_id"]
    )
    assert final_plan(marked_df).count("Exchange hashpartitioning") == 1
    assert all(row.is_stored for row in marked_df.collect())
