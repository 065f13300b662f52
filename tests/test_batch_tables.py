"""Tests for job output tables: paths with glob characters and atomic replacement."""

import pytest

from firstspin.runtime import files
from firstspin.schemas import DATE, LONG, build_struct
from firstspin.sources.batch_tables import BatchTable, DatedTable
from firstspin.sources.tables import read_output
from tests.builders import day, collect_sorted_rows

DATED_SCHEMA = build_struct(run_date=DATE, id=LONG)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "a label's [old] {outbox}")


def make_daily_rows(spark, day_number, row_count):
    return spark.range(0, row_count, 1, 1).selectExpr(
        f"DATE'{day(day_number)}' AS run_date", "id"
    )


def test_batch_append_is_idempotent_in_path_with_glob_characters(spark, root):
    table = BatchTable(spark, root, DATED_SCHEMA)
    table.append(make_daily_rows(spark, 3, 1), 0)
    table.append(make_daily_rows(spark, 3, 2), 0)
    assert collect_sorted_rows(table.read()) == [(day(3), 0, 0)]


def test_reads_output_from_path_with_glob_characters(spark, root):
    make_daily_rows(spark, 3, 1).write.parquet(root)
    assert collect_sorted_rows(read_output(spark, root, DATED_SCHEMA)) == [(day(3), 0)]


def test_dates_with_and_without_rows_are_replaced_atomically(spark, root, monkeypatch):
    table = DatedTable(spark, root, DATED_SCHEMA)
    table.replace(
        make_daily_rows(spark, 3, 1)
        .union(make_daily_rows(spark, 4, 1))
        .union(make_daily_rows(spark, 5, 1))
    )
    before = collect_sorted_rows(table.read())

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "make_folder")
        table.replace(make_daily_rows(spark, 3, 2), [day(3), day(4)])
    assert collect_sorted_rows(table.read()) == before

    table.replace(make_daily_rows(spark, 3, 2), [day(3), day(4)])
    assert collect_sorted_rows(table.read()) == [(day(3), 0), (day(3), 1), (day(5), 0)]
