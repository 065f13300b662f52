"""Tests for IndexedTable data skipping and snapshot isolation across appends and compactions."""

from dataclasses import replace
from itertools import pairwise
from math import log2
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, raise_error, when

from firstspin.operators.joins import KeyScanFilter
from firstspin.plans.compaction import CompactionReport, compact_tables
from firstspin.queries.storage import FailingCompactionTable
from firstspin.queries.trial import InjectedFailure
from firstspin.runtime import files
from firstspin.runtime.concurrency import map_concurrently
from firstspin.runtime.staging import Staged
from firstspin.schemas import DATE, LONG, TEXT, CatalogTable, build_struct
from firstspin.sources import indexed_table
from firstspin.sources.indexed_table import (
    DataFile,
    IndexedTable,
    Segment,
    plan_merges,
    plan_summary_merge,
)
from tests.builders import day, collect_sorted_rows
from tests.meters import metered, traffic

TABLE_SPEC = CatalogTable(
    build_struct(key=TEXT, day=DATE, value=LONG), ("key",), ("day",)
)


@pytest.fixture
def open_table(spark, tmp_path):
    root = str(tmp_path / "a label's [old] table")
    return lambda buckets=2, session=spark: IndexedTable(
        session, root, TABLE_SPEC, buckets
    )


def make_numbered_rows(spark, start, stop, days=1):
    """Build sequential rows spread round-robin over `days` dates, the first of which is null."""
    day_sql = f"date_add(DATE'2023-12-31', nullif(int(id % {days}), 0)) AS day"
    return spark.range(start, stop, 1, 1).selectExpr(
        "md5(string(id)) AS key", day_sql, "id AS value"
    )


def list_parquet_files(table) -> set[Path]:
    return set(Path(table.root).rglob("*.parquet"))


@pytest.mark.parametrize(
    "wanted", [5, 500, 5000], ids=["sought", "listed", "broadcast"]
)
def test_lookup_reads_only_files_with_matching_keys(spark, open_table, wanted):
    table = open_table()
    for start in range(0, 30_000, 6000):
        table.append(make_numbered_rows(spark, start, start + 6000))
    lookup_keys = Staged(
        make_numbered_rows(spark, 6000, 6000 + wanted).union(
            make_numbered_rows(spark, -9, 0)
        )
    )

    pruned = table.snapshot().holding(KeyScanFilter(lookup_keys, "key"))
    for file in {*table.snapshot().files} - {*pruned.files}:
        Path(table.root, "data", file.path).write_text(
            "Corrupted on purpose: never to be read."
        )
    assert len(pruned.files) <= 2
    assert pruned.read().join(lookup_keys.frame, "key", "left_semi").count() == wanted


def test_large_lookup_probes_summaries_only_when_table_is_much_larger(
    spark, open_table
):
    table = open_table()
    for start in (0, 40_000):
        table.append(make_numbered_rows(spark, start, start + 40_000))
    lookup_keys = Staged(make_numbered_rows(spark, 0, 40_000))
    key_filter = KeyScanFilter(lookup_keys, "key")
    snapshot = table.snapshot()
    with traffic(spark) as metrics:
        df = snapshot.skim(key_filter, None)
    assert (metrics.collected, metrics.shuffled_rows) == (0, 0)
    assert df.join(lookup_keys.frame, "key", "left_semi").count() == 40_000

    large_snapshot = replace(
        snapshot, files=[file._replace(size=1 << 30) for file in snapshot.files]
    )
    assert large_snapshot.skim(key_filter, None).count() == 40_000


def test_lookup_skips_other_files_in_same_directory(spark, open_table):
    table = open_table(buckets=8)
    table.append(make_numbered_rows(spark, 0, 400))
    pruned = table.snapshot().holding(
        KeyScanFilter(Staged(make_numbered_rows(spark, 7, 8)), "key")
    )
    for file in {*table.snapshot().files} - {*pruned.files}:
        Path(table.root, "data", file.path).write_text(
            "Corrupted on purpose: never to be read."
        )
    assert len(pruned.files) == 1 and (7,) in collect_sorted_rows(
        pruned.read(), "value"
    )


def test_small_lookup_skips_most_parquet_pages(spark, open_table):
    table = open_table()
    table.append(make_numbered_rows(spark, 0, 400_000))
    key_filter = KeyScanFilter(Staged(make_numbered_rows(spark, 0, 12)), "key")
    with metered(spark) as metrics:
        assert (
            key_filter.narrow(
                table.snapshot().holding(key_filter).read(), "key"
            ).count()
            == 12
        )
    assert (
        metrics.bytes
        < sum(file.stat().st_size for file in list_parquet_files(table)) / 5
    )


def test_single_date_read_lists_and_registers_one_partition(spark, open_table):
    open_table(1).append(make_numbered_rows(spark, 0, 200, days=20))
    for registered in spark.catalog.listTables(pattern="firstspin_*"):
        spark.sql(f"DROP TABLE {registered.name}")

    with metered(spark) as metrics:
        df = open_table(1, spark.newSession()).snapshot().on([day(7)]).read()
        assert collect_sorted_rows(df, "day") == [(day(7),)] * 10
    (registered,) = spark.catalog.listTables(pattern="firstspin_*")
    assert (
        metrics.listed == spark.sql(f"SHOW PARTITIONS {registered.name}").count() == 1
    )


@pytest.mark.parametrize("buckets", [2, None])
def test_compaction_merges_fifty_appends_after_failed_attempts(
    spark, open_table, buckets
):
    table = open_table(buckets)

    def append_batch(start):
        table.append(make_numbered_rows(spark, start, start + 10, days=2))

    for offset in range(0, 490, 70):
        map_concurrently(spark, append_batch, range(offset, offset + 70, 10))
    old_snapshot, files_on_disk = table.snapshot(), list_parquet_files(table)

    with pytest.raises(InjectedFailure, match="while rewriting"):
        FailingCompactionTable(table).compact()
    assert (
        list_parquet_files(table) == files_on_disk
        and open_table(buckets).snapshot().files == old_snapshot.files
    )
    # Simulate a killed writer: the segment is fully written but never published.
    table.write(orphan_segment := Segment(), table.arranged(old_snapshot.read()))
    append_batch(490)

    assert open_table(buckets).compact() > 90
    compacted = open_table(buckets).snapshot()
    assert len(compacted.files) == 2 * (buckets or 1)
    assert collect_sorted_rows(compacted.read()) == collect_sorted_rows(
        make_numbered_rows(spark, 0, 500, days=2)
    )
    assert collect_sorted_rows(old_snapshot.read()) == collect_sorted_rows(
        make_numbered_rows(spark, 0, 490, days=2)
    )

    files_on_disk = list_parquet_files(table)
    assert table.compact() == 0 and list_parquet_files(table) == files_on_disk
    unreferenced = {Path(path.removeprefix("file:")) for path in table.unreferenced()}
    assert Path(table.root, "data", f"segment={orphan_segment.name}") in unreferenced
    live_files = {
        path for path in files_on_disk if unreferenced.isdisjoint([path, *path.parents])
    }
    assert len(live_files) == len(compacted.files) + 1


def test_compaction_skips_large_files_and_merges_in_batches(
    spark, open_table, monkeypatch
):
    monkeypatch.setattr(indexed_table, "MAX_MERGED_FILES", 2)
    table = open_table(1)
    table.append(
        make_numbered_rows(spark, 100, 2000).union(
            make_numbered_rows(spark, 1, 2, days=2)
        )
    )
    for start in (10, 20, 30):
        table.append(make_numbered_rows(spark, start, start + 4, days=2))
    before = table.snapshot()
    (large_file,) = (file for file in before.files if file.size > 20_000)

    table.compact(small_bytes=20_000)
    after = open_table(1).snapshot()
    assert large_file in after.files and len(after.files) == 3
    assert collect_sorted_rows(after.read()) == collect_sorted_rows(before.read())


@given(
    st.lists(
        st.tuples(
            st.integers(1, 30), st.sampled_from([None, "a"]), st.sampled_from("01")
        )
    )
)
def test_merge_plan_leaves_at_most_one_small_file_per_partition_and_bucket(file_specs):
    before = [
        DataFile(str(n), size, "s", *day_and_bucket)
        for n, (size, *day_and_bucket) in enumerate(file_specs)
    ]
    groups = plan_merges(before, small_bytes=16, target_bytes=40)
    after = [file for file in before if not any(file in group for group in groups)]
    after += [
        group[0]._replace(size=sum(file.size for file in group)) for group in groups
    ]

    small_file_buckets = [(file.day, file.bucket) for file in after if file.size < 16]
    assert len(small_file_buckets) == len(set(small_file_buckets)) and all(
        file.size < 40 + 16 for file in after
    )
    assert sum(file.size for file in after) == sum(file.size for file in before)
    assert all(
        len({(file.day, file.bucket) for file in group}) == 1 for group in groups
    )


def append_days(spark, table, days):
    """Append one batch of 100 rows per day, with values starting at 100 * the day number."""

    def append_day(day_number):
        df = make_numbered_rows(spark, 100 * day_number, 100 * day_number + 100)
        table.append(df.withColumn("day", lit(day(day_number))))

    map_concurrently(spark, append_day, days)


def test_lookup_opens_one_merged_summary_regardless_of_partition_count(
    spark, open_table
):
    table = open_table(1)
    key_filter = KeyScanFilter(Staged(make_numbered_rows(spark, 150, 153)), "key")

    def count_summaries_opened(snapshot):
        with metered(spark) as metrics:
            assert [file.day for file in snapshot.holding(key_filter).files] == [
                "2024-01-01"
            ]
        return metrics.listed

    append_days(spark, table, range(1, 11))
    old_snapshot = table.snapshot()
    assert compact_tables(spark, {"credits": table})["credits"] == CompactionReport(
        0, 0, 10
    )
    assert compact_tables(spark, {"albums": table})["albums"] == CompactionReport(
        0, 10, 10
    )
    assert (
        count_summaries_opened(old_snapshot),
        count_summaries_opened(open_table(1).snapshot()),
    ) == (10, 1)

    files_on_disk = list_parquet_files(table)
    assert table.merge_summaries() == 0 and list_parquet_files(table) == files_on_disk
    unreferenced = [Path(path.removeprefix("file:")) for path in table.unreferenced()]
    assert [folder.parent.name for folder in unreferenced] == ["keys"] * 10
    for file in (file for folder in unreferenced for file in folder.glob("*.parquet")):
        file.write_text("Corrupted on purpose: never to be read.")
    append_days(spark, table, [11])
    assert (
        table.merge_summaries() == 2 and count_summaries_opened(table.snapshot()) == 1
    )


def test_large_summary_is_range_partitioned_by_key_digest(
    spark, open_table, monkeypatch
):
    monkeypatch.setattr(indexed_table, "TARGET_FILE_BYTES", 30_000)
    table = open_table()
    df = make_numbered_rows(spark, 0, 3000)
    table.append(df.withColumn("key", expr("if(value < 1000, 'hot', key)")))

    summary_files = sorted(Path(table.root, "keys").rglob("*.parquet"))
    digests = [
        digest
        for file in summary_files
        for digest in pq.read_table(file)["key_digest"].to_pylist()
    ]
    assert len(summary_files) > 2 and len(digests) == 2001
    assert all(previous < current for previous, current in pairwise(digests))
    pruned = table.snapshot().holding(
        KeyScanFilter(Staged(make_numbered_rows(spark, 2999, 3000)), "key")
    )
    assert len(pruned.files) == 1 and (2999,) in collect_sorted_rows(
        pruned.read(), "value"
    )


@given(st.lists(st.integers(1, 1000), max_size=200))
def test_summary_count_grows_logarithmically(append_sizes):
    bytes_by_summary = {}
    for index, size in enumerate(append_sizes):
        bytes_by_summary[f"own {index}"] = size
        if to_merge := plan_summary_merge(bytes_by_summary, small_bytes=16):
            bytes_by_summary[f"merged {index}"] = sum(
                bytes_by_summary.pop(name) for name in to_merge
            )
        assert not plan_summary_merge(bytes_by_summary, small_bytes=16)
        assert len(bytes_by_summary) <= 2 + max(
            0, log2(sum(bytes_by_summary.values()) / 16)
        )


def test_failed_append_commits_no_rows_or_sources(spark, open_table):
    table = open_table()
    failing_col = when(col("value") < 5, col("value")).otherwise(
        raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            make_numbered_rows(spark, 0, 9).withColumn("value", failing_col),
            sources=["landed"],
        )
    assert table.snapshot().read().isEmpty() and not table.snapshot().version.sources


def test_upsert_rewrites_only_files_with_matching_keys(spark, open_table):
    table = open_table(4)
    for start in (0, 100):
        table.append(make_numbered_rows(spark, start, start + 100))
    files_before = table.snapshot().files

    table.upsert(Staged(make_numbered_rows(spark, 7, 8).withColumn("value", lit(-7))))
    after = open_table(4).snapshot()
    assert len({*files_before} - {*after.files}) == 1
    assert {*collect_sorted_rows(after.read(), "value")} == {
        (-7 if n == 7 else n,) for n in range(200)
    }
    assert after.read().count() == 200
