"""A bucketed Parquet table that supports file pruning by key and date.

Each write creates a new directory (a segment) and a key index (a summary) that maps keys to the
segment's files. A segment becomes visible once it is recorded in the commit log. Reads and writes
use native Spark I/O through an external table partitioned by segment and date. Summaries can be
merged across segments, so lookups do not have to open one for each day of the table's history.

    <root>/data/segment=<name>/[<date column>=<date>/]*.parquet
    <root>/keys/segment=<name>/*.parquet
    <root>/log/

This module never deletes committed files, so readers can keep using the snapshot they opened.
"""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod

from firstspin.functions.hashing import DIGEST_BITS, key_digest
from firstspin.operators.joins import KeyScanFilter
from firstspin.operators.keys import new_rows
from firstspin.runtime import files
from firstspin.runtime.staging import Staged
from firstspin.schemas import CatalogTable
from firstspin.sources.commit_log import CommitLog, Version

SMALL_FILE_BYTES = 16 << 20
TARGET_FILE_BYTES = 128 << 20
# Approximate limit on files per compaction pass, which bounds the size of the broadcast file list.
MAX_MERGED_FILES = 50_000

# Parquet skips data by page, so a selective lookup reads about one summary page per key.
_SUMMARY_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary#key_digest": "false",
    "parquet.writer.version": "v2",
}
# Reading any page of a column also reads its dictionary page.
_DICTIONARY_BYTES = 32 << 10
# Above this many files, opening them sequentially is slower than shuffling their keys.
_FILES_PER_TASK = 32
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
_PATH = re.compile(r"segment=(\w+)/(?:\w+=([\w-]+)/)?[^_]*(?:_(\d+))?\..*")


class DataFile(NamedTuple):
    """A file's path relative to the data directory, its size, and metadata parsed from the path."""

    path: str
    size: int
    segment: str
    day: str | None
    bucket: str | None

    @staticmethod
    def parse(path: str, size: int = 0) -> "DataFile":
        segment, day, bucket = _PATH.fullmatch(path).groups()
        return DataFile(path, size, segment, None if day == _NO_DATE else day, bucket)

    @property
    def crc(self) -> int:
        """The CRC32 of the path, which identifies the file in a summary."""
        return crc32(self.path.encode())


@dataclass
class Segment:
    """The files from one write and their sizes. Not visible to readers until committed."""

    name: str = field(default_factory=lambda: f"s{uuid4().hex}")
    sizes: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of some or all files in a table version, isolated from later commits."""

    table: "IndexedTable"
    version: Version
    files: Sequence[DataFile]

    def on(self, dates: Collection[date]) -> "Snapshot":
        """Prune to the given date partitions. No-op if the table is not partitioned by date."""
        if not self.table.declared.partition_by:
            return self
        days = {day.isoformat() for day in dates}
        return replace(self, files=[file for file in self.files if file.day in days])

    def holding(self, keys: KeyScanFilter) -> "Snapshot":
        """Prune to files matching ``keys`` on the first key column. May keep false positives."""
        if len(self.files) < 2 or not keys.is_selective:
            return self
        summaries_df = self.table.summaries(
            {self.summary_of(file) for file in self.files}
        )
        matches_df = (
            keys.among_digests(summaries_df, "key_digest").select("file_crc").distinct()
        )
        matched_crcs = set(matches_df.toArrow()["file_crc"].to_pylist())
        return replace(
            self, files=[file for file in self.files if file.crc in matched_crcs]
        )

    def summary_of(self, file: DataFile) -> str:
        return self.version.summaries[file.segment]

    def read(self, *extra_cols: Column) -> DataFrame:
        """Read this snapshot's files without listing other directories or opening other files."""
        segments = {f.segment for f in self.files}
        days = {f.day for f in self.files}
        all_files = map(DataFile.parse, (*self.version.sizes, *self.version.retired))
        file_count = sum(
            file.segment in segments and file.day in days for file in all_files
        )
        return self.table.scan(
            self.files, *extra_cols, whole_folders=file_count == len(self.files)
        )

    def skim(
        self, keys: KeyScanFilter | None, dates: Collection[date] | None
    ) -> DataFrame:
        """Read a superset of the rows matching ``keys`` and ``dates``. None disables a filter.

        Looking up many keys in the summaries costs an extra broadcast and shuffle, which is only
        worthwhile when the data is much larger than the key set.
        """
        snapshot = self if dates is None else self.on(dates)
        if keys is None or keys.is_dense_in(sum(file.size for file in snapshot.files)):
            return snapshot.read()
        return snapshot.holding(keys).read()


class IndexedTable:
    """A table under ``root``, hash-bucketed by key unless ``buckets`` is None.

    Files are sorted by key, and a selective lookup reads about ``page_rows`` rows per key.
    Key uniqueness is not enforced, so run only one ingest at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        declared: CatalogTable,
        buckets: int | None,
        page_rows: int = 2000,
    ):
        self.spark = spark
        self.root = root
        self.declared = declared
        self.buckets = buckets
        self._page_rows = page_rows
        self._log = CommitLog(spark, f"{root}/log")
        self._registered_folders: set[tuple[str, str | None]] = set()

    def snapshot(self) -> Snapshot:
        version = self._log.latest()
        return Snapshot(
            self, version, [DataFile.parse(*file) for file in version.sizes.items()]
        )

    def append(self, rows: DataFrame, sources: Collection[str] = ()) -> None:
        """Append rows and record their ``sources`` in the same commit."""
        self._swap(self.arranged(rows), (), sources)

    def append_staged(self, rows: Staged, sources: Collection[str] = ()) -> None:
        """Append staged rows, skipping the Spark job if the row count is zero."""
        if rows.row_count:
            self.append(rows.frame, sources)
        else:
            self.publish(Segment(), sources=sources)

    def upsert(self, rows: Staged, sources: Collection[str] = ()) -> None:
        """Insert or replace rows by key, rewriting only the files that contain those keys."""
        key_cols = self.declared.key
        columns = self.declared.schema.names
        affected = self.snapshot().holding(KeyScanFilter(rows, key_cols[0]))
        unchanged_df = new_rows(affected.read(), rows.frame, key_cols)
        merged_df = unchanged_df.unionByName(rows.frame.select(*columns))
        self._swap(self.arranged(merged_df), affected.files, sources)

    def compact(
        self, small_bytes: int = SMALL_FILE_BYTES, target_bytes: int = TARGET_FILE_BYTES
    ) -> int:
        """Compact to at most one small file per date and bucket. Return the input file count."""
        merged_count = 0
        while groups := plan_merges(
            (snapshot := self.snapshot()).files, small_bytes, target_bytes
        ):
            input_files = [file for group in groups for file in group]
            group_ids = [
                group_id for group_id, group in enumerate(groups) for _ in group
            ]
            plan = pa.table(
                {"_path": [file.path for file in input_files], "_group": group_ids}
            )
            df = replace(snapshot, files=input_files).read(
                self._file_path().alias("_path")
            )
            grouped_df = df.join(broadcast(self.spark.createDataFrame(plan)), "_path")
            num_tasks = max(
                self._cores, 2 * sum(file.size for file in input_files) // target_bytes
            )
            self._swap(grouped_df.repartition(num_tasks, "_group"), input_files)
            merged_count += len(input_files)
        return merged_count

    def merge_summaries(self, small_bytes: int = TARGET_FILE_BYTES) -> int:
        """Merge the summaries selected by ``plan_summary_merge`` and return their count.

        No data files are read or written. Entries for replaced files are dropped.
        """
        snapshot = self.snapshot()
        covered_bytes = Counter()
        for file in snapshot.files:
            covered_bytes[snapshot.summary_of(file)] += file.size
        if to_merge := plan_summary_merge(covered_bytes, small_bytes):
            data_files = [
                file for file in snapshot.files if snapshot.summary_of(file) in to_merge
            ]
            live_df = self.spark.createDataFrame(
                pa.table({"file_crc": [f.crc for f in data_files]})
            )
            entries_df = self.summaries(to_merge).join(live_df, "file_crc", "left_semi")
            with self.new_segment() as merged:
                self._write_summary(merged.name, entries_df, data_files)
                self._log.publish(
                    {}, (), (), {file.segment: merged.name for file in data_files}
                )
        return len(to_merge)

    def unreferenced(self) -> list[str]:
        """List paths that a retention job can delete once earlier readers and writers finish.

        These are replaced data files and summaries, plus orphan files left by killed writers.
        """
        snapshot = self.snapshot()
        root = files.qualify_path(self.spark, self.root)
        in_use = {
            "data": {*snapshot.version.summaries},
            "keys": {*snapshot.version.summaries.values()},
        }
        unused_dirs = (
            path
            for kind, names in in_use.items()
            for path in files.glob_paths(
                self.spark, f"{files.literal(root)}/{kind}/segment=*"
            )
            if path.rpartition("=")[2] not in names
        )
        return [
            *unused_dirs,
            *(f"{root}/data/{path}" for path in sorted(snapshot.version.retired)),
        ]

    @contextmanager
    def new_segment(self) -> Iterator[Segment]:
        """Yield a segment to ``write`` and ``publish``. Delete it on exit if it is uncommitted."""
        segment = Segment()
        try:
            yield segment
        finally:
            version = self._log.latest()
            is_summary = segment.name in version.summaries.values()
            if version.sizes.keys().isdisjoint(segment.sizes) and not is_summary:
                for kind in ("data", "keys"):
                    fs, path = files.resolve_hadoop_path(
                        self.spark, self._folder(kind, segment.name)
                    )
                    fs.delete(path, True)

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition rows so that a write produces one file per date and bucket."""
        typed_df = rows.to(self.declared.schema)
        key_cols = self.declared.key
        partition_cols = self.declared.partition_by
        if not self.buckets:
            # Rebalancing coalesces a small date partition into one file and splits a large one.
            return typed_df.hint("rebalance", *partition_cols)
        if not partition_cols:
            return typed_df.repartition(self.buckets, *key_cols)
        bucket = pmod(F.hash(*key_cols), lit(self.buckets))
        return typed_df.repartition(
            max(self.buckets, self._cores), *partition_cols, bucket
        )

    def write(self, segment: Segment, rows: DataFrame) -> None:
        """Write rows repartitioned by ``arranged`` to a new segment and build its key summary."""
        partition_cols = self.declared.partition_by
        segment_dir = self._folder("data", segment.name)
        data_cols = (
            name for name in self.declared.schema.names if name not in partition_cols
        )
        # Use a separate table per segment so that writers never share a temporary directory.
        target_table = self._external_table(segment_dir, partition_cols)
        try:
            rows.select(*data_cols, *partition_cols).write.insertInto(target_table)
        finally:
            self.spark.sql(f"DROP TABLE {target_table}")

        pattern = f"{files.literal(segment_dir)}/{'*/' * len(partition_cols)}part-*"
        for path, size in files.sizes(self.spark, pattern).items():
            segment.sizes[path[path.rindex(f"segment={segment.name}") :]] = size
        if written_files := [DataFile.parse(*file) for file in segment.sizes.items()]:
            digest = key_digest(col(self.declared.key[0])).alias("key_digest")
            written_df = self.scan(
                written_files, F.crc32(self._file_path()).alias("file_crc")
            )
            self._write_summary(
                segment.name, written_df.select(digest, "file_crc"), written_files
            )

    def publish(
        self,
        segment: Segment,
        replaced: Iterable[DataFile] = (),
        sources: Collection[str] = (),
    ) -> None:
        """Commit a segment and remove the ``replaced`` files from the table's latest version."""
        removed_paths = [file.path for file in replaced]
        if segment.sizes or removed_paths or sources:
            self._log.publish(segment.sizes, removed_paths, sources)

    def summaries(self, names: Iterable[str]) -> DataFrame:
        """Read the named summaries, which map each ``key_digest`` to its file's ``file_crc``."""
        paths = (files.literal(self._folder("keys", name)) for name in names)
        return self.spark.read.schema("key_digest bigint, file_crc bigint").parquet(
            *paths
        )

    def scan(
        self,
        data_files: Sequence[DataFile],
        *extra_cols: Column,
        whole_folders: bool = True,
    ) -> DataFrame:
        """Scan the files' segments and dates, or only the files if ``whole_folders`` is False."""
        self._register({(file.segment, file.day) for file in data_files})
        df = self.spark.table(self._name).filter(
            _build_in_predicate("segment", {f.segment for f in data_files})
        )
        for column in self.declared.partition_by:
            df = df.filter(
                _build_in_predicate(column, {file.day for file in data_files}, "DATE")
            )
        if not whole_folders:
            df = df.filter(
                _build_in_predicate(
                    self._file_path_sql, {file.path for file in data_files}
                )
            )
        return df.select(*self.declared.schema.names, *extra_cols)

    def _swap(
        self,
        rows: DataFrame,
        replaced: Iterable[DataFile],
        sources: Collection[str] = (),
    ) -> None:
        with self.new_segment() as segment:
            self.write(segment, rows)
            self.publish(segment, replaced, sources)

    def _write_summary(
        self, name: str, df: DataFrame, data_files: Sequence[DataFile]
    ) -> None:
        """Write a summary range-partitioned by digest, so each key lookup reads only one file."""
        num_tasks = sum(file.size for file in data_files) // TARGET_FILE_BYTES + 1
        if num_tasks == 1:
            should_shuffle = len(data_files) > _FILES_PER_TASK
            partitioned_df = df.repartition(1) if should_shuffle else df.coalesce(1)
        else:
            partition_id = expr(
                f"int(key_digest DIV {(1 << DIGEST_BITS) // num_tasks + 1})"
            )
            partitioned_df = df.distinct().repartitionById(num_tasks, partition_id)
        writer = partitioned_df.sortWithinPartitions("key_digest").write.options(
            **_SUMMARY_OPTIONS
        )
        writer.parquet(self._folder("keys", name))

    def _folder(self, kind: str, segment: str) -> str:
        return f"{self.root}/{kind}/segment={segment}"

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    @property
    def _file_path_sql(self) -> str:
        return f"substring_index(_metadata.file_path, '/', {-2 - len(self.declared.partition_by)})"

    def _file_path(self) -> Column:
        return expr(self._file_path_sql)

    @cached_property
    def _name(self) -> str:
        return self._external_table(
            f"{self.root}/data", ("segment", *self.declared.partition_by)
        )

    def _external_table(self, path: str, partition_cols: Sequence[str]) -> str:
        """Register ``path`` as an external table, which bucketing requires, and return its name."""
        key_sql = ", ".join(self.declared.key)
        location = (
            files.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        clustering = f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.buckets} BUCKETS "
        ddl = (
            f"({self.declared.schema.toDDL()}{', segment STRING' * ('segment' in partition_cols)}) "
            "USING parquet "
            f"OPTIONS ('parquet.page.row.count.limit' {self._page_rows}, "
            f"'parquet.dictionary.page.size' {_DICTIONARY_BYTES}, maxRecordsPerFile 0) "
            + (
                f"PARTITIONED BY ({', '.join(partition_cols)}) "
                if partition_cols
                else ""
            )
            + (clustering if self.buckets else "")
            + f"LOCATION '{location}'"
        )
        name = f"firstspin_{hashlib.sha256(ddl.encode()).hexdigest()[:24]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {ddl}")
        return name

    def _register(self, partitions: set[tuple[str, str | None]]) -> None:
        """Register the given partitions in the session catalog without full partition discovery."""

        def format_partition_spec(segment: str, day: str | None) -> str:
            value = f"'{day}'" if day else "NULL"
            date_specs = (
                f", {column} = {value}" for column in self.declared.partition_by
            )
            return f"PARTITION (segment = '{segment}'{''.join(date_specs)})"

        if missing := partitions - self._registered_folders:
            partition_specs = " ".join(
                format_partition_spec(*partition) for partition in missing
            )
            self.spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_specs}"
            )
            self._registered_folders |= missing


def plan_merges(
    data_files: Sequence[DataFile], small_bytes: int, target_bytes: int
) -> list[list[DataFile]]:
    """Bin-pack small files by date and bucket into compaction groups, one per output file.

    Files written close in time stay together, so lookups of recent keys can still skip old files.
    """
    groups_by_key = defaultdict(lambda: [[]])
    group_bytes = defaultdict(int)
    for file in data_files:
        if file.size < small_bytes:
            group_key = file.day, file.bucket
            groups = groups_by_key[group_key]
            if (
                group_bytes[group_key] >= target_bytes
                or len(groups[-1]) >= MAX_MERGED_FILES
            ):
                groups.append([])
                group_bytes[group_key] = 0
            groups[-1].append(file)
            group_bytes[group_key] += file.size
    plan, file_budget = [], MAX_MERGED_FILES
    for groups in groups_by_key.values():
        for group in groups:
            if 1 < len(group) <= file_budget:
                plan.append(group)
                file_budget -= len(group)
    return plan


def plan_summary_merge(covered_bytes: Mapping[str, int], small_bytes: int) -> set[str]:
    """Select the summaries to merge, based on the bytes of data each one covers.

    After the merge, at most one summary is small and each covers more data than all smaller ones
    combined. The summary count and write amplification thus grow logarithmically with table size.
    """
    sorted_names = sorted(covered_bytes, key=covered_bytes.get)
    cumulative_bytes = 0
    merge_count = 0
    for rank, name in enumerate(sorted_names, start=1):
        if covered_bytes[name] < small_bytes or covered_bytes[name] <= cumulative_bytes:
            merge_count = rank
        cumulative_bytes += covered_bytes[name]
    return set(sorted_names[:merge_count]) if merge_count > 1 else set()


def _build_in_predicate(
    value: str, literals: Collection[str | None], kind: str = ""
) -> str:
    """Build a SQL IN predicate. Much faster than building a Column for thousands of literals."""
    in_list = ", ".join(
        f"{kind}'{literal}'" for literal in sorted(filter(None, literals))
    )
    return f"{value} IN ({in_list or 'NULL'})" + f" OR {value} IS NULL" * (
        None in literals
    )
