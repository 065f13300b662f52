"""Parquet sinks with idempotent batch writes. Files are never deleted."""

import re
from collections.abc import Collection, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from firstspin.operators.keys import first_per_key, union_rows
from firstspin.runtime import files
from firstspin.schemas import LONG
from firstspin.sources.tables import empty_frame

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/batch_id=(?P<batch>\d+)/attempt=\w+)/_SUCCESS"
)


class BatchTable:
    """An append-only table with one directory per micro-batch.

    Each attempt writes to a new directory and only committed attempts are read, so a crash
    mid-write requires no recovery.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.partition_by = partition_by

    def batches(self, only: int | None = None) -> dict[int, str]:
        """Map committed batch IDs to their directories, optionally filtered to batch ``only``."""
        batch_glob = "*" if only is None else only
        pattern = f"{files.literal(self.root)}/batch_id={batch_glob}/attempt=*/_SUCCESS"
        markers = map(
            _SUCCESS_MARKER_PATTERN.fullmatch, files.glob_paths(self.spark, pattern)
        )
        return {int(marker["batch"]): marker["folder"] for marker in markers}

    def __contains__(self, batch_id: int) -> bool:
        return bool(self.batches(only=batch_id))

    def append(
        self, df: DataFrame, batch_id: int, partitions: Collection[str] = ()
    ) -> None:
        """Write the batch unless it is already committed.

        The directories in ``partitions`` are created even if they receive no rows.
        """
        if batch_id in self:
            return
        attempt_dir = f"{self.root}/batch_id={batch_id}/attempt=a{uuid4().hex}"
        for partition in partitions:
            files.make_folder(self.spark, f"{attempt_dir}/{partition}")
        df.to(self.schema).write.partitionBy(*self.partition_by).mode("append").parquet(
            attempt_dir
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        single_batch_id = batch_ids[0] if batch_ids and len(batch_ids) == 1 else None
        batch_dirs = [
            batch_dir
            for batch_id, batch_dir in self.batches(single_batch_id).items()
            if batch_ids is None or batch_id in batch_ids
        ]
        return self.read_folders(batch_dirs)

    def read_folders(self, paths: Collection[str]) -> DataFrame:
        """Read the given batch or partition directories, which must be committed."""
        schema = StructType([*self.schema, StructField("batch_id", LONG)])
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*map(files.literal, paths)).select(*schema.names)


class DatedTable:
    """A table with dynamic partition overwrite on ``run_date``.

    Each write is a batch, and each date is read from the latest committed batch that contains it.
    Overwrites are therefore atomic: readers see either all of a date's old rows or all new ones.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self._editions = BatchTable(spark, root, schema, partition_by=["run_date"])

    def replace(self, df: DataFrame, run_dates: Collection[date] = ()) -> None:
        """Overwrite the date partitions in ``df`` and clear any others listed in ``run_dates``."""
        batch_id = max(self._editions.batches(), default=-1) + 1
        self._editions.append(
            df, batch_id, [f"run_date={run_date}" for run_date in run_dates]
        )

    def read(self) -> DataFrame:
        latest_partitions = {
            partition.rpartition("=")[2]: partition
            for _, batch_dir in sorted(self._editions.batches().items())
            for partition in files.glob_paths(
                self.spark, f"{files.literal(batch_dir)}/run_date=*"
            )
        }
        return self._editions.read_folders(latest_partitions.values()).drop("batch_id")


class KeyedTable:
    """A merge-on-read table with one current row per key, maintained by upserts.

    A batch writes only its changed rows, so its cost is independent of table size. Every
    ``merge_every`` batches, a full snapshot is written instead to bound read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        merge_every: int = 16,
    ):
        self.key = key
        self.merge_every = merge_every
        self._changes = BatchTable(spark, f"{root}/changes", schema)
        self._merged = BatchTable(spark, f"{root}/merged", schema)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert the rows, replacing existing rows with the same key."""
        last_merge_id, change_ids = self._current_batches()
        if batch_id <= max(change_ids, default=last_merge_id):
            # A stateful stream commits its state only when the batch's rows are consumed.
            df.write.format("noop").mode("append").save()
        elif len(change_ids) + 1 < self.merge_every:
            self._changes.append(df, batch_id)
        else:
            updates_df = df.withColumn("batch_id", lit(batch_id))
            self._merged.append(
                self._latest(union_rows(self._history(), updates_df)), batch_id
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._history())

    def _current_batches(self) -> tuple[int, list[int]]:
        last_merge_id = max(self._merged.batches(), default=-1)
        return last_merge_id, [
            batch for batch in self._changes.batches() if batch > last_merge_id
        ]

    def _history(self) -> DataFrame:
        last_merge_id, change_ids = self._current_batches()
        return union_rows(
            self._merged.read([last_merge_id]), self._changes.read(change_ids)
        )

    def _latest(self, history_df: DataFrame) -> DataFrame:
        with_age_df = history_df.withColumn("age", -col("batch_id"))
        return first_per_key(with_age_df, self.key, ["age"]).drop("age", "batch_id")
