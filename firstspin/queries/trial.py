"""Fixed parameters for the built-in queries, and scratch copies for queries that write data."""

from collections.abc import Iterable, Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firstspin.plans.announce import MailingConfig
from firstspin.runtime import files
from firstspin.runtime.staging import new_scratch_path
from firstspin.schemas import CATALOG
from firstspin.sources.catalog import Catalog, Layout, copy_catalog
from firstspin.sources.outbox import Outbox
from firstspin.sources.tables import read_tables, table_path

RUN_DATE = date(2024, 1, 3)
MAILING = MailingConfig(sender="digest@example.com")

_BYTES_PER_BUCKET = 32 << 20


class InjectedFailure(RuntimeError):
    """A failure raised deliberately to test recovery."""


def choose_scratch_layout(
    spark: SparkSession, data_dir: str, ingests: bool = True
) -> Layout:
    """Return the default layout with a bucket count sized for the track data in ``data_dir``.

    Date-partitioned tables get only as many buckets as their own size requires. If ``ingests`` is
    true, they are assumed to grow at the same rate as the tracks table.
    """

    def get_total_bytes(*table_names: str) -> int:
        paths = (table_path(data_dir, name) for name in table_names)
        return sum(
            files.size(spark, path) for path in paths if files.exists(spark, path)
        )

    stored_bytes = get_total_bytes("tracks")
    landed_bytes = get_total_bytes("track_pages", "landed_lines")
    buckets = 1 + (stored_bytes + landed_bytes) // _BYTES_PER_BUCKET
    if not stored_bytes:
        return Layout(buckets=buckets)
    projected_bytes = stored_bytes + landed_bytes if ingests else stored_bytes
    table_buckets = {
        name: min(
            buckets,
            1
            + get_total_bytes(name)
            * projected_bytes
            // stored_bytes
            // _BYTES_PER_BUCKET,
        )
        for name, table in CATALOG.items()
        if table.partition_by
    }
    return Layout(buckets=buckets, table_buckets=table_buckets)


def create_scratch_catalog(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = CATALOG
) -> Catalog:
    """Create a writable copy of the catalog found in ``data_dir``."""
    root = new_scratch_path(spark, "catalog")
    layout = choose_scratch_layout(spark, data_dir)
    return copy_catalog(spark, read_tables(spark, data_dir), root, layout, table_names)


def create_scratch_outbox(spark: SparkSession) -> Outbox:
    return Outbox(spark, new_scratch_path(spark, "outbox"))


def build_table_report(spark: SparkSession, **columns: Mapping[str, int]) -> DataFrame:
    """Build a DataFrame of the given counts, with one row per catalog ``table_name``."""
    values = {
        column: [counts[name] for name in CATALOG] for column, counts in columns.items()
    }
    return spark.createDataFrame(pa.table({"table_name": list(CATALOG), **values}))
