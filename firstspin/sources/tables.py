"""Read tables from a catalog or from a directory of ``<name>.parquet`` datasets."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firstspin.operators.skimming import LazyTables, chain_tables
from firstspin.runtime import files
from firstspin.schemas import (
    ARCHIVE_CREDITS,
    CATALOG,
    IMPORTED_ARTISTS,
    LANDED_LINES,
    RECIPIENTS,
    RESPONSES,
    Tables,
    drop_fields,
)
from firstspin.sources.catalog import is_catalog, open_catalog

SCHEMAS = {
    **{response.table: response.landed_schema for response in RESPONSES},
    **{name: table.schema for name, table in CATALOG.items()},
    "landed_lines": LANDED_LINES,
    "recipients": RECIPIENTS,
    "imported_artists": IMPORTED_ARTISTS,
    "archive_credits": ARCHIVE_CREDITS,
}


def table_path(root: str, name: str) -> str:
    return f"{root}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, skip: Collection[str] = ()
) -> DataFrame:
    """Read an existing Parquet table with its declared schema, minus nested fields in ``skip``."""
    return spark.read.schema(drop_fields(SCHEMAS[name], skip)).parquet(
        table_path(root, name)
    )


def read_tables(spark: SparkSession, root: str) -> Tables:
    """Lazily load the tables under ``root`` by name. Only those accessed need to exist."""
    parquet_tables = LazyTables(
        SCHEMAS, lambda name, _keys, _dates: read_table(spark, root, name)
    )
    if is_catalog(spark, root):
        return chain_tables(open_catalog(spark, root).tables(), parquet_tables)
    return parquet_tables


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select().to(schema)


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(files.literal(path)).select(*schema.names)


def scan_recipients(spark: SparkSession, path: str) -> DataFrame:
    """Read the digest subscriptions. A missing path raises instead of returning no rows."""
    return spark.read.schema(RECIPIENTS).parquet(path)
