"""Lookup stores for landed track lists and artist profiles, indexed by key for selective reads."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, expr, sha2, struct, to_json

from firstspin.operators.joins import KeyScanFilter, skew_join
from firstspin.operators.skimming import LazyTables
from firstspin.runtime import files
from firstspin.runtime.concurrency import map_concurrently
from firstspin.runtime.staging import Staged, staging_scope
from firstspin.schemas import (
    ARTIST_PROFILE,
    TEXT,
    TRACK_PAGE,
    CatalogTable,
    ResponseSpec,
    Tables,
)
from firstspin.sources.catalog import DEFAULT_BUCKETS, Catalog
from firstspin.sources.indexed_table import IndexedTable
from firstspin.sources.tables import table_path


class ResponseStore:
    """Deduplicated responses of one kind, indexed by ``key``, with their earliest ``landed_at``.

    Responses are duplicates if all fields match, including nulls and array order. ``buckets``
    applies only to a new store; an existing store keeps its bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        response: ResponseSpec,
        key: str,
        buckets: int | None = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.response = response
        self.key = key
        partition_cols = tuple(
            name for name in response.request if name == "collection_date"
        )
        schema = response.landed_schema.add("content", TEXT)
        table_spec = CatalogTable(schema, (key, "content"), partition_cols)
        settings = files.read_or_create_settings(
            spark, f"{root}/_store.json", {"buckets": buckets}
        )
        self.table = IndexedTable(
            spark, root, table_spec, settings["buckets"], page_rows=100
        )

    def take(self, input_dir: str) -> None:
        """Ingest the Parquet files under ``input_dir`` that no successful run has processed.

        A file is reprocessed if its size or modification time has changed.
        """
        listing_df = self.spark.read.load(
            input_dir, "binaryFile", recursiveFileLookup=True
        )
        ids_df = listing_df.selectExpr(
            "concat_ws(' ', length, unix_millis(modificationTime), path)"
        )
        file_ids = set(ids_df.toArrow()[0].to_pylist())
        new_ids = file_ids - self.table.snapshot().version.sources
        if not new_ids:
            return
        paths = [file_id.split(" ", 2)[2] for file_id in new_ids]
        reader = self.spark.read.schema(self.response.landed_schema)
        if new_ids == file_ids and _is_one_table(
            files.qualify_path(self.spark, input_dir), paths
        ):
            df = reader.parquet(input_dir)
        else:
            df = reader.option("basePath", input_dir).parquet(
                *map(files.literal, paths)
            )
        with staging_scope():
            self.add(df, sources=new_ids)

    def add(self, df: DataFrame, sources: Collection[str] = ()) -> Staged:
        """Store new responses and return the deduplicated input, including any already stored.

        Responses whose payload fields are all null are failed lookups and are dropped.
        """
        request_cols = self.response.request
        key_cols = self.table.declared.key
        payload_cols = [
            name for name in self.response.schema.names if name not in request_cols
        ]
        row_json = to_json(
            struct(*self.response.schema.names), {"ignoreNullFields": "false"}
        )
        payload_aggs = (any_value(name).alias(name) for name in payload_cols)
        deduplicated = Staged(
            df.dropna(how="all", subset=payload_cols)
            .groupBy(*request_cols, sha2(row_json, 256).substr(1, 32).alias("content"))
            .agg(*payload_aggs, F.min("landed_at").alias("landed_at"))
        )
        keys = KeyScanFilter(deduplicated, self.key)
        pruned = self.table.snapshot().holding(keys)
        if not pruned.files:
            self.table.append_staged(deduplicated, sources)
            return deduplicated
        stored_df = keys.narrow(pruned.read(), self.key).selectExpr(
            *key_cols, "landed_at AS stored_at"
        )
        changes = Staged(
            deduplicated.frame.join(stored_df, list(key_cols), "left"),
            keep="stored_at IS NULL OR landed_at < stored_at",
            earlier=expr("count_if(landed_at < stored_at)"),
        )
        if changes.metrics["earlier"]:
            self.table.upsert(changes, sources)
        else:
            self.table.append_staged(changes, sources)
        return deduplicated

    def fetch(self, requested: Staged) -> DataFrame:
        """Return the responses in the current snapshot whose ``key`` appears in ``requested``."""
        keys = KeyScanFilter(requested, self.key)
        pruned_df = keys.narrow(self.table.snapshot().holding(keys).read(), self.key)
        matched_df = skew_join(
            pruned_df, requested.frame.select(self.key), self.key, "left_semi"
        )
        return matched_df.drop("content")


def _is_one_table(root: str, paths: Collection[str]) -> bool:
    """Check if reading ``root`` finds all ``paths``. Spark only descends into partition dirs."""
    return all(
        "=" in subdir for path in paths for subdir in path[len(root) :].split("/")[1:-1]
    )


def open_track_lists(
    spark: SparkSession, root: str, buckets: int | None = DEFAULT_BUCKETS
) -> ResponseStore:
    """Open or create the store of full track pages at ``root``, keyed by ``release_id``."""
    return ResponseStore(spark, root, TRACK_PAGE, "release_id", buckets)


class LookupStores:
    """The track list and artist profile stores located alongside a catalog's tables."""

    def __init__(self, catalog: Catalog):
        self.spark = catalog.spark
        root = f"{catalog.root}/lookups"
        buckets = catalog.layout.buckets
        self.stores = {
            "track_pages": open_track_lists(self.spark, f"{root}/track_pages", buckets),
            "artist_profiles": ResponseStore(
                self.spark,
                f"{root}/artist_profiles",
                ARTIST_PROFILE,
                "artist_id",
                buckets,
            ),
        }

    def catch_up(self, landing_dir: str) -> Tables:
        """Ingest new files from the landing directory and return the updated ``tables``."""
        stores = self.stores
        map_concurrently(
            self.spark,
            lambda name: stores[name].take(table_path(landing_dir, name)),
            stores,
        )
        return self.tables()

    def tables(self) -> Tables:
        """Return snapshots of ``track_pages`` and ``artist_profiles`` that an ingest can prune."""
        snapshots = {
            name: store.table.snapshot() for name, store in self.stores.items()
        }
        return LazyTables(
            snapshots,
            lambda name, *filters: snapshots[name].skim(*filters).drop("content"),
        )
