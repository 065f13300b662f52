"""Streaming jobs over the release feed: new album detection, routing and track list matching."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from firstspin.functions.dates import seconds_between
from firstspin.functions.releases import has_track_list, route
from firstspin.operators.feed import (
    split_releases_by_type,
    scan_release_feed,
    sightings,
)
from firstspin.operators.joins import KeyScanFilter
from firstspin.operators.keys import first_per_key, mark_stored, new_rows, union_rows
from firstspin.runtime import files
from firstspin.runtime.staging import Staged, stage, staging_scope
from firstspin.schemas import (
    DATE,
    LONG,
    RELEASE_PAGE,
    TEXT,
    TRACK_PAGE,
    TIMESTAMP_NTZ,
    build_struct,
)
from firstspin.sources.batch_tables import BatchTable, KeyedTable
from firstspin.sources.tables import empty_frame, read_output
from firstspin.streaming.runner import (
    Schedule,
    read_landing_stream,
    start_foreach_batch,
)


class UnseenAlbumEmitter:
    """Emits each album that is not already stored exactly once, using its first feed entry to land.

    The output table also serves as the deduplication state. It never expires, and a retried batch
    is idempotent because it finds its own albums there.
    """

    SCHEMA = build_struct(
        album_id=TEXT,
        landed_at=TIMESTAMP_NTZ,
        collection_date=DATE,
        feed_pos=LONG,
        name=TEXT,
    )

    def __init__(self, stored_albums: DataFrame, output: str):
        self.spark = stored_albums.sparkSession
        self.stored_albums = stored_albums
        self.output = output

    def start(self, pages_path: str, schedule: Schedule) -> StreamingQuery:
        stream = read_landing_stream(self.spark, pages_path, RELEASE_PAGE)
        album_feed, _ = split_releases_by_type(
            scan_release_feed(stream, ["album_type", "name"])
        )
        albums = album_feed.withColumnRenamed("release_id", "album_id").select(
            *self.SCHEMA.names
        )
        return start_foreach_batch(albums, self.run_batch, schedule)

    def run_batch(self, albums: DataFrame, _batch_id: int) -> None:
        order_by = ["landed_at", "collection_date", "feed_pos"]
        known_ids = union_rows(
            self.stored_albums.select("album_id"), self.read().select("album_id")
        )
        with staging_scope():
            deduplicated = Staged(first_per_key(albums, ["album_id"], order_by))
            pruned_ids = KeyScanFilter(deduplicated, "album_id").narrow(
                known_ids, "album_id"
            )
            new_rows(deduplicated.frame, pruned_ids, ["album_id"]).write.mode(
                "append"
            ).parquet(self.output)

    def read(self) -> DataFrame:
        return read_output(self.spark, self.output, self.SCHEMA)


class FeedRouter:
    """Writes each feed entry once, partitioned by route, and maintains running counts per poll.

    A late page counts toward its own poll however late it arrives, so there is no watermark. Each
    batch stores its incremental counts, which keeps the totals cheap to read at any time. Releases
    already seen are partitioned by poll date, and a batch reads only the partitions for its dates.
    """

    _RELEASE = ["collection_date", "route", "release_id"]
    _SEEN = build_struct(
        collection_date=DATE, route=TEXT, release_id=TEXT, batch_id=LONG
    )

    def __init__(self, spark: SparkSession, output: str):
        entry_schema = build_struct(
            collection_date=DATE,
            feed_pos=LONG,
            release_id=TEXT,
            album_type=TEXT,
            name=TEXT,
            landed_at=TIMESTAMP_NTZ,
            route=TEXT,
        )
        counts_schema = build_struct(
            collection_date=DATE, route=TEXT, sightings=LONG, releases=LONG
        )
        self.spark = spark
        self.entries = BatchTable(
            spark, f"{output}/entries", entry_schema, partition_by=["route"]
        )
        self._tallies = BatchTable(spark, f"{output}/tallies", counts_schema)
        self._seen = f"{output}/seen"

    def start(self, pages_path: str, schedule: Schedule) -> StreamingQuery:
        stream = read_landing_stream(
            self.spark, pages_path, RELEASE_PAGE, schedule.batch_bytes
        )
        feed = scan_release_feed(stream)
        routed = feed.withColumn("route", route()).select(*self.entries.schema.names)
        return start_foreach_batch(routed, self.run_batch, schedule)

    def run_batch(self, routed: DataFrame, batch_id: int) -> None:
        self.entries.append(routed, batch_id)
        by_release = self.entries.read([batch_id]).groupBy(*self._RELEASE)
        with staging_scope():
            release_counts = Staged(
                by_release.count(), polls=collect_set("collection_date")
            )
            previously_seen = self._seen_in(release_counts.metrics["polls"]).filter(
                col("batch_id") < batch_id
            )
            flagged = stage(
                mark_stored(release_counts.frame, previously_seen, self._RELEASE)
            )
            is_new = expr("release_id IS NOT NULL AND NOT is_stored")
            # A retried batch appends duplicates here, which is safe because only existence is checked.
            new_releases = (
                flagged.filter(is_new)
                .withColumn("batch_id", lit(batch_id))
                .to(self._SEEN)
            )
            new_releases.write.partitionBy("collection_date").mode("append").parquet(
                self._seen
            )
            batch_counts = flagged.groupBy("collection_date", "route").agg(
                F.sum("count").alias("sightings"), count_if(is_new).alias("releases")
            )
            self._tallies.append(batch_counts, batch_id)

    def _seen_in(self, poll_dates: list[date]) -> DataFrame:
        partition_paths = (
            f"{self._seen}/collection_date={poll_date}" for poll_date in poll_dates
        )
        if existing_paths := [
            path for path in partition_paths if files.exists(self.spark, path)
        ]:
            reader = self.spark.read.schema(self._SEEN).option("basePath", self._seen)
            return reader.parquet(*existing_paths)
        return empty_frame(self.spark, self._SEEN)

    def counts(self) -> DataFrame:
        """Return running totals of ``sightings`` and distinct ``releases`` per poll and route."""
        totals = (F.sum(name).alias(name) for name in ("sightings", "releases"))
        return self._tallies.read().groupBy("collection_date", "route").agg(*totals)


class ListingMatcher:
    """Matches feed releases with their track lists, regardless of arrival order or delay.

    An unbounded stream-stream join would keep every row of both sides in state. A union with a
    running minimum keeps only two timestamps per release.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = build_struct(
            release_id=TEXT, seen_at=TIMESTAMP_NTZ, listed_at=TIMESTAMP_NTZ
        )
        self.spark = spark
        self._arrivals = KeyedTable(spark, output, schema, key=["release_id"])

    def start(
        self, release_pages_path: str, track_pages_path: str, schedule: Schedule
    ) -> StreamingQuery:
        pages = read_landing_stream(self.spark, release_pages_path, RELEASE_PAGE)
        releases = sightings(scan_release_feed(pages, ["album_type"]))
        track_lists = read_landing_stream(
            self.spark, track_pages_path, TRACK_PAGE
        ).filter(has_track_list())
        events = releases.selectExpr("release_id", "landed_at AS seen_at").unionByName(
            track_lists.selectExpr("release_id", "landed_at AS listed_at"),
            allowMissingColumns=True,
        )
        min_timestamps = (F.min(name).alias(name) for name in ("seen_at", "listed_at"))
        arrivals = events.groupBy("release_id").agg(*min_timestamps)
        return start_foreach_batch(arrivals, self._arrivals.upsert, schedule, "update")

    def read(self) -> DataFrame:
        """Return each feed release's status (``waiting``, ``ready`` or ``delayed``) and wait time."""
        wait = seconds_between(col("seen_at"), col("listed_at"))
        status = when(wait > 0, "delayed").when(wait <= 0, "ready").otherwise("waiting")
        wait_seconds = when(wait <= 0, 0).otherwise(wait.cast("bigint"))
        seen_releases = self._arrivals.read().filter("seen_at IS NOT NULL")
        return seen_releases.withColumns(
            {"status": status, "wait_seconds": wait_seconds}
        )
