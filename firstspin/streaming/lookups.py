"""Streaming aggregations of artist lookups. Map-side aggregation avoids skew from hot artist keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    sort_array,
    struct,
    unix_date,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from firstspin.functions.dates import days_late, ntz_to_instant, instant_to_ntz
from firstspin.functions.releases import has_valid_popularity
from firstspin.schemas import (
    ARTIST_PROFILE,
    DATE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    build_struct,
)
from firstspin.sources.batch_tables import KeyedTable
from firstspin.streaming.runner import (
    Schedule,
    read_landing_stream,
    start_foreach_batch,
)


class LatestProfiles:
    """Maintains each artist's latest valid profile. Late rows from older polls never overwrite it."""

    def __init__(self, spark: SparkSession, output: str):
        schema = build_struct(
            artist_id=TEXT,
            collection_date=DATE,
            popularity=INT,
            genres=TEXT,
            lookups=LONG,
        )
        self.spark = spark
        self._profiles = KeyedTable(spark, output, schema, key=["artist_id"])

    def start(self, lookups_path: str, schedule: Schedule) -> StreamingQuery:
        # Strings cannot be negated, so negate the numeric sort keys and take the min as the latest row.
        latest_first = struct(
            (-unix_date("collection_date")).alias("poll_age"),
            (-unix_micros(ntz_to_instant(col("landed_at")))).alias("landing_age"),
            (-col("popularity")).alias("obscurity"),
            concat_ws(", ", sort_array(array_distinct("genres"))).alias("genres"),
            "collection_date",
            "popularity",
        )
        profiles = (
            read_landing_stream(self.spark, lookups_path, ARTIST_PROFILE)
            .filter(has_valid_popularity())
            .groupBy("artist_id")
            .agg(F.min(latest_first).alias("newest"), count("*").alias("lookups"))
            .select(
                "artist_id",
                "newest.collection_date",
                "newest.popularity",
                "newest.genres",
                "lookups",
            )
        )
        return start_foreach_batch(profiles, self._profiles.upsert, schedule, "update")

    def read(self) -> DataFrame:
        return self._profiles.read()


class LookupRate:
    """Counts total, failed and late lookups in sliding windows over arrival time.

    Updated windows are upserted immediately, so open windows are visible before they close. The
    watermark only evicts state: lookups must arrive in ``landed_at`` order, within ``disorder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
        disorder: str = "1 day",
    ):
        schema = build_struct(
            window_start=TIMESTAMP_NTZ, lookups=LONG, failed=LONG, late=LONG
        )
        self.spark = spark
        self.length = length
        self.slide = slide
        self.disorder = disorder
        self._windows = KeyedTable(spark, output, schema, key=["window_start"])

    def start(self, lookups_path: str, schedule: Schedule) -> StreamingQuery:
        window_counts = (
            read_landing_stream(self.spark, lookups_path, ARTIST_PROFILE)
            .withColumn("arrival", ntz_to_instant(col("landed_at")))
            .withWatermark("arrival", self.disorder)
            .groupBy(window("arrival", self.length, self.slide))
            .agg(
                count("*").alias("lookups"),
                count_if(col("popularity").isNull()).alias("failed"),
                count_if(days_late() > 0).alias("late"),
            )
            .withColumn("window_start", instant_to_ntz(col("window.start")))
            .drop("window")
        )
        return start_foreach_batch(
            window_counts, self._windows.upsert, schedule, "update"
        )

    def read(self) -> DataFrame:
        return self._windows.read()
