"""Reports on release-to-collection lag and on singles that later appear on albums."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, length, percentile, when

from firstspin.functions.dates import parse_period_start, week_start
from firstspin.operators.credits import get_dated_items, singles_collected_on
from firstspin.operators.joins import skew_join
from firstspin.schemas import Tables


def release_lag(tables: Tables) -> DataFrame:
    """Summarize the days from release to collection by kind, week and release date precision.

    The median is exact. It is computed from a histogram of lags, which stays small because lags
    are whole days.
    """
    release_date = col("release_date")
    precision = (
        when(col("lag").isNull(), "invalid")
        .when(length(release_date) == len("YYYY"), "year")
        .when(length(release_date) == len("YYYY-MM"), "month")
        .otherwise("day")
    )
    return (
        get_dated_items(tables)
        .withColumn("lag", datediff("run_date", parse_period_start(release_date)))
        .withColumns({"week": week_start("run_date"), "date_precision": precision})
        .groupBy("kind", "week", "date_precision", "lag")
        .agg(count("*").alias("items"))
        .groupBy("kind", "week", "date_precision")
        .agg(
            F.sum("items").alias("item_count"),
            F.min("lag").alias("min_lag"),
            percentile("lag", 0.5, col("items")).alias("median_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def singles_on_albums(tables: Tables) -> DataFrame:
    """Return albums with tracks already collected as singles, and each album's earliest single."""
    singles = singles_collected_on(tables).select("track_id", "single_collection_date")
    albums = tables["albums"].select("album_id", "collection_date")
    album_tracks = skew_join(tables["album_track"], singles, "track_id", "left")
    return (
        skew_join(album_tracks, albums, "album_id")
        .withColumn("days", datediff("collection_date", "single_collection_date"))
        .groupBy("album_id")
        .agg(
            count("*").alias("track_count"),
            expr("count_if(days >= 0) AS single_count"),
            expr(
                "min(if(days >= 0, struct(-days, track_id), NULL)).track_id AS lead_track_id"
            ),
            F.max("days").alias("lead_days"),
        )
        .filter("single_count > 0")
    )
