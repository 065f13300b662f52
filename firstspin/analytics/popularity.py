"""Artist popularity over time, derived from repeated profile lookups.

Lookups are deduplicated to each day's distinct values before repartitioning by artist. Window sizes
are therefore bounded by the number of days and the 0-100 scale, regardless of lookup volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from firstspin.functions.releases import first_landed_popularity, has_valid_popularity
from firstspin.operators.ranking import top_per_group
from firstspin.schemas import Tables


def _daily_popularity(lookups: DataFrame) -> DataFrame:
    return (
        lookups.filter(has_valid_popularity())
        .groupBy("artist_id", "collection_date", "popularity")
        .agg(F.min("landed_at").alias("landed_at"))
        .repartition("artist_id")
        .groupBy("artist_id", "collection_date")
        .agg(first_landed_popularity().alias("popularity"))
    )


def _artist_date_window() -> WindowSpec:
    return Window.partitionBy("artist_id").orderBy("collection_date")


def popularity_history(lookups: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per artist and period of constant popularity.

    ``valid_to`` is exclusive, and null for the current period.
    """
    window = _artist_date_window()
    period_starts = (
        _daily_popularity(lookups)
        .select(
            "*",
            lag("popularity").over(window).alias("before"),
            row_number().over(window).alias("day"),
            count("*").over(Window.partitionBy("artist_id")).alias("days"),
        )
        .filter("NOT before <=> popularity")
    )
    next_start = coalesce(lead("day").over(window), col("days") + 1)
    return period_starts.select(
        "artist_id",
        col("collection_date").alias("valid_from"),
        lead("collection_date").over(window).alias("valid_to"),
        "popularity",
        (next_start - col("day")).alias("days_observed"),
    )


def popularity_movers(tables: Tables, limit: int = 10) -> DataFrame:
    """Return each day's top artists by popularity gain since their previous lookup date."""
    window = _artist_date_window()
    gains = (
        _daily_popularity(tables["artist_profiles"])
        .withColumn("previous_date", lag("collection_date").over(window))
        .withColumn("gain", col("popularity") - lag("popularity").over(window))
        .filter("gain > 0")
    )
    sort_order = [desc("gain"), desc("popularity"), "artist_id"]
    movers = top_per_group(gains, ["collection_date"], sort_order, limit)
    return movers.join(
        tables["artists"].select("artist_id", "name"), "artist_id", "left"
    ).select(
        "collection_date",
        "rank",
        "artist_id",
        "name",
        "popularity",
        "previous_date",
        "gain",
    )


def get_latest_popularity(artists: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each catalog artist's stored popularity and its latest valid value by poll date."""
    latest = (
        lookups.filter(has_valid_popularity())
        .groupBy("artist_id")
        .agg(
            F.max(struct("collection_date", "landed_at", "popularity")).alias("newest")
        )
    )
    merged = artists.join(latest, "artist_id", "left").selectExpr(
        "artist_id",
        "name",
        "popularity AS old_popularity",
        "coalesce(newest.popularity, popularity) AS popularity",
        "newest.collection_date AS as_of",
    )
    return merged.withColumn("changed", expr("NOT popularity <=> old_popularity"))
