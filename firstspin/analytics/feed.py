"""Reports on consecutive appearances and churn of releases in the feed.

Feed entries are first aggregated to one row per release and poll, so the size of every window
partition is bounded by the number of poll dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lag,
    posexplode,
    row_number,
    sort_array,
)

from firstspin.operators.feed import scan_release_feed


def _numbered_poll_dates(pages: DataFrame) -> DataFrame:
    """Number the distinct poll dates in order. Returns at most one row per calendar day."""
    dates = pages.select("collection_date").distinct()
    sorted_dates = dates.agg(sort_array(collect_list("collection_date")).alias("dates"))
    return sorted_dates.select(posexplode("dates").alias("poll", "collection_date"))


def _release_positions_by_poll(pages: DataFrame) -> DataFrame:
    return (
        scan_release_feed(pages, [])
        .groupBy("release_id", "collection_date")
        .agg(F.min("feed_pos").alias("position"))
        .join(broadcast(_numbered_poll_dates(pages)), "collection_date")
    )


def feed_runs(pages: DataFrame) -> DataFrame:
    """Return each release's runs of consecutive polls. Days without a poll do not break a run."""
    streak = col("poll") - row_number().over(
        Window.partitionBy("release_id").orderBy("poll")
    )
    run_number = row_number().over(Window.partitionBy("release_id").orderBy("streak"))
    return (
        _release_positions_by_poll(pages)
        .withColumn("streak", streak)
        .groupBy("release_id", "streak")
        .agg(
            F.min("collection_date").alias("first_date"),
            F.max("collection_date").alias("last_date"),
            count("*").alias("polls"),
            F.min("position").alias("best_position"),
        )
        .select(
            "release_id",
            run_number.cast("bigint").alias("run_number"),
            "first_date",
            "last_date",
            "polls",
            "best_position",
        )
    )


def feed_churn(pages: DataFrame) -> DataFrame:
    """Count releases that entered, stayed, returned or departed between consecutive polls."""
    gap = col("poll") - lag("poll").over(
        Window.partitionBy("release_id").orderBy("poll")
    )
    # Count each release in its own poll, and again in the next poll as a potential departure.
    exploded_polls = posexplode(array("poll", col("poll") + 1)).alias("ahead", "poll")
    counts = (
        _release_positions_by_poll(pages)
        .withColumn("gap", gap)
        .select("gap", exploded_polls)
        .groupBy("poll")
        .agg(
            expr("count_if(ahead = 0) AS present"),
            expr("count_if(ahead = 0 AND gap IS NULL) AS entered"),
            expr("count_if(ahead = 0 AND gap = 1) AS stayed"),
            expr("count_if(ahead = 0 AND gap > 1) AS returned"),
            expr("count_if(ahead = 1) - count_if(ahead = 0 AND gap = 1) AS departed"),
        )
    )
    return (
        _numbered_poll_dates(pages).join(counts, "poll", "left").drop("poll").fillna(0)
    )
