"""Statistics on the largest tables, using sketches and histograms that combine map-side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from firstspin.functions.releases import has_valid_popularity
from firstspin.operators.joins import skew_join
from firstspin.schemas import Tables

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# A frequent-items sketch with m counters overestimates by less than 3.5 / m of all rows.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 256


def estimate_genre_reach(tables: Tables) -> DataFrame:
    """Return the artist count and approximate distinct track and album counts for each genre.

    Sketches are rolled up from tracks to artists to genres, which avoids materializing track-genre
    or album-artist pairs.
    """
    album_sketches = (
        tables["album_track"]
        .groupBy("track_id")
        .agg(hll_sketch_agg(xxhash64("album_id"), _HLL_BITS).alias("albums"))
    )
    sketches_by_artist = (
        skew_join(tables["track_artist"], album_sketches, "track_id", "left")
        .groupBy("artist_id")
        .agg(
            hll_sketch_agg(xxhash64("track_id"), _HLL_BITS).alias("tracks"),
            hll_union_agg("albums", True).alias("albums"),
        )
        # An empty union has the default sketch size and would lower the precision of later merges.
        .withColumn("albums", when(hll_sketch_estimate("albums") > 0, col("albums")))
    )
    return (
        tables["artist_genre"]
        .join(sketches_by_artist, "artist_id", "left")
        .groupBy("genre")
        .agg(
            count("*").alias("artist_count"),
            hll_sketch_estimate(hll_union_agg("tracks", True)).alias("approx_tracks"),
            hll_sketch_estimate(hll_union_agg("albums", True)).alias("approx_albums"),
        )
    )


def popularity_quantiles(
    lookups: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute popularity percentiles for each genre across all lookups.

    Popularity has only 101 possible values, so a histogram is both exact and smaller than a
    quantile sketch.
    """
    histogram = (
        lookups.filter(has_valid_popularity())
        .select("popularity", explode(array_distinct("genres")).alias("genre"))
        .filter("genre IS NOT NULL")
        .groupBy("genre", "popularity")
        .count()
    )
    genre_window = Window.partitionBy("genre")
    cumulative = histogram.withColumns(
        {
            "at_or_below": F.sum("count").over(genre_window.orderBy("popularity")),
            "lookups": F.sum("count").over(genre_window),
        }
    )
    percentile_exprs = (
        expr(
            f"min(popularity) FILTER (WHERE at_or_below * 100 >= lookups * {n}) AS p{n}"
        )
        for n in percentiles
    )
    return cumulative.groupBy("genre", "lookups").agg(*percentile_exprs)


def find_frequent_artists(lookups: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find artists with at least ``min_share`` of all lookups, whose profiles are worth caching.

    Each task emits one sketch instead of per-artist counts, and the sketches are merged in two
    stages. Estimates are upper bounds that overcount by at most a quarter of ``min_share``, so
    there are no false negatives.
    """
    num_counters = int(4 * _FREQUENT_ITEMS_ERROR_FACTOR / min_share)
    partial_sketches = lookups.groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(artist_id, {num_counters}) AS sketch"),
        count("*").alias("lookups"),
    )
    # Group by a constant so that empty input yields no rows; an empty sketch cannot be read.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("lookups").alias("total_lookups"),
    )
    top_artists = inline(expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})"))
    return merged.select(
        top_artists.alias("artist_id", "approx_lookups"), "total_lookups"
    ).filter(col("approx_lookups") / col("total_lookups") >= min_share)
