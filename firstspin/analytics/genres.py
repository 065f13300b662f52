"""Genre reports: weekly trends, top releases and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    unix_date,
)

from firstspin.functions.dates import week_start
from firstspin.functions.ordering import most_popular_first
from firstspin.functions.releases import ALBUM, SINGLE
from firstspin.operators.credits import (
    ITEM_KEY,
    get_dated_items,
    item_credits,
    item_links,
)
from firstspin.operators.joins import skew_join
from firstspin.operators.pairs import co_occurrences
from firstspin.operators.ranking import top_per_group
from firstspin.schemas import Tables


def _item_genres(tables: Tables) -> DataFrame:
    """Return the distinct genres of each item's catalog artists.

    Every item with at least one artist in the catalog also gets a row with a null genre.
    """
    artists = tables["artists"].select("artist_id")
    artist_genres = tables["artist_genre"].join(artists, "artist_id", "left_semi")
    genres = artist_genres.unionByName(artists, allowMissingColumns=True)
    items = get_dated_items(tables).select(
        *ITEM_KEY, week_start("run_date").alias("week")
    )
    item_artists = skew_join(items, item_links(tables), ITEM_KEY)
    return skew_join(item_artists, genres, "artist_id").drop("artist_id").distinct()


def genre_weekly_trends(tables: Tables) -> DataFrame:
    """Count new albums and singles by week and genre, with share and week-over-week change."""
    # Every item is also counted under a null genre, which gives the week's total in the same pass.
    counts = (
        _item_genres(tables)
        .groupBy("week", "genre")
        .agg(
            count_if(col("kind") == ALBUM).alias("album_count"),
            count_if(col("kind") == SINGLE).alias("single_count"),
            count("*").alias("items"),
        )
    )
    week_total = F.max("items").over(Window.partitionBy("week"))
    prev_week_window = (
        Window.partitionBy("genre").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    change = col("items") - coalesce(F.sum("items").over(prev_week_window), lit(0))
    trends = counts.withColumns(
        {"share": col("items") / week_total, "weekly_change": change}
    )
    return trends.filter("genre IS NOT NULL").drop("items")


def genre_top_releases(tables: Tables, limit: int = 10) -> DataFrame:
    """Return the top albums and singles for each week and genre, ranked in digest order."""
    group_keys = ["week", "genre", "kind"]
    cards = item_credits(tables).groupBy(*ITEM_KEY, "name")
    cards = cards.agg(F.max("popularity").alias("popularity"))
    items = skew_join(_item_genres(tables).filter("genre IS NOT NULL"), cards, ITEM_KEY)
    top_releases = top_per_group(
        items, group_keys, most_popular_first("item_id"), limit
    )
    return top_releases.select(*group_keys, "rank", "item_id", "name", "popularity")


def genre_pairs(artist_genre: DataFrame) -> DataFrame:
    """Return genre pairs that share an artist, with their Jaccard similarity and lift."""
    pairs = (
        co_occurrences(artist_genre, ["artist_id"], "genre")
        .groupBy(col("a.genre").alias("genre_a"), col("b.genre").alias("genre_b"))
        .agg(count("*").alias("artist_count"))
    )
    genre_sizes = artist_genre.groupBy("genre").agg(count("*").cast("double"))
    with_sizes = pairs
    for side in "ab":
        join_key = f"genre_{side}"
        with_sizes = skew_join(
            with_sizes, genre_sizes.toDF(join_key, f"size_{side}"), join_key
        )
    total_artists = artist_genre.agg(
        count_distinct("artist_id").cast("double")
    ).scalar()
    return with_sizes.select(
        *pairs.columns,
        expr("artist_count / (size_a + size_b - artist_count) AS jaccard"),
        (col("artist_count") * total_artists / expr("size_a * size_b")).alias("lift"),
    )
