"""Cluster artists into broad styles using k-means on their genres.

Each artist is a unit vector with equal weight on each of its genres. Vectors and centroids are
stored with one row per genre, so the vocabulary size is unbounded. Initialization is deterministic
and sums use decimal arithmetic, so the clusters do not depend on how the data is partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    when,
)

from firstspin.operators.joins import skew_join
from firstspin.runtime.staging import IterationState, Staged, stage


def cluster_artists(
    artist_genre: DataFrame, num_clusters: int = 12, tolerance: float = 0.01
) -> DataFrame:
    """Return each artist's ``cluster`` and squared ``distance`` to that cluster's centroid.

    Iterates until the fraction of artists closer to another centroid is at most ``tolerance``.
    Convergence is guaranteed because every iteration reduces the sum of squared distances.
    """
    counts = artist_genre.groupBy("artist_id").agg(count("*").alias("genre_count"))
    vectors = stage(skew_join(artist_genre, counts, "artist_id"))
    sizes = array(*(count_if(col("nearest") == index) for index in range(num_clusters)))

    state = IterationState()
    assignments = state.save(_init_clusters(vectors, num_clusters), sizes=sizes)
    while True:
        members = assignments.frame.selectExpr("artist_id", "nearest AS cluster")
        distances = _compute_centroid_distances(
            skew_join(vectors, members, "artist_id"), assignments.metrics["sizes"]
        )
        reassignment_count = count_if(col("nearest") != col("cluster"))
        assignments = state.save(distances, sizes=sizes, restless=reassignment_count)
        if assignments.metrics["restless"] <= tolerance * assignments.row_count:
            return assignments.frame.drop("nearest")


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(16,15)")).cast("double")


def _genre_weight() -> Column:
    return 1 / sqrt("genre_count")


def _init_clusters(vectors: DataFrame, num_clusters: int) -> DataFrame:
    """Seed one cluster per top genre by weight; assign artists with none of them to cluster 0."""
    genres = vectors.groupBy("genre").agg(_exact_sum(_genre_weight()).alias("weight"))
    top_genres = genres.orderBy(desc("weight"), "genre").head(num_clusters - 1)
    seeds = lit([row.genre for row in top_genres]).cast("array<string>")
    max_seed_rank = F.max(array_position(seeds, col("genre"))).cast("int")
    return vectors.groupBy("artist_id").agg(max_seed_rank.alias("nearest"))


def _compute_centroid_distances(vectors: DataFrame, sizes: list[int]) -> DataFrame:
    """Return each artist's squared distance to its own centroid, and its ``nearest`` cluster."""
    centroid_cols = {
        f"mean_{index}": index for index, size in enumerate(sizes) if size or index == 0
    }

    def centroid_weight(index: int) -> Column:
        weight = when(col("cluster") == index, _genre_weight()).otherwise(0)
        return _exact_sum(weight) / max(sizes[index], 1)

    centroids = Staged(
        vectors.groupBy("genre").agg(
            *(centroid_weight(i).alias(name) for name, i in centroid_cols.items())
        ),
        **{name: _exact_sum(col(name) ** 2) for name in centroid_cols},
    )

    def squared_distance(index: int) -> Column:
        if not sizes[index]:
            return lit(None).cast("double")
        name = f"mean_{index}"
        return 1 - 2 * col(name) * _genre_weight() + centroids.metrics[name]

    return (
        skew_join(vectors, centroids.frame, "genre")
        .groupBy("artist_id", "genre_count", "cluster")
        .agg(*(_exact_sum(col(name)).alias(name) for name in centroid_cols))
        .withColumn("distances", array(*map(squared_distance, range(len(sizes)))))
        .selectExpr(
            "artist_id",
            "genre_count",
            "cluster",
            "greatest(distances[cluster], 0D) AS distance",
            "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS nearest",
        )
    )
