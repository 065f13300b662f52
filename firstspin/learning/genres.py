"""Suggest genres for artists that have none, by propagating labels through the network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, lit, posexplode, sqrt

from firstspin.graph.network import Network
from firstspin.learning.holdout import TRAIN, artist_split
from firstspin.operators.keys import union_rows
from firstspin.operators.ranking import top_per_group
from firstspin.runtime.staging import stage

# Integer weights keep vote totals, and therefore ties, independent of partitioning.
_FULL_VOTE_WEIGHT = 1_000_000


def predict_genres(
    artist_genre: DataFrame, network: Network, top_k: int = 3
) -> DataFrame:
    """Predict ranked genres for every artist in the ``unknown`` or held-out ``test`` split.

    Each collaborator votes for its own genres and, at a lower weight, for the top genres in its
    neighbourhood. Vote weight decreases with the collaborator's degree. The most common genres
    fill any remaining slots. Only genres from the training split are used.
    """
    labelled = artist_genre.select("artist_id", lit(True).alias("has_genre")).distinct()
    artists = stage(
        network.artists.join(labelled, "artist_id", "left")
        .join(network.degrees(), "artist_id", "left")
        .select(
            "artist_id",
            artist_split(col("has_genre").isNotNull()).alias("split"),
            ceil(_FULL_VOTE_WEIGHT / sqrt("neighbours")).alias("say"),
        )
    )
    train_genres = artist_genre.join(artists.filter(col("split") == TRAIN), "artist_id")
    direct_votes = train_genres.selectExpr(
        "artist_id", "genre AS label", "say AS votes"
    )
    two_hop_votes = (
        network.leading_labels(direct_votes, top_k)
        .join(artists, "artist_id")
        .selectExpr("artist_id", "label", "say DIV (rank + 1) AS votes")
    )
    votes = stage(_sum_votes(direct_votes, two_hop_votes))
    predictions = network.leading_labels(votes, top_k).drop("rank")

    targets = artists.filter(col("split") != TRAIN).select("artist_id", "split")
    top_genres = (
        train_genres.groupBy("genre")
        .count()
        .orderBy(desc("count"), "genre")
        .head(top_k)
    )
    defaults = posexplode(lit([row.genre for row in top_genres]).cast("array<string>"))
    fallback = targets.select("artist_id", defaults.alias("place", "label")).selectExpr(
        "artist_id", "label", f"{top_k} - place AS votes"
    )
    order_by = [desc("votes"), "label"]
    ranked = top_per_group(
        _sum_votes(predictions, fallback), ["artist_id"], order_by, top_k
    )
    return ranked.join(targets, "artist_id").selectExpr(
        "artist_id", "rank", "split", "label AS genre"
    )


def _sum_votes(*vote_dfs: DataFrame) -> DataFrame:
    return (
        union_rows(*vote_dfs)
        .groupBy("artist_id", "label")
        .agg(F.sum("votes").alias("votes"))
    )
