"""PageRank on the collaboration network, as an alternative to the static popularity score."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from firstspin.graph.network import Network
from firstspin.runtime.staging import IterationState, Staged

# Iterations chained into one query plan, which lets them reuse a single shuffle of the edges.
_ITERATIONS_PER_PLAN = 5


def artist_influence(
    network: Network, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each artist's degree (``neighbours``) and PageRank (``influence``). Scores sum to 1.

    Isolated artists distribute their score evenly across all artists. They all have the same
    score, so it is tracked as a scalar and they are excluded from the iterations.
    """
    num_artists = max(network.artists.count(), 1)
    isolated_score = 1 / num_artists
    connected = Staged(
        network.degrees().withColumn("number", monotonically_increasing_id())
    )
    num_isolated = num_artists - connected.row_count
    # Integer surrogate keys are several times cheaper to shuffle and compare than the artist ids.
    id_mapping = connected.frame.select("artist_id", "number")
    indexed_network = network.renamed(id_mapping)
    # With network.troupes, an iteration reads its input several times, so plans cannot be chained.
    save_interval = 1 if network.troupes else _ITERATIONS_PER_PLAN

    scores = connected.frame.select(
        col("number").alias("artist_id"),
        "neighbours",
        lit(isolated_score).alias("influence"),
    )
    iteration_state = IterationState()
    for iteration in range(1, iterations + 1):
        isolated_score = (
            1 - damping + damping * num_isolated * isolated_score
        ) / num_artists
        contributions = scores.selectExpr(
            "artist_id", "influence / neighbours AS share"
        )
        influence = (isolated_score + damping * col("share")).alias("influence")
        scores = indexed_network.sum_over_neighbours(contributions).select(
            "artist_id", "neighbours", influence
        )
        if iteration % save_interval == 0:
            scores = iteration_state.save(scores).frame

    artist_scores = (
        scores.withColumnRenamed("artist_id", "number")
        .join(id_mapping, "number")
        .drop("number")
    )
    all_artists = network.artists.join(artist_scores, "artist_id", "left")
    return all_artists.fillna({"neighbours": 0, "influence": isolated_score})
