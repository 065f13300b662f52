"""Breadth-first search (BFS) over the collaboration network.

The dense core is traversed in a few levels, with one Spark job per level. The rest consists of
long chains, which are contracted and traversed in far fewer jobs than they have levels.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit

from firstspin.graph.chains import propagate_labels, compute_remaining_levels
from firstspin.graph.network import Network
from firstspin.operators.keys import new_rows, union_rows
from firstspin.runtime.staging import Staged, stage

# Roughly the number of jobs that chain contraction takes. Does not affect results.
CORE_LEVELS = 32


def collaboration_distance(
    network: Network, track_artist: DataFrame, core_levels: int = CORE_LEVELS
) -> DataFrame:
    """Return each artist's ``hops`` from the most credited artist, and its BFS predecessor."""

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        return network.least_around(
            frontier.selectExpr("artist_id", "artist_id AS label"), "label"
        )

    def find_predecessors(artist_levels: DataFrame) -> DataFrame:
        candidates = artist_levels.selectExpr(
            "artist_id", "struct(level, artist_id) AS nearest"
        )
        with_nearest = artist_levels.join(
            network.least_around(candidates, "nearest"), "artist_id"
        )
        return with_nearest.selectExpr(
            "artist_id", "nearest.artist_id AS label", "level"
        )

    credit_counts = track_artist.groupBy("artist_id").count()
    origin = stage(
        network.artists.join(credit_counts, "artist_id", "left")
        .orderBy(desc_nulls_last("count"), "artist_id")
        .limit(1)
        .selectExpr("artist_id", "0 AS level")
    )
    labelled = _propagate_from_seeds(
        network, origin, expand_frontier, find_predecessors, core_levels
    )
    reached = origin.unionByName(labelled, allowMissingColumns=True)
    return network.artists.join(reached, "artist_id", "left").selectExpr(
        "artist_id", "level AS hops", "label AS via_artist_id"
    )


def propagate_genres(
    network: Network, artist_genre: DataFrame, core_levels: int = CORE_LEVELS
) -> DataFrame:
    """Assign each artist without genres the most common genre among its neighbours.

    An assigned genre is final and propagates to the artist's neighbours in the next round,
    until every reachable artist is labelled.
    """

    def select_top_label(frontier: DataFrame) -> DataFrame:
        votes = frontier.selectExpr("artist_id", "label", "1L AS votes")
        return network.leading_labels(votes, 1).drop("rank")

    seeds = artist_genre.withColumnRenamed("genre", "label")
    inferred = _propagate_from_seeds(
        network,
        seeds,
        select_top_label,
        lambda df: propagate_labels(network, df),
        core_levels,
    )
    unlabelled = new_rows(
        network.artists, artist_genre.select("artist_id").distinct(), ["artist_id"]
    )
    return unlabelled.join(inferred, "artist_id", "left").selectExpr(
        "artist_id", "label AS genre", "level AS round_number", "votes"
    )


def _propagate_from_seeds(
    network: Network,
    seeds: DataFrame,
    expand_frontier: Callable[[DataFrame], DataFrame],
    label_remaining: Callable[[DataFrame], DataFrame],
    core_levels: int,
) -> DataFrame:
    """Return all artists reachable from the seeds, with their ``label`` and BFS ``level``.

    ``expand_frontier`` labels the neighbours of one level. Edges are undirected, so visited
    neighbours can only be in the current or previous level, and older levels need not be reread.
    ``label_remaining`` labels all levels beyond the core at once, given the last core level.
    """
    staged_levels: list[Staged] = []
    frontier, previous = seeds, []
    for level in range(1, core_levels + 1):
        visited = union_rows(
            *(artists.select("artist_id") for artists in (frontier, *previous))
        )
        reached = new_rows(expand_frontier(frontier), visited, ["artist_id"])
        staged_levels.append(Staged(reached.withColumn("level", lit(level))))
        if not staged_levels[-1].row_count:
            return Staged.union(staged_levels)
        frontier, previous = staged_levels[-1].frame, [frontier]

    core = Staged.union(staged_levels)
    visited = union_rows(seeds.select("artist_id"), core.select("artist_id"))
    unvisited = stage(new_rows(network.artists, visited, ["artist_id"]))
    levels = compute_remaining_levels(network, frontier, unvisited)
    remaining = label_remaining(
        levels.join(frontier.select("artist_id", "label"), "artist_id", "left")
    )
    return union_rows(core, remaining.filter(col("level") > core_levels))
