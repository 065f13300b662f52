"""Cross long chains of artists in a number of jobs that is logarithmic in their length."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when, xxhash64

from firstspin.graph.network import Network
from firstspin.operators.joins import skew_join
from firstspin.operators.keys import union_rows
from firstspin.runtime.staging import IterationState, Staged, stage

# Only artists with so few ties are bridged, which bounds the shortcuts and changes no result.
_MAX_CONTRACTION_DEGREE = 8


def compute_remaining_levels(
    network: Network, frontier: DataFrame, unvisited: DataFrame
) -> DataFrame:
    """The ``level`` of the frontier's artists, and of the unvisited ones that they lead to."""
    shortcuts = _build_shortcut_edges(network, unvisited)
    progress = IterationState()
    levels = improved = frontier.select("artist_id", "level")
    while True:
        stepped = improved.selectExpr("artist_id", "level + 1 AS offer")
        jumped = skew_join(shortcuts, improved, "artist_id").selectExpr(
            "neighbour_id AS artist_id", "level + hops AS offer"
        )
        offers = union_rows(network.least_around(stepped, "offer"), jumped)
        settled = progress.save(
            levels.unionByName(offers.join(unvisited, "artist_id", "left_semi"), True)
            .groupBy("artist_id")
            .agg(
                F.min("level").alias("before"),
                expr("min(coalesce(level, offer)) AS level"),
            ),
            improved=expr("count_if(NOT before <=> level)"),
        )
        levels = settled.frame.drop("before")
        if not settled.metrics["improved"]:
            return levels
        improved = settled.frame.filter("NOT before <=> level").drop("before")


def _build_shortcut_edges(network: Network, artists: DataFrame) -> DataFrame:
    """Paths among some artists, as ties of so many ``hops`` (Geisberger et al., 2008).

    Each step takes out narrow artists of which no two are tied, and ties their neighbours to each
    other in their place. A chain loses about a third of its artists per step.
    """
    ties = network.edges.withColumn("hops", lit(1))
    for end in network.edges.columns:
        ties = skew_join(ties, artists.toDF(end), end, "left_semi")
    remainders = [Staged(ties.withColumn("is_new", lit(False)))]
    for step in count():
        ties = remainders[-1].frame.withColumn("is_new", lit(False))
        priority = struct("count", xxhash64(lit(step), "artist_id"), "artist_id")
        narrow = (
            ties.groupBy("artist_id")
            .count()
            .filter(col("count") <= _MAX_CONTRACTION_DEGREE)
        )
        narrow = narrow.select("artist_id", priority.alias("own"))
        rivals = narrow.toDF("neighbour_id", "rival")
        leaving = Staged(
            skew_join(
                skew_join(ties, narrow, "artist_id"), rivals, "neighbour_id", "left"
            )
            .groupBy("artist_id")
            .agg(
                expr("every(rival IS NULL OR own < rival) AS is_first"),
                expr("collect_list(struct(neighbour_id AS id, hops)) AS ends"),
            ),
            keep="is_first",
        )
        if not leaving.row_count:
            return stage(Staged.union(remainders).filter("is_new").drop("is_new"))
        bridges = (
            leaving.frame.selectExpr("explode(ends) AS a", "ends")
            .selectExpr("a", "explode(ends) AS b")
            .filter("a.id != b.id")
            .selectExpr("a.id", "b.id", "a.hops + b.hops", "true")
        )
        for end in network.edges.columns:
            ties = skew_join(
                ties, leaving.frame.select("artist_id").toDF(end), end, "left_anti"
            )
        shortest = F.min("hops").alias("hops"), F.max("is_new").alias("is_new")
        remainders.append(
            Staged(ties.union(bridges).groupBy(*ties.columns[:2]).agg(*shortest))
        )


def propagate_labels(network: Network, levelled: DataFrame) -> DataFrame:
    """Fill each null ``label`` with the commonest, then smallest, of the neighbours one level back.

    An artist most of whose such neighbours copy one ``source`` copies it too, before its label is
    known. Each step then replaces sources by their own, which halves what is left of a chain.
    Returns the artists that have such neighbours, with the ``votes`` of those for their label.
    """

    def heard(state: DataFrame) -> DataFrame:
        ballots = state.selectExpr("artist_id", "level + 1 AS level", "source", "label")
        return network.sum_over_neighbours(ballots, by=["level", "source", "label"])

    progress = IterationState()
    state = levelled.withColumn("source", when(isnull("label"), col("artist_id")))
    while (saved := progress.save(state, unknown=F.count("source"))).metrics["unknown"]:
        undecided = saved.frame.filter("source = artist_id")
        choices = (
            skew_join(
                heard(saved.frame), undecided, ["artist_id", "level"], "left_semi"
            )
            .groupBy("artist_id")
            .agg(
                expr("min(struct(-neighbours, label, source)) AS choice"),
                expr(
                    "count(source) = 0 OR 2 * max(neighbours) > sum(neighbours) AS is_certain"
                ),
            )
        )
        chosen = stage(
            _adopt_source_labels(
                saved.frame.join(choices.filter("is_certain"), "artist_id", "left")
            )
        )
        onward = chosen.selectExpr(
            "artist_id AS source", "struct(label, source) AS choice"
        )
        state = _adopt_source_labels(skew_join(chosen, onward, "source", "left"))
    agreeing = heard(saved.frame).join(
        saved.frame, ["artist_id", "level", "label"], "left_semi"
    )
    return agreeing.selectExpr("artist_id", "label", "neighbours AS votes", "level")


def _adopt_source_labels(state: DataFrame) -> DataFrame:
    taken = (
        f"if(choice IS NULL, {name}, choice.{name}) AS {name}"
        for name in ("source", "label")
    )
    return state.selectExpr("artist_id", "level", *taken)
