"""Detect scenes: communities of artists who mostly collaborate with each other.

Uses the Louvain method (Blondel et al., 2008) with synchronous updates. A node joins the scene
where its edge weight most exceeds the weight expected in a random graph. A very prolific artist
has a high expected weight to every scene, so it does not cause scenes to merge.

At each level, a node is an artist or a scene from the previous level. An assignment holds each
``node`` with its ``scene``, weighted degree (``strength``) and self-loop weight (``inner``).
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when, xxhash64

from firstspin.graph.network import Network
from firstspin.operators.joins import skew_join
from firstspin.operators.keys import union_rows
from firstspin.runtime.staging import Staged, stage, staged_result

# Maps an assignment to the edge ``weight`` from each node to the other nodes of each ``scene``.
SceneWeightsFn = Callable[[DataFrame], DataFrame]

_NODE_COLUMNS = ["node", "strength", "inner"]


@dataclass(frozen=True)
class _ScoredAssignment:
    """An assignment with each node's intra-scene weight (``inside``) and best scene (``wants``)."""

    modularity: float
    placed: DataFrame


@staged_result
def artist_scenes(
    network: Network, track_artist: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return each artist's ``scene_id`` (lowest member id), ``scene_size`` and ``scene_cohesion``.

    Cohesion is the fraction of the scene's edge weight that is internal; null for isolated artists.
    Nodes are moved and scenes merged while modularity improves by more than ``tolerance``.
    """

    def compute_artist_weights(assignment: DataFrame) -> DataFrame:
        scenes = assignment.selectExpr("node AS artist_id", "scene")
        return network.sum_over_neighbours(scenes, by=["scene"]).toDF(
            "node", "scene", "weight"
        )

    initial = Staged(
        _initial_assignment(network, track_artist), total=F.sum("strength")
    )
    search = _SceneSearch(initial.metrics["total"] or 1, tolerance)
    merged = search.merge(
        search.settle(initial.frame, compute_artist_weights), compute_artist_weights
    )
    # Merging whole scenes cannot fix a misassigned artist, so refine with another local move phase.
    assignment = search.settle(stage(merged), compute_artist_weights).placed

    members = network.artists.join(
        assignment.withColumn("artist_id", assignment.node), "artist_id", "left"
    )
    members = members.withColumn("scene", coalesce("scene", "artist_id"))
    # A scene label may be a former member's id, but never collides with an isolated artist's id.
    scene_stats = members.groupBy("scene").agg(
        F.min("artist_id").alias("scene_id"),
        F.count("*").alias("scene_size"),
        (F.sum("inside") / F.sum("strength")).alias("scene_cohesion"),
    )
    return skew_join(members.select("artist_id", "scene"), scene_stats, "scene").drop(
        "scene"
    )


def _initial_assignment(network: Network, track_artist: DataFrame) -> DataFrame:
    """Seed each artist's scene from its neighbourhood, preferring high degree and few tracks.

    Prolific artists rank last. The artists of a track with many credits start in one or a few
    scenes, which keeps later aggregations over them small.
    """
    artists = stage(
        network.degrees().join(track_artist.groupBy("artist_id").count(), "artist_id")
    )
    priority = expr("struct(-neighbours / count / count, artist_id) AS leader")
    priorities = artists.select("artist_id", priority)
    return artists.join(
        network.least_around(priorities, "leader"), "artist_id"
    ).selectExpr(
        "artist_id AS node",
        "neighbours AS strength",
        "0L AS `inner`",
        "leader.artist_id AS scene",
    )


@dataclass(frozen=True)
class _SceneSearch:
    """Louvain modularity optimizer. ``total`` is the sum of all node strengths."""

    total: int
    tolerance: float

    def settle(
        self, assignment: DataFrame, weights_fn: SceneWeightsFn
    ) -> _ScoredAssignment:
        """Run the local move phase and return the assignment with the highest modularity.

        Stops when no node has a better scene, or two iterations gain no more than ``tolerance``.
        Moves alternate direction along a fixed ordering of the scenes, so two nodes never swap.
        """
        history: list[_ScoredAssignment] = []
        for iteration in count():
            scored = Staged(
                self._judge(assignment, weights_fn(assignment)),
                inside=coalesce(F.sum("inside"), lit(0)),
                by_chance=expr(
                    "coalesce(sum(CAST(strength AS DECIMAL(18)) * volume), 0)"
                ),
                restless=expr("count_if(wants != scene)"),
            )
            excess_weight = (
                scored.metrics["inside"] - int(scored.metrics["by_chance"]) / self.total
            )
            history.append(_ScoredAssignment(excess_weight / self.total, scored.frame))
            best = max(history, key=lambda entry: entry.modularity)
            baseline = max((entry.modularity for entry in history[:-2]), default=-1)
            if (
                not scored.metrics["restless"]
                or best.modularity - baseline <= self.tolerance
            ):
                return best
            can_move = (xxhash64("wants") < xxhash64("scene")) == lit(
                iteration % 2 == 0
            )
            next_scene = when(can_move, col("wants")).otherwise(col("scene"))
            assignment = scored.frame.select(*_NODE_COLUMNS, next_scene.alias("scene"))

    def merge(self, level: _ScoredAssignment, weights_fn: SceneWeightsFn) -> DataFrame:
        """Aggregate scenes into nodes and recluster, while the gain exceeds ``tolerance``."""
        node_scenes = level.placed.selectExpr("node", "scene AS own")
        self_loops = level.placed.select("node", "scene", col("inner").alias("weight"))
        weights = union_rows(weights_fn(level.placed), self_loops)
        by_scene_pair = skew_join(weights, node_scenes, "node").groupBy("own", "scene")
        edges = stage(
            by_scene_pair.agg(F.sum("weight")).toDF("node", "neighbour", "weight")
        )

        def compute_scene_weights(assignment: DataFrame) -> DataFrame:
            scenes = assignment.selectExpr("node AS neighbour", "scene")
            return skew_join(
                edges.filter("node != neighbour"), scenes, "neighbour"
            ).drop("neighbour")

        nodes = edges.groupBy("node").agg(
            F.sum("weight").alias("strength"),
            expr("sum(if(node = neighbour, weight, 0))").alias("inner"),
        )
        next_level = self.settle(
            nodes.withColumn("scene", col("node")), compute_scene_weights
        )
        has_improved = next_level.modularity - level.modularity > self.tolerance
        merged = (
            self.merge(next_level, compute_scene_weights)
            if has_improved
            else next_level.placed
        )
        scene_mapping = merged.selectExpr("node AS scene", "scene AS merged")
        return skew_join(level.placed, scene_mapping, "scene").select(
            *_NODE_COLUMNS, expr("merged AS scene")
        )

    def _judge(self, assignment: DataFrame, scene_weights: DataFrame) -> DataFrame:
        volumes = assignment.groupBy("scene").agg(F.sum("strength").alias("volume"))
        default_weights = assignment.selectExpr("node", "scene", "0L AS weight")
        candidates = union_rows(scene_weights, default_weights).groupBy("node", "scene")
        candidates = candidates.agg(F.sum("weight").alias("weight"))
        is_current = col("scene") == col("own")
        volume_without_node = col("volume") - when(
            is_current, col("strength")
        ).otherwise(0)
        gain = col("weight") - col("strength") / self.total * volume_without_node
        current = assignment.withColumnRenamed("scene", "own")
        return (
            skew_join(skew_join(candidates, current, "node"), volumes, "scene")
            .groupBy(*_NODE_COLUMNS, "own")
            .agg(
                F.max(struct(gain, is_current, "scene"))["scene"].alias("wants"),
                F.max(when(is_current, col("weight") + col("inner"))).alias("inside"),
                F.max(when(is_current, col("volume"))).alias("volume"),
            )
            .withColumnRenamed("own", "scene")
        )
