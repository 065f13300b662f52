"""Connected components of the artist and release graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr

from firstspin.graph.network import Network
from firstspin.operators.feed import scan_release_tracks
from firstspin.operators.joins import skew_join
from firstspin.runtime.staging import IterationState, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every ``node`` of a two-column edge list without self-loops.

    Each iteration rehashes the nodes, merges each into its lowest-hash neighbour and contracts the
    graph (Boegeholz et al., ICDE 2020). The edge list shrinks geometrically, so even a long chain
    takes a logarithmic number of iterations. The label is an arbitrary node of the component.
    """
    remaining_edges = edges.toDF("a", "b")
    mappings = []
    iteration_state = IterationState()
    while True:
        mappings.append(stage(_find_merge_targets(remaining_edges, seed=len(mappings))))
        contracted = iteration_state.save(
            _contract_edges(remaining_edges, mappings[-1])
        )
        if not contracted.row_count:
            break
        remaining_edges = contracted.frame

    labels = mappings.pop()
    for mapping in reversed(mappings):
        composed = skew_join(
            mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = composed.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's merge target by following lowest-hash neighbours for three hops.

    These walks converge to a two-node cycle, so the target is the lower-hash of the last two nodes.
    """
    min_neighbour = expr(
        f"min(struct(xxhash64({seed}, other) AS place, other AS node)) AS next"
    )
    pointers = (
        edges.selectExpr("stack(2, a, b, b, a) AS (at, other)")
        .groupBy("at")
        .agg(min_neighbour)
    )
    walks = pointers.withColumnRenamed("at", "node")
    for _ in range(2):
        positions = walks.selectExpr("node", "next AS last", "next.node AS at")
        walks = skew_join(positions, pointers, "at")
    return walks.selectExpr("node", "least(last, next).node AS component")


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = skew_join(
            edges, merge_targets.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    cross_edges = edges.filter("new_a != new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def label_components(nodes: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column and stage the result. An isolated node is its own component."""
    labels = connected_components(edges).toDF(id_col, "component")
    labelled = nodes.join(labels, id_col, "left")
    return stage(labelled.withColumn("component", coalesce("component", id_col)))


def collaboration_components(network: Network) -> DataFrame:
    """Return each artist's component id (its smallest artist id), component size and degree."""
    artists = network.artists.join(network.degrees(), "artist_id", "left").fillna(0)
    edges = network.spanning_edges().filter("artist_id < neighbour_id")
    labelled = label_components(artists, "artist_id", edges)
    components = labelled.groupBy("component").agg(
        F.min("artist_id").alias("component_id"), count("*").alias("component_size")
    )
    return skew_join(labelled, components, "component").select(
        "artist_id", "component_id", "component_size", "neighbours"
    )


def release_families(track_pages: DataFrame) -> DataFrame:
    """Group releases connected by shared track ids, such as an album, its singles and a reissue.

    Each release is linked only to the smallest release id containing the track. This gives the
    same components as linking all pairs, with one edge per release-track row.
    """
    release_tracks = scan_release_tracks(track_pages, []).select(
        "release_id", "track_id"
    )
    track_owners = release_tracks.groupBy("track_id").agg(
        F.min("release_id").alias("owner")
    )
    track_counts = stage(
        skew_join(release_tracks, track_owners, "track_id")
        .groupBy("release_id", "owner")
        .agg(count_distinct("track_id").alias("tracks"))
    )
    owned_counts = track_counts.filter("release_id = owner").select(
        "release_id", "tracks"
    )
    releases = (
        track_pages.select("release_id")
        .distinct()
        .join(owned_counts, "release_id", "left")
    )
    edges = track_counts.filter("release_id != owner").select("release_id", "owner")
    labelled = label_components(releases.fillna(0), "release_id", edges)
    families = labelled.groupBy("component").agg(
        F.min("release_id").alias("family_id"),
        count("*").alias("family_size"),
        F.sum("tracks").alias("family_tracks"),
    )
    return skew_join(labelled, families, "component").drop("component", "tracks")
