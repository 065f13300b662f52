import pytest

from firstspin.graph import components, influence, traversal
from firstspin.queries import graph
from firstspin.queries.shared_sql import GRAPH_CTES
from firstspin.runtime.concurrency import run_concurrently
from firstspin.sources.tables import read_tables
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_table, run_sql


def credited(track_credits) -> dict[str, list]:
    """Build artists and track_artist rows, with one track per list of credited artists."""
    links = [
        (f"t{n}", artist)
        for n, artist_ids in enumerate(track_credits)
        for artist in artist_ids
    ]
    artists = sorted({(artist, artist, 1) for _, artist in links})
    return {"artists": artists, "track_artist": links}


@pytest.fixture(scope="module")
def tables(spark, awkward_folder):
    return read_tables(spark, awkward_folder)


def neighbours(network):
    ids_df = network.artists.selectExpr("artist_id", "artist_id AS neighbour_id")
    aggregated_df = network.sum_over_neighbours(ids_df, by=["neighbour_id"])
    return aggregated_df.where("neighbours = 1").drop("neighbours")


ANALYSES = {
    "edges": (
        lambda network, _: neighbours(network),
        f"WITH {GRAPH_CTES} SELECT * FROM edges",
    ),
    "components": (
        lambda network, _: components.collaboration_components(network),
        graph.COLLABORATION_COMPONENTS_SQL,
    ),
    "influence": (
        lambda network, _: influence.artist_influence(network),
        graph.ARTIST_INFLUENCE_SQL,
    ),
    "distance": (
        lambda network, tables: traversal.collaboration_distance(
            network, tables["track_artist"]
        ),
        graph.COLLABORATION_DISTANCE_SQL,
    ),
    "genres": (
        lambda network, tables: traversal.propagate_genres(
            network, tables["artist_genre"]
        ),
        graph.SPREAD_GENRES_SQL,
    ),
}


def test_connected_components_converge_on_long_paths(spark):
    edges_df = (
        spark.range(4000).where("id != 1500").selectExpr("string(id)", "string(id + 1)")
    )
    labels_df = components.connected_components(edges_df)
    assert collect_sorted_rows(labels_df.groupBy("component").count(), "count") == [
        (1501,),
        (2500,),
    ]


def assert_walks_match_sql(network, tables, folder):
    distances_df, genres_df = run_concurrently(
        network.artists.sparkSession,
        lambda: traversal.collaboration_distance(
            network, tables["track_artist"], core_levels=1
        ),
        lambda: traversal.propagate_genres(
            network, tables["artist_genre"], core_levels=1
        ),
    )
    assert_same_table(
        distances_df.toArrow(), run_sql(graph.COLLABORATION_DISTANCE_SQL, folder)
    )
    assert_same_table(genres_df.toArrow(), run_sql(graph.SPREAD_GENRES_SQL, folder))


def test_artist_scenes_reach_high_modularity_on_sample_data(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scene_by_artist = (
        graph.artist_scenes(spark, folder).toPandas().set_index("artist_id").scene_id
    )
    edges = run_sql(f"WITH {GRAPH_CTES} SELECT * FROM edges", folder).to_pandas()
    src_scene = edges.artist_id.map(scene_by_artist)
    dst_scene = edges.neighbour_id.map(scene_by_artist)
    assert (src_scene == dst_scene).mean() - (
        src_scene.value_counts(normalize=True) ** 2
    ).sum() >= 0.7
