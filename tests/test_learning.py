"""Evaluate the models on holdout data."""

from collections import defaultdict
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from firstspin.graph.scenes import artist_scenes
from firstspin.learning.names import group_similar_names
from firstspin.learning.styles import cluster_artists
from firstspin.queries.shared_sql import GRAPH_CTES
from firstspin.sources.tables import read_tables
from tests.awkward import generate_community_tables
from tests.builders import collect_sorted_rows, write_tables
from tests.comparison import run_sql

HOLDOUT_PREDICATE = "artist_id RLIKE '[0-9]$'"


@pytest.fixture(scope="module", params=["built", "supplied"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "supplied":
        return f"{data_dir}/sf0.1"
    return write_tables(
        tmp_path_factory.mktemp("circles"), **generate_community_tables(seed=1)
    )


@pytest.fixture(scope="module")
def tables(spark, folder):
    return read_tables(spark, folder)


def group_by_key(pairs) -> dict[str, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def collect_ranked_lists(df, column) -> dict[str, list]:
    rows = df.orderBy("rank").collect()
    for ranks in group_by_key((row.artist_id, row["rank"]) for row in rows).values():
        assert ranks == list(range(1, len(ranks) + 1))
    return group_by_key((row.artist_id, row[column]) for row in rows)


def split_holdout_edges(folder) -> tuple[dict[str, set], set]:
    table = run_sql(f"WITH {GRAPH_CTES} SELECT * FROM edges", folder)
    edges = {tuple(edge.values()) for edge in table.to_pylist()}
    holdout = {
        edge
        for edge in edges
        if sum(ord(vertex[-1]) for vertex in edge if vertex) % 10 == 0
    }
    return {
        artist: set(neighbours)
        for artist, neighbours in group_by_key(edges - holdout).items()
    }, holdout


def test_clusters_are_compact_converged_and_deterministic(tables):
    clusters_df = cluster_artists(tables["artist_genre"])
    artist_genres = tables["artist_genre"].toPandas()
    genre_matrix = pd.crosstab(artist_genres.artist_id, artist_genres.genre)
    assignments = clusters_df.toPandas().set_index("artist_id").loc[genre_matrix.index]
    vectors = genre_matrix.to_numpy() / np.sqrt(assignments[["genre_count"]].to_numpy())
    centroids = [
        vectors[assignments.cluster == index].mean(axis=0) for index in range(12)
    ]
    distances = np.stack(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )

    assigned_distances = distances[np.arange(len(assignments)), assignments.cluster]
    assert assignments.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert (
        assigned_distances.sum() <= 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
    assert collect_sorted_rows(
        cluster_artists(tables["artist_genre"].repartition(5))
    ) == collect_sorted_rows(clusters_df)


def test_name_grouping_handles_typos_at_any_length_and_overlapping_groups(make_tables):
    long_name = "".join(Random(1).choices("abcdefgh", k=20_000))
    names = {
        "marlin": "Marlin Grove",
        "grovs": "Marlin Grovs",
        "karlin": "Karlin Grove",
        "carlin": "Carlin Grove",
        "turned": "Grove, Marlin",
        "ninety": long_name[:90],
        "ninety-typo": long_name[:40] + long_name[41:90],
        "long": long_name,
        "long-typo": long_name[:9000] + "z" + long_name[9001:],
        "short": "Abe",
        "short-typo": "Abbe",
        "apart": "Marvin Grave",
    }
    groups_df = group_similar_names(
        make_tables(artists=[(*row, 1) for row in names.items()])["artists"]
    )
    groups = group_by_key(
        groups_df.select("name_group", "artist_id").collect()
    ).values()

    def get_matches(artist):
        return {other for group in groups if artist in group for other in group} - {
            artist
        }

    assert get_matches("marlin") == {"grovs", "karlin", "carlin", "turned"}
    assert get_matches("grovs") == {"marlin", "turned"}
    assert all(
        get_matches(name) == {f"{name}-typo"} for name in ("ninety", "long", "short")
    )
    assert not get_matches("apart")


@pytest.fixture(scope="module")
def planted():
    """Build randomly named communities and (name variant, neighbours, non-neighbours) cases."""
    rng = Random(4)
    rows = generate_community_tables(seed=3)
    members = [
        artist for artist, _, _ in rows["artists"] if artist.startswith("circle")
    ]
    name_tokens = {
        id_: ["".join(rng.choices("aeiklmnorstu", k=7)) for _ in "ab"]
        for id_ in members
    }
    rows["artists"] = [
        (artist, " ".join(tokens).title(), 1) for artist, tokens in name_tokens.items()
    ]
    track_credits = group_by_key(rows["track_artist"]).values()

    cases = {}
    for artist in members[::10]:
        first, last = name_tokens[artist]
        variants = [
            f"The {first} {last}".upper(),
            f"{last}, {first}",
            f"z{first[1:]} {last}",
        ]
        neighbours = sorted(
            {
                id_
                for artist_ids in track_credits
                if artist in artist_ids
                for id_ in artist_ids
            }
        )
        neighbours.remove(artist)
        if len(neighbours) >= 3:
            non_neighbours = rng.sample(
                sorted(set(members) - set(neighbours) - {artist}), 3
            )
            cases[artist] = (
                rng.choice(variants),
                rng.sample(neighbours, 3),
                non_neighbours,
            )
    return rows, cases
