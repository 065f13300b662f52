"""Graph queries over artists and releases connected by shared tracks."""

from pyspark.sql import DataFrame, SparkSession

from firstspin.graph import components, influence, scenes, traversal
from firstspin.graph.network import collaboration_network
from firstspin.queries.shared_sql import LANDING_CTES, GRAPH_CTES
from firstspin.sources.tables import read_table, read_tables


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the artist collaboration graph."""
    return components.collaboration_components(
        collaboration_network(read_tables(spark, data_dir))
    )


COLLABORATION_COMPONENTS_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, reach(artist_id, origin) AS (
    SELECT artist_id, artist_id FROM artists
    UNION
    SELECT neighbour_id, origin FROM reach JOIN edges USING (artist_id) WHERE origin < neighbour_id
)
SELECT artist_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size, neighbours
FROM reach JOIN degrees USING (artist_id) GROUP BY artist_id, neighbours
"""


def release_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group singles, albums and reissues into connected components by shared track IDs."""
    return components.release_families(read_table(spark, data_dir, "track_pages"))


RELEASE_FAMILIES_SQL = f"""
WITH RECURSIVE {LANDING_CTES}, ties AS MATERIALIZED (
    SELECT DISTINCT a.release_id, b.release_id AS other
    FROM listings a JOIN listings b USING (track_id)
), reach(release_id, origin) AS (
    SELECT release_id, release_id FROM track_pages
    UNION
    SELECT other, origin FROM reach JOIN ties USING (release_id) WHERE origin < other
), members AS (
    SELECT release_id, min(origin) AS family_id FROM reach GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT family_id, count(DISTINCT release_id) AS family_size,
           count(DISTINCT track_id) AS family_tracks
    FROM members LEFT JOIN listings USING (release_id) GROUP BY ALL
) USING (family_id)
"""


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph using 20 iterations."""
    return influence.artist_influence(
        collaboration_network(read_tables(spark, data_dir))
    )


_PAGERANK_ITERATIONS_CTE = "".join(f""", step_{step + 1} AS MATERIALIZED (
    SELECT artist_id, neighbours, n,
           0.15 / n + 0.85 * (coalesce(received, 0)
                              + sum(if(neighbours = 0, influence, 0)) OVER () / n) AS influence
    FROM step_{step} LEFT JOIN (
        SELECT neighbour_id AS artist_id, sum(influence / neighbours) AS received
        FROM edges JOIN step_{step} USING (artist_id) GROUP BY neighbour_id
    ) USING (artist_id)
)""" for step in range(20))

ARTIST_INFLUENCE_SQL = f"""
WITH {GRAPH_CTES},
step_0 AS (SELECT *, count(*) OVER () AS n, 1 / n AS influence FROM degrees){_PAGERANK_ITERATIONS_CTE}
SELECT artist_id, neighbours, influence FROM step_20
"""


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's shortest-path distance in hops from the most credited artist."""
    tables = read_tables(spark, data_dir)
    return traversal.collaboration_distance(
        collaboration_network(tables), tables["track_artist"]
    )


COLLABORATION_DISTANCE_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, walk(artist_id, hops, via_artist_id) USING KEY (artist_id) AS (
    (SELECT artist_id, 0, NULL::VARCHAR FROM artists LEFT JOIN track_artist USING (artist_id)
     GROUP BY artist_id ORDER BY count(track_id) DESC, artist_id LIMIT 1)
    UNION ALL
    SELECT neighbour_id, min(hops) + 1, min(artist_id) FROM walk JOIN edges USING (artist_id)
    WHERE neighbour_id NOT IN (SELECT artist_id FROM recurring.walk) GROUP BY neighbour_id
)
SELECT artist_id, hops, via_artist_id FROM artists LEFT JOIN walk USING (artist_id)
"""


def spread_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a genre for each artist without one by label propagation from collaborators."""
    tables = read_tables(spark, data_dir)
    return traversal.propagate_genres(
        collaboration_network(tables), tables["artist_genre"]
    )


SPREAD_GENRES_SQL = f"""
WITH RECURSIVE {GRAPH_CTES},
held(artist_id, genre, round_number, votes) USING KEY (artist_id, genre) AS (
    SELECT artist_id, genre, 0, 0::BIGINT FROM artist_genre
    UNION ALL
    SELECT neighbour_id, genre, min(round_number) + 1, count(*)
    FROM held JOIN edges USING (artist_id)
    WHERE neighbour_id NOT IN (SELECT artist_id FROM recurring.held) GROUP BY neighbour_id, genre
    QUALIFY row_number() OVER (PARTITION BY neighbour_id ORDER BY count(*) DESC, genre) = 1
)
SELECT artist_id, genre, round_number, votes
FROM artists ANTI JOIN artist_genre USING (artist_id) LEFT JOIN held USING (artist_id)
"""


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities (scenes) of artists who mostly collaborate with each other."""
    tables = read_tables(spark, data_dir)
    return scenes.artist_scenes(collaboration_network(tables), tables["track_artist"])
