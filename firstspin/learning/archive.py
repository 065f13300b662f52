"""Deduplicate artist ids in archived credits, where distributors created several for one act."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
)

from firstspin.graph.network import collaboration_network
from firstspin.learning.identity import resolve_identities
from firstspin.operators.joins import skew_join
from firstspin.operators.keys import first_per_key, mark_stored, new_rows, union_rows
from firstspin.operators.ranking import number_rows
from firstspin.runtime.staging import stage
from firstspin.schemas import Tables


def merge_archive_credits(tables: Tables, min_overlap: float = 0.2) -> DataFrame:
    """Return one row per archived track and act, with its canonical ``artist_id``.

    Acts are found by ``resolve_identities`` over the union of the catalog and the archive. Stored
    ids never change. Other ids map to a stored id of the same act, falling back to the act's most
    credited id. ``delivered_as`` lists the original ids, and ``is_stored`` indicates whether the
    canonical id exists in the catalog.
    """
    acts = _resolve_act_ids(_union_with_archive(tables), min_overlap)
    ids = stage(mark_stored(acts, tables["artists"], ["artist_id"]))
    ranked = ids.withColumn(
        "standing", expr("struct(NOT is_stored, artist_id != act_id)")
    )
    canonical = first_per_key(ranked, ["act_id"], ["standing"])
    canonical = canonical.selectExpr(
        "act_id", "artist_id AS usual_id", "is_stored AS act_is_stored"
    )
    id_mapping = skew_join(ids, canonical, "act_id").selectExpr(
        "artist_id AS delivered_as",
        "if(is_stored, artist_id, usual_id) AS artist_id",
        "act_is_stored AS is_stored",
    )
    raw_credits = tables["archive_credits"].selectExpr(
        "track_id", "artist_id AS delivered_as"
    )
    credits = skew_join(raw_credits, id_mapping, "delivered_as")
    raw_ids = array_join(sort_array(collect_set("delivered_as")), ",")
    return credits.groupBy("track_id", "artist_id", "is_stored").agg(
        raw_ids.alias("delivered_as")
    )


def _resolve_act_ids(tables: Tables, min_overlap: float) -> DataFrame:
    """Map each ``artist_id`` to its ``act_id``.

    Ids dominate the shuffle size, so resolution runs on order-preserving integer surrogate keys.
    """
    ids = union_rows(
        *(tables[name].select("artist_id") for name in ("artists", "artist_genre"))
    )
    distinct_ids = ids.distinct().selectExpr("0 AS pool", "artist_id AS id")
    numbered = number_rows(distinct_ids, ["pool"], ["id"], "place")
    id_mapping = stage(
        numbered.selectExpr("id", "if(id IS NULL, NULL, place) AS number")
    )

    def remap_ids(df: DataFrame, id_col: str, from_col: str, to_col: str) -> DataFrame:
        mapped = skew_join(df, id_mapping.withColumnRenamed(from_col, id_col), id_col)
        return mapped.withColumn(id_col, col(to_col)).drop(to_col)

    encoded = {
        name: remap_ids(df, "artist_id", "id", "number") for name, df in tables.items()
    }
    encoded["track_artist"] = encoded["track_artist"].distinct()
    encoded = {name: stage(df) for name, df in encoded.items()}
    acts = resolve_identities(encoded, collaboration_network(encoded), min_overlap)
    decoded = remap_ids(acts.select("artist_id", "act_id"), "artist_id", "number", "id")
    return remap_ids(decoded, "act_id", "number", "id")


def _union_with_archive(tables: Tables) -> Tables:
    """Union catalog and archive artists, genres and credits. New ids use their most common name."""
    archive = tables["archive_credits"]
    stored = tables["artists"].select("artist_id", "name")
    name_counts = archive.groupBy("artist_id", "name").agg(
        (-count("name")).alias("rarity")
    )
    archive_artists = first_per_key(name_counts, ["artist_id"], ["rarity"]).drop(
        "rarity"
    )
    genres = archive.select("artist_id", explode("genres").alias("genre")).dropna()
    credits = archive.select("track_id", "artist_id")
    return {
        "artists": stage(
            union_rows(stored, new_rows(archive_artists, stored, ["artist_id"]))
        ),
        "artist_genre": stage(union_rows(tables["artist_genre"], genres).distinct()),
        "track_artist": union_rows(tables["track_artist"], credits),
    }
