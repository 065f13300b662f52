"""Entity resolution: classify artists with equal or similar names as one act or as namesakes.

Names are only used to generate candidates. Two ids match if their traits (collaborators and genres,
weighted by rarity) overlap enough and they are never credited on the same track.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    log1p,
    min_by,
    struct,
    substr,
    when,
)

from firstspin.graph.components import label_components
from firstspin.graph.network import Network
from firstspin.learning.names import group_similar_names
from firstspin.operators.joins import KeyScanFilter, skew_join, tiled_join
from firstspin.operators.keys import new_rows, union_rows
from firstspin.runtime.staging import Staged, stage
from firstspin.schemas import Tables

_PAIR_KEY = ["artist_id", "anchor_id"]
_COLLABORATOR, _GENRE = "with ", "plays "
# Prefixes that prevent id collisions between the two catalogs.
_STORED, _IMPORTED = "s", "i"


def resolve_identities(
    tables: Tables, network: Network, min_overlap: float = 0.5
) -> DataFrame:
    """Assign each artist an ``act_id`` (the most credited id of its act) and a ``verdict``.

    The verdict is ``same_act`` if the act has several ids, ``namesake`` if only other acts have a
    similar name, and ``unique`` otherwise. ``similar_names`` counts the other ids in the artist's
    largest name group. ``overlap`` is the weighted fraction of its traits shared with the matched
    id. A match also requires at least two shared traits.
    """
    artists = Staged(_with_credit_counts(tables))
    name_groups = stage(group_similar_names(artists.frame))
    similar_counts = name_groups.groupBy("artist_id").agg(
        expr("max(group_size) - 1 AS similar_names")
    )
    traits = _with_trait_weights(
        _stored_traits(similar_counts, tables, network),
        tables,
        network,
        artists.row_count,
    )
    scored_pairs = _compute_trait_overlaps(
        artists.frame, name_groups, stage(traits), min_overlap
    )
    candidates = stage(
        scored_pairs.filter(f"shared_traits >= 2 AND overlap >= {min_overlap}")
    )
    matches = new_rows(
        candidates,
        _find_co_credited_pairs(candidates, tables["track_artist"]),
        _PAIR_KEY,
    )

    verdict = (
        when(col("act_size") > 1, "same_act")
        .when(col("similar_names") > 0, "namesake")
        .otherwise("unique")
    )
    enriched = artists.frame.join(similar_counts, "artist_id", "left").fillna(0)
    classified = _assign_acts(enriched, matches).withColumn("verdict", verdict)
    return classified.select(
        "artist_id", "name", "similar_names", "act_id", "act_size", "verdict", "overlap"
    )


def match_imported_artists(
    tables: Tables, network: Network, min_overlap: float = 0.2
) -> DataFrame:
    """Match each entry of ``imported_artists`` to a stored ``artist_id``, if there is one.

    Entries of the same act, stored or new, share a ``first_import_id``. An external catalog has
    only some of an act's traits, so one shared collaborator or two shared genres are enough,
    provided they cover at least ``min_overlap`` of the entry's trait weight.
    """
    imported = tables["imported_artists"]
    stored = Staged(_with_credit_counts(tables))
    entry_id = concat(lit(_IMPORTED), "import_id").alias("artist_id")
    stored_id = concat(lit(_STORED), "artist_id")

    def explode_imported_traits(column: str, prefix: str) -> DataFrame:
        values = imported.select(
            entry_id, explode(array_distinct(column)).alias("value")
        )
        return values.dropna().select("artist_id", _prefixed_trait(prefix, "value"))

    # A credit count of -1 ranks entries below all stored artists, which become their anchors.
    entries = imported.select(entry_id, "name", lit(-1).alias("credits"), "import_id")
    all_artists = entries.unionByName(
        stored.frame.withColumn("artist_id", stored_id), True
    )
    name_groups = stage(group_similar_names(all_artists))
    stored_candidates = (
        name_groups.select(_strip_prefix(_STORED, "artist_id")).dropna().distinct()
    )
    unweighted_traits = union_rows(
        _stored_traits(stored_candidates, tables, network).withColumn(
            "artist_id", stored_id
        ),
        explode_imported_traits("collaborators", _COLLABORATOR),
        explode_imported_traits("genres", _GENRE),
    )
    traits = stage(
        _with_trait_weights(unweighted_traits, tables, network, stored.row_count)
    )
    scored_pairs = _compute_trait_overlaps(
        all_artists, name_groups, traits, min_overlap
    )
    matches = scored_pairs.filter(col("artist_id").startswith(_IMPORTED)).filter(
        f"(shared_collaborators >= 1 OR shared_traits >= 2) AND overlap >= {min_overlap}"
    )
    resolved = _assign_acts(
        all_artists, matches, F.min("import_id").alias("first_import_id")
    )
    return resolved.filter("import_id IS NOT NULL").select(
        "import_id",
        "name",
        _strip_prefix(_STORED, "act_id"),
        "first_import_id",
        "overlap",
    )


def _strip_prefix(prefix: str, column: str) -> Column:
    """Strip ``prefix`` to get the ``artist_id``, or return null if the prefix does not match."""
    unprefixed = substr(column, lit(len(prefix) + 1))
    return when(col(column).startswith(prefix), unprefixed).alias("artist_id")


def _prefixed_trait(prefix: str, column: str) -> Column:
    return concat(lit(prefix), column).alias("trait")


def _most_credited_id() -> Column:
    return expr("min(struct(-credits, artist_id)).artist_id")


def _with_credit_counts(tables: Tables) -> DataFrame:
    credits = (
        tables["track_artist"].groupBy("artist_id").agg(count("*").alias("credits"))
    )
    return (
        tables["artists"]
        .drop("popularity")
        .join(credits, "artist_id", "left")
        .fillna(0)
    )


def _stored_traits(artists: DataFrame, tables: Tables, network: Network) -> DataFrame:
    genres = tables["artist_genre"].join(artists, "artist_id", "left_semi")
    return union_rows(
        network.edges_of(artists).select(
            "artist_id", _prefixed_trait(_COLLABORATOR, "neighbour_id")
        ),
        genres.select("artist_id", _prefixed_trait(_GENRE, "genre")),
    )


def _with_trait_weights(
    traits: DataFrame, tables: Tables, network: Network, num_artists: int
) -> DataFrame:
    """Add each trait's inverse document frequency (IDF) ``weight`` over the stored artists."""
    genre_counts = tables["artist_genre"].groupBy("genre").count()
    trait_counts = union_rows(
        network.degrees().select(
            _prefixed_trait(_COLLABORATOR, "artist_id"), expr("neighbours AS count")
        ),
        genre_counts.select(_prefixed_trait(_GENRE, "genre"), "count"),
    )
    idf = ceil(1000 * log1p(max(num_artists, 1) / coalesce("count", lit(1))))
    return (
        skew_join(traits, trait_counts, "trait", "left")
        .withColumn("weight", idf)
        .drop("count")
    )


def _select_rarest_traits(traits: DataFrame, min_overlap: float) -> DataFrame:
    """Prefix-filter each id to its rarest traits, so the rest cannot reach ``min_overlap``.

    Traits of equal weight are kept or dropped together. Weights are integers logarithmic in the
    catalog size, so the window partition stays small even for a prolific artist.
    """
    artist_window = Window.partitionBy("artist_id")
    cumulative_weight = F.sum("mass").over(artist_window.orderBy("weight"))
    thresholds = (
        traits.groupBy("artist_id", "weight")
        .agg(F.sum("weight").alias("mass"))
        .withColumn("share", cumulative_weight / F.sum("mass").over(artist_window))
        .filter(f"share >= {min_overlap}")
        .groupBy("artist_id")
        .agg(F.min("weight").alias("bar"))
    )
    return stage(
        skew_join(traits, thresholds, "artist_id").filter("weight >= bar").drop("bar")
    )


def _compute_trait_overlaps(
    artists: DataFrame, name_groups: DataFrame, traits: DataFrame, min_overlap: float
) -> DataFrame:
    """Score each id against its anchors: similarly named ids that have one of its rarest traits.

    No other pair can reach ``min_overlap``. In each pair, the anchor is the id with the lower
    ``standing``: the one with more credits, or the smaller id on a tie.
    """
    blocking_keys = ["name_group", "trait"]
    priorities = artists.selectExpr(
        "artist_id", "struct(-credits, artist_id) AS standing"
    )
    members = name_groups.join(priorities, "artist_id")
    all_traits, rare_traits = (
        skew_join(df, members, "artist_id").select(
            *blocking_keys, "artist_id", "standing"
        )
        for df in (traits, _select_rarest_traits(traits, min_overlap))
    )
    candidates = tiled_join(
        rare_traits,
        stage(all_traits.toDF(*blocking_keys, "anchor_id", "anchor_standing")),
        blocking_keys,
    )
    pairs = candidates.filter("anchor_standing < standing").select(
        *_PAIR_KEY, "anchor_standing"
    )
    anchor_traits = traits.selectExpr(
        "artist_id AS anchor_id", "trait", "weight AS shared_weight"
    )
    is_shared = col("shared_weight").isNotNull()
    is_collaborator = col("trait").startswith(_COLLABORATOR)
    return (
        tiled_join(pairs.distinct(), traits, ["artist_id"])
        .join(anchor_traits, ["anchor_id", "trait"], "left")
        .groupBy(*_PAIR_KEY, "anchor_standing")
        .agg(
            count_if(is_shared).alias("shared_traits"),
            count_if(is_shared & is_collaborator).alias("shared_collaborators"),
            expr("sum(shared_weight) / sum(weight) AS overlap"),
        )
    )


def _find_co_credited_pairs(pairs: DataFrame, track_artist: DataFrame) -> DataFrame:
    candidate_ids = Staged(pairs.select(explode(array(*_PAIR_KEY)).alias("artist_id")))
    credits = KeyScanFilter(candidate_ids, "artist_id").narrow(
        track_artist, "artist_id"
    )
    anchor_credits = credits.withColumnRenamed("artist_id", "anchor_id")
    artist_credits = stage(skew_join(credits, pairs, "artist_id", "left_semi"))
    tracks = tiled_join(pairs.select(*_PAIR_KEY), artist_credits, ["artist_id"])
    return (
        tracks.join(anchor_credits, ["track_id", "anchor_id"])
        .select(*_PAIR_KEY)
        .distinct()
    )


def _assign_acts(
    artists: DataFrame, matches: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Cluster ids by best match, adding ``act_id``, ``act_size`` and extra per-act aggregates."""
    sort_key = struct(-col("overlap"), "anchor_standing")
    best_match = min_by(struct("overlap", "anchor_id"), sort_key).alias("best")
    best_matches = stage(
        matches.groupBy("artist_id").agg(best_match).select("artist_id", "best.*")
    )
    with_matches = artists.join(best_matches, "artist_id", "left")
    labelled = label_components(
        with_matches, "artist_id", best_matches.select(*_PAIR_KEY)
    )
    acts = labelled.groupBy("component").agg(
        _most_credited_id().alias("act_id"), count("*").alias("act_size"), *extra_aggs
    )
    return skew_join(labelled, acts, "component")
