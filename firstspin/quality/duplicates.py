"""Detect duplicate albums, which are stored under different ids and so announced repeatedly."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, struct, trim, xxhash64

from firstspin.functions.hashing import set_fingerprint
from firstspin.functions.text import has_text, normalize_title
from firstspin.operators.joins import skew_join, tiled_join
from firstspin.operators.keys import union_rows
from firstspin.operators.pairs import co_occurrences
from firstspin.operators.ranking import number_rows
from firstspin.runtime.staging import stage
from firstspin.schemas import Tables


def duplicate_albums(tables: Tables) -> DataFrame:
    """Return albums with the same title and artists, each mapped to the earliest in its group."""
    artists_by_album = tables["album_artist"].groupBy("album_id")
    albums = (
        tables["albums"]
        .select("album_id", "collection_date", normalize_title("name").alias("title"))
        .filter(has_text("title"))
        .join(
            artists_by_album.agg(set_fingerprint("artist_id").alias("line_up")),
            "album_id",
        )
    )
    match_key = ["title", "line_up"]
    groups = albums.groupBy(*match_key).agg(
        F.count("*").alias("group_size"),
        F.min(struct("collection_date", "album_id")).alias("original"),
    )
    return skew_join(albums, groups.filter("group_size > 1"), match_key).selectExpr(
        "album_id",
        "original.album_id AS original_id",
        "group_size",
        "datediff(collection_date, original.collection_date) AS days_after",
    )


def find_near_duplicate_albums(
    tables: Tables, min_jaccard: Fraction = Fraction(7, 10), min_shared: int = 3
) -> DataFrame:
    """Return all pairs of albums with similar sets of track titles, such as reissues.

    This is an exact similarity join using prefix filtering (Xiao et al., WWW 2008). Candidates are
    joined only on their rarest titles, so a common title like "Intro" does not generate pairs.
    Albums with identical sets are deduplicated before the join and expanded again afterwards.
    """
    titles = stage(_hash_album_track_titles(tables))
    album_sets = stage(_editions(titles, min_shared))
    distinct_sets = album_sets.filter("album_id = set_id")
    tokens = _find_shared_tokens(
        skew_join(titles, distinct_sets, "album_id").drop("album_id")
    )

    candidates = _generate_candidate_pairs(
        tokens.filter(col("remaining") >= min_shared), min_jaccard
    )
    tokens_a, tokens_b = (
        tokens.selectExpr(f"set_id AS set_{side}", "title") for side in "ab"
    )
    similar_sets = (
        skew_join(candidates, tokens_a, "set_a")
        .join(tokens_b, ["set_b", "title"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_titles"))
        .withColumn("union", expr("size_a + size_b - shared_titles"))
        .filter(col("shared_titles") >= min_shared)
        .filter(_meets_ratio(col("shared_titles"), min_jaccard, col("union")))
        .selectExpr(
            "set_a", "set_b", "shared_titles", "shared_titles / `union` AS jaccard"
        )
    )
    return _expand_to_album_pairs(similar_sets, album_sets)


def _meets_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _hash_album_track_titles(tables: Tables) -> DataFrame:
    """Return the distinct track titles of each stored album as 64-bit hashes."""
    tracks = (
        tables["tracks"]
        .filter(has_text(trim("name")))
        .select("track_id", xxhash64(normalize_title("name")).alias("title"))
    )
    links = skew_join(tables["album_track"], tables["albums"], "album_id", "left_semi")
    return skew_join(links, tracks, "track_id").select("album_id", "title").distinct()


def _editions(titles: DataFrame, min_size: int) -> DataFrame:
    """Return each album's title count and ``set_id``, the lowest album id with the same titles."""
    albums = (
        titles.groupBy("album_id")
        .agg(set_fingerprint("title").alias("titles"))
        .filter(col("titles.size") >= min_size)
    )
    distinct_sets = albums.groupBy("titles").agg(F.min("album_id").alias("set_id"))
    return skew_join(albums, distinct_sets, "titles").select(
        "album_id", "set_id", "titles.size"
    )


def _find_shared_tokens(tokens: DataFrame) -> DataFrame:
    """Return titles that occur in multiple sets, ranked within each set by descending frequency.

    The rank, ``remaining``, is an upper bound on the overlap of two sets when that title is the
    rarest one they share.
    """
    shared_tokens = (
        tokens.groupBy("title").agg(F.count("*").alias("sets")).filter("sets > 1")
    )
    frequency_order = [desc("sets"), "title"]
    return number_rows(
        skew_join(tokens, shared_tokens, "title"),
        ["set_id"],
        frequency_order,
        "remaining",
    )


def _generate_candidate_pairs(tokens: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return set pairs that pass the prefix and positional filters, with the smaller as ``a``."""
    min_overlap_ratio = min_jaccard / (1 + min_jaccard)

    def select_prefix(side: str, min_ratio: Fraction) -> DataFrame:
        prefix_tokens = tokens.filter(
            _meets_ratio(col("remaining"), min_ratio, col("size"))
        )
        return prefix_tokens.selectExpr(
            "title",
            f"set_id AS set_{side}",
            f"size AS size_{side}",
            f"remaining AS left_{side}",
        )

    return (
        tiled_join(
            select_prefix("b", min_jaccard),
            select_prefix("a", 2 * min_overlap_ratio),
            ["title"],
        )
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(
            _meets_ratio(
                least("left_a", "left_b"), min_overlap_ratio, expr("size_a + size_b")
            )
        )
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )


def _expand_to_album_pairs(similar_sets: DataFrame, album_sets: DataFrame) -> DataFrame:
    """Expand similar set pairs to album pairs, and add pairs of albums with identical sets."""
    albums_a, albums_b = (
        album_sets.selectExpr(f"set_id AS set_{side}", f"album_id AS id_{side}")
        for side in "ab"
    )
    similar_pairs = tiled_join(
        skew_join(similar_sets, albums_a, "set_a"), albums_b, ["set_b"]
    ).selectExpr(
        "least(id_a, id_b) AS album_a",
        "greatest(id_a, id_b) AS album_b",
        "shared_titles",
        "jaccard",
    )
    identical_pairs = co_occurrences(
        album_sets, ["set_id", "size"], "album_id"
    ).selectExpr(
        "a.album_id AS album_a",
        "b.album_id AS album_b",
        "size AS shared_titles",
        "1D AS jaccard",
    )
    return union_rows(similar_pairs, identical_pairs)
