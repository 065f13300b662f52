"""Map the words in a corpus to much more frequent spellings at edit distance 1.

The vocabulary is sharded so that each word is co-located with every word that starts with its left
half or ends with its right half. Each task builds and searches a bidirectional FM-index of one
shard (see ``fm_index``). It returns one row per word and half rather than the matching pairs.
Shards skewed by a very common prefix or suffix are split into tiles.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    left,
    lit,
    pmod,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    when,
    xxhash64,
)

from firstspin.llm.corpus import ascii_lower, select_texts
from firstspin.llm.fm_index import LEFT, RIGHT, WordIndex
from firstspin.llm.tasks import Columns, map_groups
from firstspin.operators.joins import skew_join
from firstspin.runtime.staging import IterationState, Staged, stage, staged_result

# ASCII letters plus the Latin-1 range that contains accented letters.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7

# Each word is indexed under two prefixes and two suffixes.
_FILINGS = 4


def extract_letter_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` ``LETTERS``.

    A-Z is lowercased. Texts are never truncated, and null or empty texts produce no rows. Rows with
    null or duplicate ids are included. Only ``doc_id`` and ``text`` are read.
    """
    matches = regexp_extract_all("text", lit(f"[{LETTERS}]{{{min_length},}}"), 0)
    words = select_texts(docs).select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", ascii_lower(col("word")))


@staged_result
def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: float = 10,
    shard_characters: int = 500_000,
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word``.

    ``occurrences`` has one row per occurrence of a ``word``, and ``n`` is its frequency. Words below
    ``min_length`` or ``min_count`` are dropped. Two words are neighbors if they differ by one code
    point insertion, deletion or substitution. A word's ``form`` is its most frequent neighbor, with
    ties going to the lexicographically smallest, provided that neighbor is at least ``dominance``
    times as frequent; otherwise ``form`` and ``form_n`` are null. ``root`` is found by following
    ``form`` transitively.

    Null words are ignored, there is no maximum word length, and a word containing the NUL character
    raises an error. Other columns are not read. Empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be commoner than its variants, or forms could go in circles"
        )
    vocabulary = Staged(
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count),
        characters=F.sum(F.length("word") + 1),
    )
    tile_results = map_groups(
        _tiles(vocabulary, shard_characters),
        ["shard", "tile"],
        _search_tile,
        "word string, n bigint, n_near bigint, best string, best_n bigint",
    )
    top_neighbor = F.min(
        when(col("n_near") > 0, struct(-col("best_n"), "best", "best_n"))
    )
    is_dominant = col("top.best_n") >= dominance * col("n")
    words = stage(
        tile_results.groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), top_neighbor.alias("top"))
        .withColumn("top", when(is_dominant, col("top")))
        .selectExpr("word", "top.best AS form", "n", "n_near", "top.best_n AS form_n")
    )
    return words.join(_resolve_roots(words), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _tiles(vocabulary: Staged, shard_characters: int) -> DataFrame:
    """Assign words to tiles as index rows and as query rows tagged with their ``exact`` half."""
    min_shards = (
        _FILINGS * (vocabulary.metrics["characters"] or 0) // shard_characters + 1
    )
    num_shards = max(
        min_shards, vocabulary.frame.sparkSession.sparkContext.defaultParallelism
    )

    def get_shard(side: int, length_delta: int) -> Column:
        """Return the shard queried by words that share this half and are ``length_delta`` longer."""
        length = F.length("word") + length_delta
        midpoint = shiftright(length, 1)
        half = (
            left("word", midpoint) if side == LEFT else right("word", length - midpoint)
        )
        return pmod(xxhash64(lit(side), half), lit(num_shards)).alias("shard")

    index_shards = array(
        *(
            get_shard(side, length_delta)
            for side in (LEFT, RIGHT)
            for length_delta in (-1, 1)
        )
    )
    index_rows = vocabulary.frame.withColumn(
        "shard", explode(array_distinct(index_shards))
    )
    search_schemes = (
        struct(lit(side).alias("exact"), get_shard(side, 0)) for side in (LEFT, RIGHT)
    )
    query_rows = vocabulary.frame.select("*", inline(array(*search_schemes)))

    num_tiles = ceil(F.sum(F.length("word") + 1) / (2 * shard_characters)).alias(
        "tiles"
    )
    tile_counts = stage(index_rows.groupBy("shard").agg(num_tiles))
    index_tile = array(pmod(xxhash64("word"), col("tiles")))
    target_tiles = when(isnull("exact"), index_tile).otherwise(
        expr("sequence(0L, tiles - 1)")
    )
    all_rows = index_rows.unionByName(query_rows, allowMissingColumns=True)
    tiled = (
        skew_join(all_rows, tile_counts, "shard")
        .withColumn("tile", explode(target_tiles))
        .drop("tiles")
    )
    # The search is expensive relative to its input size, so Spark must not coalesce the partitions.
    return tiled.repartition(num_shards, "shard", "tile")


def _search_tile(rows: pa.Table) -> Columns:
    """Return each query word's neighbor count and most frequent neighbor within this tile."""
    index_rows = rows.filter(pc.is_null(rows["exact"])).sort_by("word")
    query_rows = rows.filter(pc.is_valid(rows["exact"]))
    frequency_order = np.argsort(-index_rows["n"].to_numpy(), kind="stable")
    ranks = np.argsort(frequency_order)
    n_near = np.zeros(len(query_rows), np.int64)
    best_ranks = np.full(len(query_rows), len(index_rows))
    if len(index_rows):
        index = WordIndex(index_rows["word"].to_pylist())
        for side in (LEFT, RIGHT):
            side_indices = np.flatnonzero(query_rows["exact"].to_numpy() == side)
            for query_ids, word_ids in index.near_words(
                query_rows["word"].take(side_indices).to_pylist(), side
            ):
                np.add.at(n_near, side_indices[query_ids], 1)
                np.minimum.at(best_ranks, side_indices[query_ids], ranks[word_ids])
    best_matches = index_rows.take(
        pa.array(np.append(frequency_order, 0)[best_ranks], mask=n_near == 0)
    )
    return {
        "word": query_rows["word"],
        "n": query_rows["n"],
        "n_near": n_near,
        "best": best_matches["word"],
        "best_n": best_matches["n"],
    }


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word with a non-null ``form`` by pointer doubling."""
    pointers = words.dropna(subset="form").selectExpr("word", "form AS root")
    state = IterationState()
    while True:
        joined = skew_join(pointers, pointers.toDF("root", "onward"), "root", "left")
        staged = state.save(joined, moved=count("onward"))
        pointers = staged.frame.selectExpr("word", "coalesce(onward, root) AS root")
        if not staged.metrics["moved"]:
            return pointers
