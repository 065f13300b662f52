"""Find passages of benchmark items in training documents, through a positional inverted index.

The index is a table of postings: a term, a document and a position. Each window of an item is a
phrase query. The postings of its rarest term, moved back by that term's offset, say where the
window could start. They are intersected with the list of the next rarest term, and only the few
starts that remain meet the long lists of the common terms. All of it is built-in functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from firstspin.llm.corpus import (
    filter_by_doc_ids,
    bind_once,
    extract_words,
    select_texts,
    text_or_empty,
)
from firstspin.operators.joins import (
    is_broadcastable,
    broadcast_if_small,
    prefiltered_join,
    skew_join,
    tiled_join,
)
from firstspin.runtime.staging import Staged, stage, staged_result

WINDOW_WORDS = 10
SLOP = 2

# Each document ends in a posting of this word, whose position is the number of its words.
_END_OF_TEXT = ""
_POSITIONS_PER_BLOCK = 32
_POSTINGS_PER_TILE = 10_000
_MATCH_KEY = ["doc", "window", "length", "start"]


@staged_result
def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Per row of ``docs``: how much of it is taken from the ``benchmark``, and from which items.

    A window is ``window_words`` consecutive words of an item, or all of a shorter item. ``n_hit``
    of the ``n_words`` stand inside an exact occurrence of one, which makes a text ``contaminated``.
    ``n_items`` counts the items of such windows, and ``items_sha256`` is the hash of their ids,
    sorted as strings and joined by commas. ``n_near_items`` have only proximity matches.

    A null or empty text has no words, and such an item no window. Items that share an id count
    once; one without an id marks words but is not counted. Every document row gets its own result,
    whether its id is null or repeated. Texts of any length are read whole, and other columns not at
    all. No documents give no rows, and no items no hits.
    """
    windows = stage(item_windows(benchmark, window_words))
    index = stage(build_index(docs, windows.select(explode("terms").alias("term"))))
    matches = find_matches(index, windows, slop)

    def exact(value: Column) -> Column:
        return sort_array(collect_set(when(col("is_exact"), value)))

    item = col("item_id").cast("string")
    found = matches.groupBy("doc").agg(
        _count_covered_words(exact(struct("start", "length"))).alias("n_hit"),
        exact(item).alias("items"),
        (size(collect_set(item)) - size(exact(item))).alias("n_near_items"),
    )
    items = coalesce("items", array().cast("array<string>"))
    return (
        indexed_documents(index)
        .join(found, "doc", "left")
        .fillna(0, ["n_hit", "n_near_items"])
        .select(
            "doc_id",
            "n_words",
            col("n_hit").cast("bigint"),
            size(items).cast("bigint").alias("n_items"),
            sha2(array_join(items, ","), 256).alias("items_sha256"),
            (col("n_hit") > 0).alias("contaminated"),
            col("n_near_items").cast("bigint"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose id no contaminated row has, unchanged."""
    report = contamination_report(docs, benchmark, **options)
    return filter_by_doc_ids(docs, report.filter("contaminated"), "left_anti")


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Postings of ``term`` (a word's hash), ``doc``, ``doc_id`` and ``position``, to be stored.

    ``doc`` numbers the rows of ``docs``, and is fixed once the postings are written. If ``terms``
    are given, only their lists are kept; a full index serves any later benchmark too.
    """
    words = array_append(extract_words(col("text")), _END_OF_TEXT)
    postings = (
        select_texts(docs, monotonically_increasing_id().alias("doc"))
        .select("doc", "doc_id", posexplode(words).alias("position", "word"))
        .select(xxhash64("word").alias("term"), "doc", "doc_id", "position")
    )
    if terms is None:
        return postings
    end = docs.sparkSession.range(1).select(xxhash64(lit(_END_OF_TEXT)).alias("term"))
    return _filter_postings(postings, "term", terms.select("term").union(end))


def indexed_documents(index: DataFrame) -> DataFrame:
    """``doc``, ``doc_id`` and ``n_words`` of every document in an index."""
    ends = index.filter(col("term") == xxhash64(lit(_END_OF_TEXT)))
    return ends.select("doc", "doc_id", col("position").cast("bigint").alias("n_words"))


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each ``item_id`` with the ``terms`` of its distinct windows and their hash, ``window``."""

    def slices(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(terms) - window_words + 1, lit(1)))
        return transform(starts, lambda start: F.slice(terms, start, window_words))

    terms = transform(extract_words(text_or_empty()), lambda word: xxhash64(word))
    windows = benchmark.select(
        "item_id", explode(bind_once(terms, slices)).alias("terms")
    )
    return (
        windows.filter(size("terms") > 0)
        .distinct()
        .withColumn("window", xxhash64("terms"))
    )


def find_matches(index: DataFrame, windows: DataFrame, slop: int = SLOP) -> DataFrame:
    """Each occurrence of a window: ``doc``, ``item_id``, ``start``, ``length`` and ``is_exact``.

    In a proximity match, the window's rarest term fixes ``start``, and each other term stands at
    most ``slop`` words from where the window has it. That finds passages with words put in or
    swapped.
    """
    steps = stage(_rank_terms_by_rarity(index, windows))
    anchors = Staged(steps.filter("rank = 1").drop("rank"))
    seconds = Staged(
        steps.filter("rank = least(2, length)").select("window", "offset", "term")
    )
    starts = _join_anchor_postings(index, anchors).select(
        "doc", "window", "length", (col("position") - col("offset")).alias("start")
    )
    probes = starts.join(broadcast_if_small(seconds), "window")
    second_lists = _filter_postings(index, "term", seconds.frame)
    candidates = stage(
        _intersect_postings(probes, second_lists, slop, "left_semi").select(*_MATCH_KEY)
    )

    probes = skew_join(candidates, steps.select("window", "offset", "term"), "window")
    in_place = count_if(col("position") == col("start") + col("offset"))
    matches = (
        _intersect_postings(
            probes, _filter_postings(index, "doc", candidates), slop, "inner"
        )
        .groupBy(*_MATCH_KEY)
        .agg(size(collect_set("offset")).alias("found"), in_place.alias("in_place"))
        .filter("found = length")
    )
    return skew_join(matches, windows.select("window", "item_id"), "window").select(
        "doc", "item_id", "start", "length", expr("in_place = length").alias("is_exact")
    )


def _join_anchor_postings(index: DataFrame, anchors: Staged) -> DataFrame:
    """Each window with the postings of its rarest term, which may be common and anchor many."""
    if is_broadcastable(anchors):
        return index.join(broadcast(anchors.frame), "term")
    postings = stage(_filter_postings(index, "term", anchors.frame))
    return tiled_join(anchors.frame, postings, ["term"], _POSTINGS_PER_TILE)


def _filter_postings(postings: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    return prefiltered_join(
        postings, Staged(wanted.select(key).distinct()), key, "left_semi"
    )


def _rank_terms_by_rarity(index: DataFrame, windows: DataFrame) -> DataFrame:
    """The terms of each window with their ``offset`` and ``rank``, unless one of them is absent."""
    distinct = windows.select(
        "window", size("terms").alias("length"), "terms"
    ).distinct()
    terms = distinct.select(
        "window", "length", posexplode("terms").alias("offset", "term")
    )
    counted = skew_join(terms, index.groupBy("term").count(), "term")
    of_window = Window.partitionBy("window")
    ranked = counted.withColumns(
        {
            "rank": row_number().over(of_window.orderBy("count", "offset")),
            "present": count("*").over(of_window),
        }
    )
    return ranked.filter("present = length").select(
        "window", "length", "rank", "offset", "term"
    )


def _intersect_postings(
    probes: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join probes to the postings of their term within ``slop`` of ``start + offset``.

    A block of positions is part of the key, so no term and no document makes a key hot.
    """
    expected = col("start") + col("offset")
    first, last = (
        floor((col("position") + by) / _POSITIONS_PER_BLOCK) for by in (-slop, slop)
    )
    near = postings.select(
        col("doc").alias("near_doc"),
        col("term").alias("near_term"),
        "position",
        explode(sequence(first, last)).alias("block"),
    )
    matching = [
        col("doc") == col("near_doc"),
        col("term") == col("near_term"),
        floor(expected / _POSITIONS_PER_BLOCK) == col("block"),
        F.abs(col("position") - expected) <= slop,
    ]
    return probes.join(near, matching, how)


def _count_covered_words(spans: Column) -> Column:
    """The size of the union of spans that are sorted by ``start``."""

    def extend(so_far: Column, span: Column) -> Column:
        end = greatest(so_far["end"], span["start"] + span["length"])
        covered = so_far["covered"] + end - greatest(so_far["end"], span["start"])
        return struct(covered.alias("covered"), end.alias("end"))

    nothing = struct(lit(0).alias("covered"), lit(0).alias("end"))
    return aggregate(spans, nothing, extend)["covered"]
