"""Link documents by the Jaccard similarity of their word n-gram sets and cluster them.

Exact duplicates are collapsed into counts first. Distinct texts are shuffled by MinHash band, and
texts that share a bucket are verified against their full n-gram sets. Buckets of any size are split
into tiles, and each task compares one tile pair at a time. Pairs are never materialized as rows: a
task returns, per text, its link count and one edge to the root of its local connected component.

Large groups of near duplicates skip most pairwise comparisons. Their texts are first compared with
the group's consensus, and those close to it form a core, in which every pair is provably linked.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from firstspin.functions.hashing import set_fingerprint
from firstspin.graph.components import connected_components
from firstspin.llm.corpus import select_texts, text_or_empty
from firstspin.llm.minhash import (
    Banding,
    NgramSets,
    band_hashes,
    choose_banding,
    ngram_hashes,
)
from firstspin.llm.tasks import Columns, map_groups, map_texts
from firstspin.operators.joins import prefiltered_join, skew_join
from firstspin.operators.keys import union_rows
from firstspin.runtime.staging import Staged, stage, staged_result

TILE_TEXTS = 1024
_TILE_BYTES = 2 << 20
_CORES = "node bigint, copies bigint, core bigint"
_SKETCHES = "doc_id bigint, text_md5 string, size bigint, bands array<bigint>"


@staged_result
def jaccard_classes(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return ``class_id``, ``n_links``, ``class_size`` and ``text_md5`` for each row of ``docs``.

    Two rows are linked if the Jaccard similarity of their word n-grams is at least ``threshold``.
    Words are lowercased and split on non-alphanumeric ASCII characters. There are no false
    positives; a pair exactly at the threshold is found with probability ``recall``, and a more
    similar pair almost certainly. ``n_links`` counts the other rows that a row is linked to. A
    class is a connected component of the link graph, identified by its smallest id.

    A text with fewer than ``n`` words is a single n-gram. A text with no words links only to
    identical texts, with null treated as empty. Rows with null or duplicate ids are included; a
    class with only null ids has a null ``class_id``. Texts are never truncated, and other columns
    are not read. Empty input returns no rows.
    """
    compute_sketches = partial(
        _compute_band_hashes, n=n, banding=choose_banding(threshold, recall, max_hashes)
    )
    hashed_docs = select_texts(docs, _text_md5())
    sketches = stage(map_texts(hashed_docs, compute_sketches, _SKETCHES))
    distinct_texts = stage(
        sketches.groupBy("text_md5")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("size").alias("size"),
            first("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    links = _find_duplicate_links(distinct_texts, hashed_docs, n, threshold, tile_texts)
    edges = links.filter("node != root").select("node", "root").distinct()
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_texts = stage(
        distinct_texts.join(
            link_counts.join(connected_components(edges), "node"), "node", "left"
        ).select(
            "text_md5",
            "doc_id",
            "copies",
            coalesce("component", "node").alias("component"),
            expr("coalesce(links, 0) + copies - 1").alias("n_links"),
        )
    )
    classes = labelled_texts.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    text_classes = skew_join(labelled_texts.drop("doc_id"), classes, "component")
    return skew_join(sketches, text_classes, "text_md5").select(
        "doc_id", "class_id", "n_links", "class_size", "text_md5"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``jaccard_classes`` class.

    Null ids sort last, and ties on id are broken by text hash.
    """
    duplicates = jaccard_classes(docs, **options).filter("class_size > 1")
    representatives = duplicates.filter("doc_id <=> class_id").groupBy("doc_id")
    duplicate_keys = Staged(duplicates.select("doc_id", "text_md5").distinct())
    representative_keys = Staged(
        representatives.agg(F.min("text_md5").alias("text_md5"))
    )

    rows = docs.select("doc_id", _text_md5(), struct("*").alias("given"))
    first_row = min_by("given", xxhash64(col("given").cast("string"))).alias("given")
    deduplicated = (
        _filter_by_doc_keys(rows, representative_keys, "left_semi")
        .groupBy("text_md5")
        .agg(first_row)
    )
    return (
        _filter_by_doc_keys(rows, duplicate_keys, "left_anti")
        .select("given.*")
        .union(deduplicated.select("given.*"))
    )


def _text_md5() -> Column:
    return md5(text_or_empty()).alias("text_md5")


def _filter_by_doc_keys(rows: DataFrame, doc_keys: Staged, how: str) -> DataFrame:
    return prefiltered_join(
        rows, doc_keys, ["doc_id", "text_md5"], how, nulls_match=True
    )


def _find_duplicate_links(
    distinct_texts: DataFrame,
    hashed_docs: DataFrame,
    n: int,
    threshold: float,
    tile_texts: int,
) -> DataFrame:
    """Return edges from ``node`` to ``root``, each with a partial count of the node's ``links``."""
    members = stage(_bucket_members(distinct_texts, tile_texts))
    candidate_nodes = distinct_texts.join(members.select("node").distinct(), "node")
    candidate_keys = Staged(candidate_nodes.select("doc_id", "text_md5"))
    candidate_texts = (
        _filter_by_doc_keys(hashed_docs, candidate_keys, "left_semi")
        .select("text_md5", "text")
        .distinct()
    )
    candidates = stage(
        distinct_texts.join(candidate_texts, "text_md5").drop(
            "text_md5", "doc_id", "size"
        )
    )

    find_core = partial(_find_core, n=n, threshold=threshold)
    tile_assignments = _assign_single_tile(members.filter("tiles > 1"), tile_texts)
    tiled_candidates = candidates.drop("bands").join(tile_assignments, "node")
    cores = stage(map_groups(tiled_candidates, ["bucket", "tile"], find_core, _CORES))
    core_totals = cores.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    link_count = expr("total - copies AS links")
    core_links = skew_join(cores, core_totals, "core").select(
        "node", "root", link_count
    )

    tile_links = map_groups(
        _tile_pairs(
            members.join(cores.drop("copies"), "node", "left"), candidates, tile_texts
        ),
        ["bucket", "low_tile", "high_tile"],
        partial(_verify_tile_pair, n=n, threshold=threshold),
        "node bigint, root bigint, links bigint",
    )
    return stage(union_rows(tile_links, core_links.filter("links > 0")))


def _tile_count(text_count: Column, size: Column, tile_texts: int) -> Column:
    return least(
        ceil(greatest(text_count / tile_texts, size / _TILE_BYTES)), text_count
    )


def _tile_id(tile_count: Column) -> Column:
    return pmod(xxhash64("node"), tile_count)


def _bucket_members(distinct_texts: DataFrame, tile_texts: int) -> DataFrame:
    """Return a row per ``node`` and shared (``band``, ``bucket``), with the bucket's tile count."""
    banded = distinct_texts.select(
        "node", "size", posexplode("bands").alias("band", "bucket")
    )
    tile_count = _tile_count(count("*"), F.sum("size"), tile_texts)
    shared_buckets = (
        banded.groupBy("band", "bucket")
        .agg(set_fingerprint("node").alias("members"), tile_count.alias("tiles"))
        .filter("members.size > 1")
    )
    # Similar texts collide in most bands, so keep only the first bucket for each set of members.
    first_bucket = F.min(struct("band", "bucket", "tiles")).alias("first")
    buckets = Staged(
        shared_buckets.groupBy("members").agg(first_bucket).select("first.*")
    )
    return prefiltered_join(banded, buckets, ["band", "bucket"])


def _assign_single_tile(members: DataFrame, tile_texts: int) -> DataFrame:
    """Assign each text to a ``tile`` in exactly one of its largest buckets.

    Much smaller buckets are skipped: their texts share an edit, so their consensus would differ.
    """
    max_tiles = F.max("tiles").over(Window.partitionBy("node"))
    members = members.withColumn("largest", max_tiles).filter("2 * tiles > largest")
    sampled_bucket = F.min(struct(xxhash64("node", "bucket"), "bucket"))["bucket"]
    assignments = members.groupBy("node", "size").agg(sampled_bucket.alias("bucket"))
    tile_count = _tile_count(count("*"), F.sum("size"), tile_texts).alias("tiles")
    with_tile_counts = skew_join(
        assignments, assignments.groupBy("bucket").agg(tile_count), "bucket"
    )
    return with_tile_counts.select(
        "node", "bucket", _tile_id(col("tiles")).alias("tile")
    )


def _tile_pairs(
    members: DataFrame, candidates: DataFrame, tile_texts: int
) -> DataFrame:
    """Replicate each text once per tile pair that includes its tile and needs comparing.

    A bucket's largest core goes into its inner tiles, which are compared only with outer tiles.
    """
    aggregations = count("*").alias("n"), F.sum("size").alias("size")
    core_stats = members.groupBy("bucket", "core").agg(*aggregations)
    main_core = F.max(when(col("core").isNotNull(), struct("n", "size", "core")))
    main_count, main_size = (
        coalesce(main_core[name], lit(0)) for name in ("n", "size")
    )
    layouts = core_stats.groupBy("bucket").agg(
        main_core["core"].alias("main_core"),
        _tile_count(main_count, main_size, tile_texts).alias("inner"),
        _tile_count(
            F.sum("n") - main_count, F.sum("size") - main_size, tile_texts
        ).alias("outer"),
    )
    is_inner = col("core") == col("main_core")
    n_inner = col("inner")
    n_outer = col("outer")
    assignment = struct(
        "band",
        "bucket",
        when(is_inner, n_outer + _tile_id(n_inner))
        .otherwise(_tile_id(n_outer))
        .alias("tile"),
        when(is_inner, n_outer).otherwise(n_outer + n_inner).alias("partners"),
    )
    replicated = (
        skew_join(members, layouts.filter(n_outer > 0), "bucket")
        .groupBy("node", "core")
        .agg(collect_list(assignment).alias("places"))
        .join(candidates, "node")
        .select(
            *candidates.columns,
            coalesce("core", "node").alias("core"),
            inline("places")
        )
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
    )
    pair_columns = {
        "low_tile": least("tile", "other"),
        "high_tile": greatest("tile", "other"),
    }
    return replicated.withColumns(pair_columns).drop("partners", "other")


def _compute_band_hashes(block: pa.RecordBatch, n: int, banding: Banding) -> Columns:
    return {
        "doc_id": block["doc_id"],
        "text_md5": block["text_md5"],
        "size": pc.binary_length(block["text"]),
        "bands": band_hashes(*ngram_hashes(block["text"], n), banding),
    }


def _find_core(members: pa.Table, n: int, threshold: float) -> Columns:
    core_id, in_core = NgramSets(members["text"].combine_chunks(), n).core(threshold)
    core_members = members.filter(in_core)
    return {
        "node": core_members["node"],
        "copies": core_members["copies"],
        "core": np.full(len(core_members), core_id),
    }


def _verify_tile_pair(members: pa.Table, n: int, threshold: float) -> Columns:
    """Verify the candidate pairs between two tiles of a bucket, or within a single tile.

    A link is counted only in the first band its texts share, unless their core already counted it.
    """
    members = members.sort_by("node").combine_chunks().to_batches()[0]
    node, tile, core, copies = (
        members[name].to_numpy() for name in ("node", "tile", "core", "copies")
    )
    band, low_tile, high_tile = (
        members[name][0].as_py() for name in ("band", "low_tile", "high_tile")
    )
    left = np.flatnonzero(tile == low_tile)
    right = np.flatnonzero(tile == high_tile)
    is_similar = NgramSets(members["text"], n).similarities(left, right) >= threshold
    if low_tile == high_tile:
        is_similar = np.triu(is_similar, 1)

    is_new_link = is_similar.copy()
    bands = members["bands"].flatten().to_numpy().reshape(len(node), -1)
    for group_ids in (core, *bands.T[:band]):
        is_new_link &= np.not_equal.outer(group_ids[left], group_ids[right])
    link_counts = np.zeros(len(node), np.int64)
    link_counts[left] += is_new_link @ copies[right]
    link_counts[right] += copies[left] @ is_new_link

    adjacency = np.zeros((len(node), len(node)), bool)
    adjacency[np.ix_(left, right)] = is_similar
    adjacency |= adjacency.T
    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    roots = node[_component_roots(adjacency)[linked_indices]]
    return {
        "node": node[linked_indices],
        "root": roots,
        "links": link_counts[linked_indices],
    }


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
