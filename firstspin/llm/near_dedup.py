"""Cluster near-duplicate documents with tensored MinHash LSH and keep one document per cluster.

Each text gets a few half keys, and each pair of half keys forms its key in one hash table. Texts
that share a bucket are candidate pairs, which are verified against their full shingle sets.

Near duplicates collide in most tables, so texts are not shuffled by bucket. Instead, neighbours are
partitioned into tiles of bounded size and verified in two passes. The first compares texts within
each tile, with a small sample replicated to other tiles; this connects a cluster of any size with
linear work. The second compares only the candidates still in different components, one tile pair
at a time. Candidate pairs are never materialized as rows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from firstspin.functions.hashing import set_fingerprint
from firstspin.graph.components import connected_components, label_components
from firstspin.llm.corpus import filter_by_doc_ids, select_texts, text_or_empty
from firstspin.llm.shingles import (
    ShingleSets,
    TensorLshParams,
    choose_tensor_lsh_params,
)
from firstspin.llm.tasks import Columns, map_groups, map_texts
from firstspin.operators.joins import prefiltered_join, skew_join, tiled_join
from firstspin.runtime.staging import Staged, stage, staged_result

_TILE_BYTES = 2 << 20
_TEXTS_PER_SCOUT = 16
_SKETCHES = "doc_id bigint, text_md5 string, size bigint, n_shingles bigint, halves array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``width``-word shingles have Jaccard similarity of at least ``percent``.

    A match exactly at the threshold is found with probability ``recall``, and a closer match with
    higher probability. More ``rows`` per half key mean fewer false positives and more hash tables.
    """

    percent: int = 80
    width: int = 5
    recall: float = 0.999999
    rows: int = 3

    @property
    def tensoring(self) -> TensorLshParams:
        return choose_tensor_lsh_params(self.percent / 100, self.recall, self.rows)


@staged_result
def duplicate_components(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    tile_texts: int = 1024,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``docs``.

    Matching texts form connected components, each identified by its smallest id, whose rows are
    kept. The similarity threshold is inclusive. Null, empty or blank texts have no shingles and
    match nothing; long texts are never truncated. Every row gets a result, even if its id is
    duplicated or null, and a null id is kept only if its component has no other id. Only the
    ``doc_id`` and ``text`` columns are read. Empty input produces an empty result.
    """
    hashed = select_texts(docs, md5(text_or_empty()).alias("text_md5"))
    signature_fn = partial(
        _compute_signatures, width=resemblance.width, tensoring=resemblance.tensoring
    )
    signatures = stage(map_texts(hashed, signature_fn, _SKETCHES))
    first_aggs = (first(name).alias(name) for name in ("size", "halves"))
    nodes = stage(
        signatures.filter("n_shingles > 0")
        .groupBy("text_md5")
        .agg(F.min("doc_id").alias("doc_id"), *first_aggs)
        .withColumn("node", monotonically_increasing_id())
    )
    labelled = nodes.join(
        _find_components(nodes, hashed, resemblance, tile_texts), "node", "left"
    )
    labelled = stage(
        labelled.selectExpr("text_md5", "doc_id", "coalesce(component, node) AS part")
    )
    min_ids = labelled.groupBy("part").agg(F.min("doc_id").alias("smallest"))
    joined = skew_join(
        signatures,
        skew_join(labelled.drop("doc_id"), min_ids, "part"),
        "text_md5",
        "left",
    )
    component_id = coalesce("smallest", "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def keep_representatives(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``duplicate_components`` keeps, with all columns unchanged.

    Rows that share an id, including null, are all retained if any is kept, so no component is lost.
    """
    grouped_by_id = duplicate_components(docs, resemblance).groupBy("doc_id")
    duplicates = grouped_by_id.agg(bool_or("kept").alias("kept")).filter("NOT kept")
    return filter_by_doc_ids(docs, duplicates, "left_anti")


def _find_components(
    nodes: DataFrame, hashed: DataFrame, resemblance: SimilarityConfig, tile_texts: int
) -> DataFrame:
    """Return the ``component`` of each ``node``. Nodes without a match may be omitted."""
    members = stage(_bucket_members(nodes))
    candidates = stage(nodes.join(_assign_node_groups(members), "node"))
    join_keys = ["doc_id", "text_md5"]
    texts = prefiltered_join(
        hashed,
        Staged(candidates.select(*join_keys)),
        join_keys,
        "left_semi",
        nulls_match=True,
    )
    node_texts = candidates.join(texts.drop("doc_id").distinct(), "text_md5")
    node_texts = stage(node_texts.select("node", "halves", "text"))

    def verify_tile_pairs(assignments: DataFrame) -> DataFrame:
        tile_pair = {
            "low_tile": least("tile", "other"),
            "high_tile": greatest("tile", "other"),
        }
        assigned_texts = node_texts.join(
            assignments.select("node", "tile", "other"), "node"
        ).withColumns(tile_pair)
        verify_fn = partial(_verify_candidates, resemblance=resemblance)
        return stage(
            map_groups(
                assigned_texts, list(tile_pair), verify_fn, "node bigint, root bigint"
            )
        )

    tiled = stage(_assign_tiles(candidates.select("node", "size", "group"), tile_texts))
    replicated = tiled.withColumn(
        "tile", explode(array_distinct(array("tile", "scouted")))
    )
    edges = verify_tile_pairs(replicated.withColumn("other", col("tile")))
    labelled = label_components(tiled, "node", edges)

    unresolved = Staged(_unresolved_bucket_members(members, labelled))
    if not unresolved.row_count:
        return labelled.select("node", "component")
    extra_edges = verify_tile_pairs(
        _remaining_visits(unresolved.frame, labelled, tile_texts)
    )
    return connected_components(edges.union(extra_edges))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with every shared ``bucket``, deduplicating buckets by member set."""
    half_keys = nodes.select("node", explode("halves").alias("half"))
    # A half key unique to one text cannot produce a collision, so drop it before building keys.
    shared_halves = Staged(
        half_keys.groupBy("half").count().filter("count > 1").select("half")
    )
    node_buckets = (
        prefiltered_join(half_keys, shared_halves, "half", "left_semi")
        .groupBy("node")
        .agg(sort_array(collect_list("half")).alias("halves"))
        .transform(stage)
        .select("*", posexplode("halves").alias("place", "first"))
        .selectExpr(
            "node", "first", "explode(slice(halves, place + 2, size(halves))) AS second"
        )
        .select("node", xxhash64("first", "second").alias("bucket"))
    )
    fingerprints = node_buckets.groupBy("bucket").agg(
        set_fingerprint("node").alias("members")
    )
    grouped_by_members = fingerprints.filter("members.size > 1").groupBy("members")
    buckets = Staged(
        grouped_by_members.agg(F.min("bucket").alias("bucket")).select("bucket")
    )
    return prefiltered_join(node_buckets, buckets, "bucket", "left_semi")


def _assign_node_groups(members: DataFrame) -> DataFrame:
    """Set each node's ``group`` to the smallest node within two bucket hops, for tiling only."""

    def propagate_min_label(labelled: DataFrame) -> DataFrame:
        min_group = F.min("group").alias("group")
        by_bucket = labelled.groupBy("bucket").agg(min_group)
        return skew_join(members, by_bucket, "bucket").groupBy("node").agg(min_group)

    return propagate_min_label(
        members.join(
            propagate_min_label(members.withColumn("group", col("node"))), "node"
        )
    )


def _assign_tiles(nodes: DataFrame, tile_texts: int) -> DataFrame:
    """Add each node's ``tile`` within its ``group``, and its replica tile as ``scouted``.

    Only a sample of nodes is replicated; for the rest, ``scouted`` equals ``tile``.
    """
    num_tiles = ceil(greatest(count("*") / tile_texts, F.sum("size") / _TILE_BYTES))
    tile_counts = nodes.groupBy("group").agg(
        least(num_tiles, count("*")).alias("tiles")
    )

    def hash_node(salt: int, modulus: Column) -> Column:
        return pmod(xxhash64("node", lit(salt)), modulus)

    primary_tile, alternate_tile = (
        xxhash64("group", hash_node(salt, col("tiles"))) for salt in (0, 1)
    )
    replica_tile = when(
        hash_node(2, lit(_TEXTS_PER_SCOUT)) == 0, alternate_tile
    ).otherwise(primary_tile)
    tiled = skew_join(nodes, tile_counts, "group").withColumns(
        {"tile": primary_tile, "scouted": replica_tile}
    )
    return tiled.drop("tiles")


def _unresolved_bucket_members(members: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the members of buckets that span both multiple tiles and multiple components."""
    is_split = (F.min("tile") < F.max("tile")) & (
        F.min("component") < F.max("component")
    )
    buckets = (
        members.join(labelled, "node").groupBy("bucket").agg(is_split.alias("is_split"))
    )
    return skew_join(members, buckets.filter("is_split"), "bucket", "left_semi")


def _remaining_visits(
    members: DataFrame, labelled: DataFrame, tile_texts: int
) -> DataFrame:
    """Return each node's new ``tile`` and every ``other`` tile that may hold unresolved candidates.

    A large component gets dedicated tiles, which are therefore never compared with each other.
    """
    nodes = labelled.join(members.select("node").distinct(), "node")
    with_counts = skew_join(nodes, nodes.groupBy("component").count(), "component")
    dedicated_group = when(2 * col("count") > tile_texts, bitwise_not("component"))
    tiled = _assign_tiles(
        with_counts.withColumn("group", coalesce(dedicated_group, "group")), tile_texts
    )
    tiled_members = stage(
        members.join(tiled, "node").select("bucket", "node", "tile", "component")
    )
    component_bounds = F.min("component").alias("lowest"), F.max("component").alias(
        "highest"
    )
    bucket_tiles = stage(tiled_members.groupBy("bucket", "tile").agg(*component_bounds))
    # Pair tiles rather than texts, so most of a text's buckets map to the same few tiles.
    tile_pairs = (
        tiled_join(
            bucket_tiles,
            bucket_tiles.toDF("bucket", "other", "low", "high"),
            ["bucket"],
        )
        .filter("least(lowest, low) < greatest(highest, high)")
        .groupBy("bucket", "tile")
        .agg(sort_array(collect_list("other")).alias("others"))
    )
    other_tiles = array_distinct(flatten(collect_set("others"))).alias("others")
    assignments = (
        skew_join(tiled_members, tile_pairs, ["bucket", "tile"])
        .groupBy("node", "tile")
        .agg(other_tiles)
    )
    return assignments.select("node", "tile", explode("others").alias("other"))


def _compute_signatures(
    block: pa.RecordBatch, width: int, tensoring: TensorLshParams
) -> Columns:
    shingle_sets = ShingleSets(block["text"], width)
    return {
        "doc_id": block["doc_id"],
        "text_md5": block["text_md5"],
        "size": pc.binary_length(block["text"]),
        "n_shingles": shingle_sets.sizes,
        "halves": shingle_sets.half_keys(tensoring),
    }


def _verify_candidates(visitors: pa.Table, resemblance: SimilarityConfig) -> Columns:
    """Verify candidate pairs between two tiles, or within one, and return a spanning forest."""
    visitors = visitors.combine_chunks().to_batches()[0]
    nodes = visitors["node"].to_numpy()
    tiles = visitors["tile"].to_numpy()
    left = np.flatnonzero(tiles == tiles.min())
    right = np.flatnonzero(tiles == tiles.max())
    half_matches = np.zeros((len(left), len(right)), np.uint16)
    for half_keys in visitors["halves"].flatten().to_numpy().reshape(len(nodes), -1).T:
        half_matches += np.equal.outer(half_keys[left], half_keys[right])

    shingle_sets = ShingleSets(visitors["text"], resemblance.width)
    intersection = shingle_sets.overlaps(left, right)
    union = (
        np.add.outer(shingle_sets.sizes[left], shingle_sets.sizes[right]) - intersection
    )
    src, dst = np.nonzero(
        (half_matches >= 2) & (100 * intersection >= resemblance.percent * union)
    )
    roots = _component_roots(len(nodes), left[src], right[dst])
    is_non_root = roots != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each index below ``num_nodes``, return the smallest index in its connected component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        src, dst = roots[src], roots[dst]
    return roots
