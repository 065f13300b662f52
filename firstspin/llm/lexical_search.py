"""Rank documents for text queries by exact BM25 scores, using integer arithmetic.

The index is partitioned by document. Each task turns a few megabytes of text into a shard of
impact-sorted posting lists, so indexing needs no shuffle and lists stay short even for the most
frequent terms. A search joins query terms to their posting lists, finds each shard's top documents
with sequential reads (see ``nra``), and merges these small result sets.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from firstspin.llm.corpus import extract_words, select_texts, text_or_empty
from firstspin.llm.nra import PostingLists, top_documents
from firstspin.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    text_blocks,
)
from firstspin.llm.words import (
    WORD_BYTES,
    TokenizedTexts,
    lengths_to_offsets,
    build_byte_kind_table,
    split_words,
)
from firstspin.operators.joins import skew_join
from firstspin.operators.ranking import top_per_group
from firstspin.runtime import files
from firstspin.runtime.staging import Staged, stage, staged_result

# BM25 parameters: term frequency saturation k1 in tenths, and length normalization b in percent.
SATURATION_TENTHS = 12
LENGTH_PERCENT = 25
SHARD_BYTES = 8 << 20

_MANIFEST = "index.json"
_TERM_KINDS = build_byte_kind_table(WORD_BYTES)
_SHARD_SCHEMA = (
    "shard bigint, term string, df bigint, documents array<int>, impacts array<int>, "
    "doc_ids array<bigint>"
)


@dataclass(frozen=True)
class ImpactIndex:
    """A sharded inverted index with impact-sorted posting lists.

    ``shards`` has one row per ``shard`` and ``term``, with ``documents`` and their ``impacts``.
    ``documents`` are indices into the shard's ascending ``doc_ids``, stored in a row with a null
    term. ``document_count`` is the number of documents with at least one term.
    """

    shards: DataFrame
    document_count: int


def build_impact_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> ImpactIndex:
    """Index every term of every text, in shards of about ``shard_bytes`` of text.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Given
    ``N`` documents with ``L`` terms in total, a document of ``n`` terms has the length norm
    ``m = 75 + 25 * n * N // L``, and a term that occurs ``tf`` times in it has the impact
    ``10**9 * tf // (1000 * tf + 12 * m)``.

    Every row is a document, even with a null or duplicate id, and texts are never truncated. A text
    with no terms, such as a null or empty one, is not counted and never matches. Only the
    ``doc_id`` and ``text`` columns are read.
    """
    index = _build_lazy_index(docs, shard_bytes)
    return ImpactIndex(stage(index.shards), index.document_count)


def write_impact_index(
    docs: DataFrame, index_dir: str, shard_bytes: int = SHARD_BYTES
) -> None:
    """Build an index as in ``build_impact_index`` and write it to a new directory.

    Later jobs can search it without the texts. The manifest is written last as a commit marker.
    """
    index = _build_lazy_index(docs, shard_bytes)
    index.shards.write.parquet(f"{index_dir}/shards")
    manifest = json.dumps({"document_count": index.document_count})
    files.publish_text(docs.sparkSession, f"{index_dir}/{_MANIFEST}", manifest)


def read_impact_index(spark: SparkSession, index_dir: str) -> ImpactIndex:
    """Read an index written by ``write_impact_index``. Raise FileNotFoundError if incomplete."""
    if not files.exists(spark, manifest_path := f"{index_dir}/{_MANIFEST}"):
        raise FileNotFoundError(f"{index_dir} holds no finished index")
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(
        files.literal(f"{index_dir}/shards")
    )
    return ImpactIndex(
        shards, json.loads(files.read_text(spark, manifest_path))["document_count"]
    )


@staged_result
def search_index(
    index: ImpactIndex, items: DataFrame, k: int = 20, block_terms: int = 50_000
) -> DataFrame:
    """Return the top ``k`` documents (``rank``, ``doc_id``, ``score``) for each ``item_id``.

    The score is the sum of impact times IDF weight, ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``,
    over the terms of the item's ``text``, including repeats. Only positive scores are returned, and
    ties are broken by ascending id, nulls last. Each shard processes items in blocks of about
    ``block_terms`` terms.

    Rows with the same ``item_id``, including null, form one item with the terms of their distinct
    texts. An item with no indexed terms returns no rows, as does empty input. Other columns of
    ``items`` are not read.
    """
    if k < 1:
        raise ValueError("A search must ask for at least one document")
    queries = items.select("item_id", text_or_empty().alias("text")).distinct()
    item_keys = queries.select("item_id").distinct()
    item_keys = stage(item_keys.withColumn("item", monotonically_increasing_id()))
    query_terms = Staged(
        skew_join(queries, item_keys, "item_id")
        .select("item", explode(extract_words(col("text"))).alias("term"))
        .groupBy("item", "term")
        .agg(count("*").alias("repeats"))
    )
    block_count = query_terms.row_count // block_terms + 1
    posting_lists = index.shards.drop("df", "doc_ids").join(
        _group_items_by_term(index, query_terms.frame, block_count), "term"
    )
    shard_doc_ids = index.shards.filter("term IS NULL").select(
        "shard",
        "doc_ids",
        explode(sequence(lit(0), lit(block_count - 1))).alias("block"),
    )
    shard_hits = map_groups(
        posting_lists.drop("term").unionByName(shard_doc_ids, allowMissingColumns=True),
        ["shard", "block"],
        partial(_search_shard, k=k),
        "item bigint, doc_id bigint, score bigint",
    )
    ranked = top_per_group(
        shard_hits, ["item"], [desc("score"), asc_nulls_last("doc_id")], k
    )
    return ranked.join(item_keys, "item").select(
        "item_id", col("rank").cast("int"), "doc_id", "score"
    )


@staged_result
def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Run ``search_index`` against a temporary index of ``docs``."""
    return search_index(build_impact_index(docs), items, k)


def _build_lazy_index(docs: DataFrame, shard_bytes: int) -> ImpactIndex:
    doc_lengths = map_texts(select_texts(docs), _count_terms, "n bigint")
    document_count, term_count = doc_lengths.selectExpr(
        "count_if(n > 0)", "coalesce(sum(n), 0)"
    ).first()
    build_shards = partial(
        _index_shards,
        shard_bytes=shard_bytes,
        documents=document_count,
        terms=term_count,
    )
    return ImpactIndex(
        map_partitions(select_texts(docs), build_shards, _SHARD_SCHEMA), document_count
    )


def _group_items_by_term(
    index: ImpactIndex, query_terms: DataFrame, block_count: int
) -> DataFrame:
    """Collect the items and their term weights into ``readers``, per ``block`` and ``term``."""
    matched_postings = index.shards.join(
        query_terms.select("term").distinct(), "term", "left_semi"
    )
    idf_ratio = lit(2.0 * index.document_count + 2) / (2 * F.sum("df") + 1)
    weights = matched_postings.groupBy("term").agg(
        floor(1000 * ln(idf_ratio)).alias("weight")
    )
    return stage(
        skew_join(query_terms, weights.filter("weight > 0"), "term")
        .groupBy(pmod(xxhash64("item"), lit(block_count)).alias("block"), "term")
        .agg(expr("collect_list(struct(item, weight * repeats AS weight)) AS readers"))
    )


def _split_terms(block: pa.RecordBatch) -> TokenizedTexts:
    return split_words(pc.ascii_lower(block["text"]), _TERM_KINDS)


def _count_terms(block: pa.RecordBatch) -> Columns:
    return {"n": np.diff(_split_terms(block).bounds)}


def _index_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int, documents: int, terms: int
) -> Iterator[Columns]:
    first_shard = TaskContext.get().partitionId() << 32
    for shard, block in enumerate(text_blocks(batches, shard_bytes), first_shard):
        block = block.sort_by("doc_id")
        tokens = _split_terms(block)
        term_doc_keys = tokens.codes.astype(np.int64) << 32 | tokens.text_numbers
        postings, tf = np.unique(term_doc_keys, return_counts=True)
        term_ids, doc_indices = np.divmod(postings, 1 << 32)
        relative_lengths = (
            LENGTH_PERCENT * np.diff(tokens.bounds) * documents // max(terms, 1)
        )
        length_norms = SATURATION_TENTHS * (100 - LENGTH_PERCENT + relative_lengths)
        impacts = 10**9 * tf // (1000 * tf + length_norms[doc_indices])
        order = np.argsort((term_ids << 32) - impacts)
        doc_freqs = np.bincount(term_ids)
        yield {
            "shard": np.full(len(doc_freqs), shard),
            "term": tokens.vocabulary,
            "df": doc_freqs,
            "documents": pa.ListArray.from_arrays(
                lengths_to_offsets(doc_freqs), doc_indices[order]
            ),
            "impacts": pa.ListArray.from_arrays(
                lengths_to_offsets(doc_freqs), impacts[order]
            ),
            "doc_ids": pa.nulls(len(doc_freqs)),
        }
        yield {
            **dict.fromkeys(["term", "df", "documents", "impacts"], [None]),
            "shard": [shard],
            "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
        }


def _search_shard(rows: pa.Table, k: int) -> Columns:
    """Return the shard's top ``k`` documents for each item in a block."""
    doc_ids, documents, impacts, items_by_term = (
        rows[name].drop_null().combine_chunks()
        for name in ("doc_ids", "documents", "impacts", "readers")
    )
    doc_ids = doc_ids.flatten()
    offsets = lengths_to_offsets(documents.value_lengths().to_numpy())
    posting_columns = (column.flatten().to_numpy() for column in (documents, impacts))
    posting_lists = PostingLists(*posting_columns, offsets, len(doc_ids))

    item_keys, weights = (
        column.to_numpy() for column in items_by_term.flatten().flatten()
    )
    order = np.argsort(item_keys)
    term_indices, weights = (
        pc.list_parent_indices(items_by_term).to_numpy()[order],
        weights[order],
    )
    items, term_counts = np.unique(item_keys, return_counts=True)
    results = [
        top_documents(posting_lists, term_indices[start:stop], weights[start:stop], k)
        for start, stop in pairwise(lengths_to_offsets(term_counts))
    ]
    empty = np.zeros(0, np.int64)
    return {
        "item": np.repeat(items, [len(result.scores) for result in results]),
        "doc_id": doc_ids.take(
            np.concatenate([empty, *(result.documents for result in results)])
        ),
        "score": np.concatenate([empty, *(result.scores for result in results)]),
    }
