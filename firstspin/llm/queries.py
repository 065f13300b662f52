"""Entry points that run each operator on a full corpus. Each takes ``(spark, folder)``.

``folder`` contains ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``. Vocabulary
files are loaded from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from firstspin.llm.corpus import (
    filter_by_doc_ids,
    read_benchmark,
    read_documents,
    read_labels,
)
from firstspin.llm.decontamination import contamination_report
from firstspin.llm.encoding import ID_TYPE, Encoder, tokenizer_file
from firstspin.llm.jaccard_join import jaccard_classes
from firstspin.llm.lexical_search import rank_documents
from firstspin.llm.licenses import scan_licenses
from firstspin.llm.line_dedup import dedup_lines
from firstspin.llm.near_dedup import SimilarityConfig, duplicate_components
from firstspin.llm.packing import split_into_pieces, pack_pieces
from firstspin.llm.quality_classifier import classify_quality
from firstspin.llm.quality_rules import apply_quality_rules
from firstspin.llm.token_counts import (
    UnigramModel,
    count_tokens,
    sentencepiece_vocabulary,
)
from firstspin.llm.token_files import read_token_files, write_token_files
from firstspin.llm.toxicity import score_toxicity
from firstspin.runtime.staging import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses each document mentions and how restrictive they are."""
    return scan_licenses(read_documents(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document using a unigram model with a 32,000-piece vocabulary."""
    model = UnigramModel(sentencepiece_vocabulary(tokenizer_file(SENTENCEPIECE_FILE)))
    return count_tokens(read_documents(spark, folder), model)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score and classify documents by perplexity under a model of those labeled high quality."""
    docs = read_documents(spark, folder)
    return classify_quality(docs, filter_high_quality(docs, read_labels(spark, folder)))


def filter_high_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return filter_by_doc_ids(
        docs, labels.filter("quality = 1 AND doc_id IS NOT NULL"), "left_semi"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at word 5-gram Jaccard similarity >= 0.8."""
    classes = jaccard_classes(read_documents(spark, folder))
    return classes.select("doc_id", "class_id", "n_links")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 25% of the ids from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    labels = read_labels(spark, folder).filter(~held_out)
    scored = score_toxicity(read_documents(spark, folder), labels)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to token files, read them back, and return their offsets and checksums."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, folder),
        output_path,
        Encoder(tokenizer_file(BYTE_BPE_FILE)),
    )
    return read_token_files(spark, output_path).select(
        "doc_id",
        "start",
        expr(f"octet_length(ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without lines within edit distance 1 of an earlier line."""
    return dedup_lines(read_documents(spark, folder).select("doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    return pack_pieces(checksummed_pieces(read_documents(spark, folder)).drop("ids"))


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    pieces = split_into_pieces(docs, Encoder(tokenizer_file(BYTE_BPE_FILE)))
    return pieces.withColumn("ids_crc32", crc32("ids"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the rules it fails."""
    return apply_quality_rules(read_documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark items."""
    return contamination_report(
        read_documents(spark, folder), read_benchmark(spark, folder)
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and ``kept`` flag at word 5-gram similarity >= 85%."""
    return duplicate_components(
        read_documents(spark, folder), SimilarityConfig(percent=85)
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    return rank_documents(read_documents(spark, folder), read_benchmark(spark, folder))
