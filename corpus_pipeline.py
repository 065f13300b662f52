"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last return the ``documents`` columns and drop any extra input columns.
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage returns an
empty result for empty input, and long texts are never truncated.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from firstspin.llm.corpus import (
    DOCUMENT_COLUMNS,
    filter_by_doc_ids,
    read_benchmark,
    read_documents,
    read_labels,
)
from firstspin.llm.decontamination import drop_contaminated
from firstspin.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from firstspin.llm.line_dedup import dedup_lines, match_original_documents
from firstspin.llm.packing import pack_pieces
from firstspin.llm.quality_classifier import drop_low_quality
from firstspin.llm.queries import checksummed_pieces, filter_high_quality
from firstspin.runtime.staging import IterationState, staging_scope
from firstspin.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a model trained on documents labelled good.

    Null, empty and blank texts are also dropped. A null language is treated as its own language.
    Rows with the same id, including null, are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_low_quality(docs, filter_high_quality(docs, read_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their lines are dropped. Documents that had no lines are kept, with
    null text converted to an empty string. Null ids sort first, and rows with the same id and text
    get the same result.
    """
    deduplicated = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    retained = deduplicated.filter(
        "n_lines = 0 OR n_exact_repeats + n_near_repeats < n_lines"
    )
    return retained.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    After line deduplication, a near duplicate no longer resembles its original. Documents are
    therefore compared twice: on their original text, then on their current text.

    Repeated rows count as duplicates, as do all null and empty texts. Null ids sort last.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    original_classes = jaccard_classes(
        match_original_documents(docs, read_documents(spark, sf_dir))
    )
    duplicates = original_classes.filter("doc_id != class_id")
    return drop_near_duplicates(filter_by_doc_ids(docs, duplicates, "left_anti"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Rows with the same id, including null, are kept or dropped
    together.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document pieces into sequences of at most 2,048 tokens.

    Each piece includes its token ``ids``, which ``assemble_sequences`` concatenates. A null or
    empty text yields one token. All rows are packed, including those with null or duplicate ids.
    """
    packed = pack_pieces(checksummed_pieces(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    state = IterationState()
    for _, apply_stage in STAGES:
        docs = state.save(apply_stage(spark, docs, sf_dir)).frame
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the placed pieces")
    args = parser.parse_args()
    with staging_scope():
        run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
