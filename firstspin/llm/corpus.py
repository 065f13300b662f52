"""Corpus table readers and column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from firstspin.operators.joins import prefiltered_join
from firstspin.runtime import files
from firstspin.runtime.staging import Staged
from firstspin.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# After lowercasing A-Z, a word is a run of digits, letters a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SMALL_TABLE_BYTES = 64 << 20


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a small table with few files to use all cores."""
    path = table_path(corpus_dir, "documents")
    docs = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) < parallelism
        and files.size(spark, path) <= _SMALL_TABLE_BYTES
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1) for a subset of ``doc_id`` values."""
    return spark.read.parquet(table_path(corpus_dir, "labels"))


def read_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training."""
    return spark.read.parquet(table_path(corpus_dir, "benchmark"))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster, but is equivalent only for ASCII text."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_words(text: Column) -> Column:
    """Extract all matches of ``WORD_PATTERN`` after lowercasing A-Z."""
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on ``doc_id`` without shuffling most of the texts."""
    staged_ids = Staged(ids.select(col("doc_id").cast("bigint")))
    return prefiltered_join(docs, staged_ids, "doc_id", how, nulls_match=True)
