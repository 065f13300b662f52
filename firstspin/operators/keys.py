"""Key-based set operations and deduplication for insert-only merges."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from firstspin.functions.ordering import nulls_last_key


def union_rows(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order`` with nulls last.

    The remaining columns break ties, so the result is independent of partitioning. Using an
    aggregation instead of a window lets each task reduce a hot key to one row before the shuffle.
    """
    sort_columns = [
        *order,
        *(name for name in df.columns if name not in (*key_columns, *order)),
    ]
    first_rows = df.groupBy(*key_columns).agg(
        F.min(nulls_last_key(*sort_columns)).alias("_first")
    )
    return first_rows.select(
        *(name if name in key_columns else f"_first.{name}" for name in df.columns)
    )


def already_stored(
    batch: DataFrame, target: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return batch rows whose key exists in ``target``, regardless of their other values."""
    return batch.join(target.select(*key_columns), list(key_columns), "left_semi")


def new_rows(
    batch: DataFrame, target: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return batch rows whose key does not exist in ``target``."""
    return batch.join(target.select(*key_columns), list(key_columns), "left_anti")


def mark_stored(
    batch: DataFrame, target: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add an ``is_stored`` flag, for callers that need both existing and new rows in one pass."""
    matches = target.select(*key_columns).alias("stored")
    for name in key_columns:
        matches = matches.filter(col(f"stored.{name}") == col(f"batch.{name}").outer())
    return batch.alias("batch").withColumn("is_stored", matches.exists())


def drop_all_duplicated_rows(df: DataFrame) -> DataFrame:
    """Keep only rows that occur exactly once. Nulls compare as equal."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return row_counts.filter("_copies = 1").drop("_copies")
