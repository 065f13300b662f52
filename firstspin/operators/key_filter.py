"""A table-backed Bloom filter for cheaply identifying keys that are definitely not stored.

The filter is split into blocks of eight 64-bit words, and each key sets one bit in each word of one
block (Putze et al., 2007). It is built with an aggregation and probed with a join on the block, so
it never has to fit on one machine. It uses three bytes per key and has a false positive rate below
0.1%.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, call_function, lit, pmod, xxhash64

from firstspin.schemas import LONG, build_struct

_KEYS_PER_BLOCK = 24
_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_SCHEMA = build_struct(block=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG), blocks=LONG)


def _block(key_hash: Column, num_blocks: int) -> Column:
    return pmod(key_hash, lit(num_blocks))


def _bit_mask(key_hash: Column, word: str) -> Column:
    bit_index = xxhash64(key_hash, lit(word)).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def required_block_count(num_keys: int) -> int:
    return num_keys // _KEYS_PER_BLOCK + 1


def build_bloom_filter(df: DataFrame, key_hash: Column, num_blocks: int) -> DataFrame:
    """Build a Bloom filter with at most ``num_blocks`` rows.

    Using fewer blocks than ``required_block_count`` increases the false positive rate.
    """
    word_aggs = (
        bit_or(_bit_mask(key_hash, word)).alias(word) for word in _WORD_COLUMNS
    )
    by_block = df.groupBy(_block(key_hash, num_blocks).alias("block"))
    return by_block.agg(*word_aggs, lit(num_blocks).alias("blocks"))


def bloom_join_condition(
    key_hash: Column, bloom_filter: DataFrame, num_blocks: int
) -> Column:
    """Return a join condition that matches a key to one filter row if the key may be present."""
    bit_checks = (
        bloom_filter[word].bitwiseAND(_bit_mask(key_hash, word)) != 0
        for word in _WORD_COLUMNS
    )
    return reduce(
        operator.and_, bit_checks, _block(key_hash, num_blocks) == bloom_filter["block"]
    )


def save_key_filter(df: DataFrame, key: str, path: str) -> None:
    """Build a Bloom filter over a key column and write it to a new table at ``path``."""
    bloom_filter = build_bloom_filter(
        df, xxhash64(key), required_block_count(df.count())
    )
    bloom_filter.to(_SCHEMA).write.parquet(path)


def load_key_filter(spark: SparkSession, path: str) -> DataFrame:
    """Load a Bloom filter written by ``save_key_filter``, for checking later polls."""
    return spark.read.schema(_SCHEMA).parquet(path)


def mark_maybe_stored(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Add a ``maybe_stored`` flag to rows with distinct keys. There are no false negatives."""
    first_block = bloom_filter.select("blocks").first()
    num_blocks = first_block.blocks if first_block else 1
    probed = df.join(
        bloom_filter,
        bloom_join_condition(xxhash64(df[key]), bloom_filter, num_blocks),
        "left",
    )
    return probed.select(
        df["*"], bloom_filter["block"].isNotNull().alias("maybe_stored")
    )
