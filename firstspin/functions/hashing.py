"""Fixed-size hashes for keys and for sets of any size."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_xor,
    count,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

DIGEST_BITS = 48


def set_fingerprint(column: str) -> Column:
    """Aggregate a group of distinct values into an order-independent fingerprint.

    The fingerprint is the set's size plus two 64-bit XORs of the value hashes. Unlike a collected
    list, it is combined map-side and stays small for large sets. The collision probability for two
    different sets is about 1 in 2**128.
    """
    return struct(
        count(column).alias("size"),
        bit_xor(xxhash64(lit(1), column)).alias("first_hash"),
        bit_xor(xxhash64(lit(2), column)).alias("second_hash"),
    )


def key_digest(key: Column) -> Column:
    """Return a 48-bit hash of the key. Sorted hashes take about four bytes each in Parquet."""
    return shiftrightunsigned(xxhash64(key), 64 - DIGEST_BITS)
