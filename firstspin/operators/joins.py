"""Join strategies for skewed keys and for joins where one side is much larger than the other."""

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from firstspin.functions.hashing import key_digest
from firstspin.operators.key_filter import (
    required_block_count,
    bloom_join_condition,
    build_bloom_filter,
)
from firstspin.runtime.staging import Staged, stage

# This many numeric keys take 16 MB.
MAX_BROADCAST_KEYS = 2_000_000
# Caps the ``KeyScanFilter`` broadcast at 2.4 MB. With ``MAX_BROADCAST_KEYS`` keys it still rejects
# 96% of non-matching rows.
_MAX_SIEVE_BLOCKS = 32_000
# At or below this many bytes per key, a table costs no more to scan than the batch itself.
_DENSE_BYTES_PER_KEY = 4 << 10
# Up to this many keys are pushed down as an IN predicate instead, which enables data skipping.
MAX_LISTED_KEYS = 2_000
# Parquet only skips pages for IN lists of at most ten values, so up to this many keys are split
# into lists of that size.
MAX_SOUGHT_KEYS = 250
_KEYS_PER_SEEK = 10
# ``prefiltered_join`` broadcasts a Bloom filter of at most 36 MB. With ``MAX_FILTERED_KEYS`` keys it
# still rejects two thirds of non-matching rows.
MAX_FILTER_BLOCKS = 500_000
MAX_FILTERED_KEYS = 64_000_000

# ``tiled_join`` salts up to this many of the hottest keys, so any key beyond the limit has under
# 0.01% of the rows. The limit also tells the planner that the list is small enough to broadcast.
_MAX_HOT_KEYS = 10_000
_MAX_TILES = 4096


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join whose skewed partitions adaptive execution (AQE) can split.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join next to an aggregation on the same
    key shares that aggregation's shuffle and does not qualify. A null-safe join is partitioned by
    expressions other than the bare key, so it gets its own shuffles. Null keys match.

    Two consecutive calls on the same key would share a shuffle again; join their right sides first.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_size: int = 256
) -> DataFrame:
    """Perform a salted inner join for many-to-many keys that may be skewed on both sides.

    Such keys produce far more output than input, and AQE only sees the input size. Each hot key's
    right rows are therefore salted into buckets (tiles), and its left rows are replicated to every
    bucket. Other keys are joined without salting.
    """
    hot_keys = (
        right.groupBy(xxhash64(*on).alias("_hash"))
        .agg(least(ceil(count("*") / tile_size), lit(_MAX_TILES)).alias("_tiles"))
        .filter("_tiles > 1")
        .orderBy(desc("_tiles"), "_hash")
        .limit(_MAX_HOT_KEYS)
    )
    num_salts = coalesce("_tiles", lit(1))
    # Use an explicit partition count so AQE does not coalesce the small salted partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(rows: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = rows.join(hot_keys, xxhash64(*on) == col("_hash"), "left")
        return with_salt_counts.select(*rows.columns, salt.alias("_tile")).repartition(
            num_partitions, *on, "_tile"
        )

    salted_right = salt_and_repartition(
        right, pmod(xxhash64(*right.columns), num_salts)
    )
    replicated_left = salt_and_repartition(
        left, explode(sequence(lit(0), num_salts - 1))
    )
    return replicated_left.join(salted_right, [*on, "_tile"]).drop("_tile")


def broadcast_if_small(keys: Staged) -> DataFrame:
    """Add a broadcast hint if the rows fit in 16 MB, assuming numbers and 32-character digests.

    Larger inputs are returned without a hint, so joining them requires a shuffle.
    """
    return broadcast(keys.frame) if is_broadcastable(keys) else keys.frame


def is_broadcastable(keys: Staged) -> bool:
    """Return whether ``broadcast_if_small`` would broadcast these rows."""
    row_width = sum(4 if dtype == "string" else 1 for _, dtype in keys.frame.dtypes)
    return keys.row_count * row_width <= MAX_BROADCAST_KEYS


def prefiltered_join(
    rows: DataFrame,
    lookup: Staged,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Inner, semi or anti join a large DataFrame to a lookup table that matches few of its rows.

    ``lookup`` must contain only numbers and digests, and the join key at least one numeric column.
    A small lookup is broadcast. For a larger one, a Bloom filter on the numeric key columns limits
    the shuffle to candidate matches. Above ``MAX_FILTERED_KEYS``, all rows are shuffled. Every
    strategy returns the same result.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join has to move all rows")
    join_keys = [on] if isinstance(on, str) else list(on)

    def join_lookup(left: DataFrame) -> DataFrame:
        right = broadcast_if_small(lookup)
        return (
            skew_join(left, right, join_keys, how)
            if nulls_match
            else left.join(right, join_keys, how)
        )

    if is_broadcastable(lookup) or lookup.row_count > MAX_FILTERED_KEYS:
        return join_lookup(rows)
    # Cast to the lookup's types, because equal numbers of different types hash differently.
    key_dtypes = lookup.frame.select(*join_keys).dtypes
    key_hash = xxhash64(
        *(col(name).try_cast(dtype) for name, dtype in key_dtypes if dtype != "string")
    )
    num_blocks = min(required_block_count(lookup.row_count), MAX_FILTER_BLOCKS)
    bloom_filter = broadcast(build_bloom_filter(lookup.frame, key_hash, num_blocks))
    may_match = bloom_join_condition(key_hash, bloom_filter, num_blocks)
    joined = join_lookup(rows.join(bloom_filter, may_match, "left_semi"))
    return (
        joined.unionByName(rows.join(bloom_filter, may_match, how))
        if how == "left_anti"
        else joined
    )


class KeyScanFilter:
    """Prefilter scans of large tables by the keys in a staged column.

    This avoids shuffling the whole catalog for a small batch. Small key sets are pushed down as an
    IN predicate, enabling bucket pruning and row group skipping. Larger sets use a Bloom filter that
    is built once and broadcast for each scan: three bytes per distinct key, up to a fixed size. An
    exact join must follow, because the filter allows false positives and is skipped when there are
    too many distinct keys.
    """

    def __init__(self, batch: Staged, column: str):
        self._keys = batch.frame.select(col(column).alias("_key")).dropna()
        self._digests = self._keys.select(key_digest(col("_key")).alias("_digest"))
        self._count, self._filter = batch.row_count, None
        if self._count > MAX_LISTED_KEYS:
            self._count = self._keys.agg(approx_count_distinct("_key")).first()[0]
            if self._count > MAX_LISTED_KEYS and self.is_selective:
                self._filter = stage(
                    build_bloom_filter(self._digests, col("_digest"), self._blocks)
                )
            self._keys, self._digests = self._keys.distinct(), self._digests.distinct()

    @property
    def is_selective(self) -> bool:
        return self._count <= MAX_BROADCAST_KEYS

    def is_dense_in(self, table_bytes: int) -> bool:
        """Return whether the keys exceed the IN list limit and the table is small relative to them."""
        return (
            self._count > MAX_LISTED_KEYS
            and table_bytes <= self._count * _DENSE_BYTES_PER_KEY
        )

    def narrow(self, table: DataFrame, column: str) -> DataFrame:
        if not self.is_selective:
            return table
        if self._filter is None:
            return table.filter(_build_in_predicate(column, self._listed_keys))
        # The filtered result grows with the batch, so the downstream join should not broadcast it.
        return self._passing(table, key_digest(col(column))).hint("merge")

    def among_digests(self, table: DataFrame, column: str) -> DataFrame:
        """Keep exactly the rows whose ``column`` is a key's ``key_digest``. Needs ``is_selective``."""
        if self._filter is None:
            return table.filter(_build_in_predicate(column, self._listed_digests))
        candidates = self._passing(table, col(column))
        digests = self._digests.hint("merge")
        return candidates.join(digests, col(column) == col("_digest"), "left_semi")

    def _passing(self, table: DataFrame, digest: Column) -> DataFrame:
        bloom_filter = broadcast(self._filter)
        return table.join(
            bloom_filter,
            bloom_join_condition(digest, bloom_filter, self._blocks),
            "left_semi",
        )

    @property
    def _blocks(self) -> int:
        return min(required_block_count(self._count), _MAX_SIEVE_BLOCKS)

    @cached_property
    def _listed_keys(self) -> list[str]:
        return _collect_sql_literals(self._keys)

    @cached_property
    def _listed_digests(self) -> list[str]:
        return _collect_sql_literals(self._digests)


def _build_in_predicate(column: str, literals: Sequence[str]) -> str:
    chunk_size = _KEYS_PER_SEEK if len(literals) <= MAX_SOUGHT_KEYS else len(literals)
    in_clauses = (
        f"`{column}` IN ({', '.join(keys)})" for keys in batched(literals, chunk_size)
    )
    return " OR ".join(in_clauses) or "false"


def _collect_sql_literals(keys: DataFrame) -> list[str]:
    return sorted({_to_sql_literal(key) for (key,) in keys.collect()})


def _to_sql_literal(key: str | int) -> str:
    """Format a key as a SQL literal, which for thousands of keys is much faster than JVM calls."""
    if isinstance(key, str) and not re.fullmatch(r"[\w-]*", key, re.ASCII):
        return f"CAST(X'{key.encode().hex()}' AS STRING)"
    return repr(key)
