"""Train a sharded n-gram model with interpolated modified Kneser-Ney smoothing.

Estimation follows Chen and Goodman (1998) and keeps every word and n-gram of the trusted corpus. It
takes three shuffles. The first counts n-grams per shard. The second sums the shards' partial counts
for each word and context. The third returns the totals, and each shard converts counts to weights.

An n-gram's weight is the log ratio of its last symbol's probability to the backoff probability,
plus the log of its own backoff mass as the context of the next symbol. The log-probability of a
text is then just the sum of the weights of all its known n-grams.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from firstspin.llm.corpus import select_texts
from firstspin.llm.ngram_counts import (
    Grams,
    NgramLevel,
    sum_by_group,
    addresses,
    distinct,
    shifted_symbols,
)
from firstspin.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardMessage,
    to_batches,
    group_indices_by_shard,
    from_batches,
    delta_encode,
    pack,
    map_shard_messages,
)
from firstspin.llm.tasks import Columns, map_partitions, text_blocks
from firstspin.llm.vocabulary import SHAPE_MASK, OTHER_SHAPE, encode_text_symbols
from firstspin.runtime.staging import Staged, shuffle_cleanup, stage

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights are fixed-point integers, so their sums do not depend on summation order.
STEPS_PER_NAT = 1 << 16
BLOCK_BYTES = 4 << 20

Kind = IntEnum(
    "Kind", "GRAMS TALLY SHARES SUMS OWNED WEIGHTS HOT_WEIGHTS LOOKUPS SETTLED"
)

# Tally layout: counts of counts for 1 to 4, the number of distinct n-grams, and their total count.
# The unigram tally continues with the number of singletons for each word shape.
_GRAMS, _TOTAL, _SHAPES = 4, 5, 6
_TALLY_SIZE = _SHAPES + OTHER_SHAPE + 1


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters derived from the model-wide ``tallies``, one per n-gram length."""

    tallies: np.ndarray

    @property
    def symbols(self) -> int:
        """The vocabulary size: all observed symbols, plus one for unknown words."""
        return int(self.tallies[0, _GRAMS]) + 1

    @property
    def floor(self) -> float:
        """Each symbol's uniform share of the probability mass freed by discounting unigrams."""
        n1, n2, _, _, n_unigrams, total = self.tallies[0, :_SHAPES]
        backoff_mass = self.mass(1, total, n1, n2, n_unigrams - n1 - n2) if total else 1
        return backoff_mass / self.symbols

    @property
    def shape_weights(self) -> np.ndarray:
        """Log weights that split unknown-word probability by shape, estimated from singletons."""
        smoothed_counts = self.tallies[0, _SHAPES:] + 1
        return _quantize_log(smoothed_counts / smoothed_counts.sum())

    def discounts(self, length: int) -> np.ndarray:
        n = [None, *self.tallies[length - 1, :_GRAMS].tolist()]
        if all(n[1:]):
            ratio = n[1] / (n[1] + 2 * n[2])
            estimated = np.array(
                [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
            )
            if estimated.min() > 0:
                return estimated
        return np.array(DEFAULT_DISCOUNTS)

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        return counts - self.discounts(length)[np.minimum(counts, 3) - 1]

    def mass(
        self, length: int, total: np.ndarray, *successor_counts: np.ndarray
    ) -> np.ndarray:
        """Return a context's backoff mass, given how many successors have count 1, 2 and 3+."""
        return (
            sum(
                discount * count
                for discount, count in zip(self.discounts(length), successor_counts)
            )
            / total
        )

    def of_symbols(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities."""
        return self.discounted(1, counts) / self.tallies[0, _TOTAL] + self.floor


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds each shard's ``WEIGHTS`` and ``HOT_WEIGHTS`` messages, sorted by key."""

    order: int
    shards: int
    smoothing: Smoothing
    weights: DataFrame


def train_language_model(
    trusted: DataFrame,
    order: int = 3,
    hot_grams: int = 1_000_000,
    shard_bytes: int = 2 << 20,
) -> LanguageModel:
    """Train the model on all texts in ``trusted``. Empty input gives a uniform distribution.

    One shard is created per ``shard_bytes`` of text. The frequency threshold for hot n-grams is set
    so that at most ``hot_grams`` can reach it. Neither setting affects the probabilities.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = trusted.sparkSession
    # A text's byte length, plus one for the end marker, is an upper bound on its token count.
    total_bytes = (
        select_texts(trusted).agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    )
    shards = max(
        total_bytes // shard_bytes + 1, 2 * spark.sparkContext.defaultParallelism
    )
    block_counts = map_partitions(
        select_texts(trusted),
        partial(_emit_ngram_counts, order=order, shards=shards),
        MESSAGE_SCHEMA,
    )
    with shuffle_cleanup(spark):
        shard_counts = Staged(map_shard_messages(block_counts, _count))
        partial_counts = map_partitions(
            shard_counts.frame,
            lambda batches: to_batches(_emit_partial_counts(batches, shards)),
            MESSAGE_SCHEMA,
        )
        merged_counts, tallies = _stage_and_sum_tallies(
            map_shard_messages(partial_counts, _sum_partial_counts), order
        )
        smoothing = Smoothing(tallies[1:])
        hot_from = order * int(tallies[0, _TOTAL]) / hot_grams if hot_grams else np.inf
        compute_weights = partial(
            _compute_weights, shards=shards, smoothing=smoothing, hot_from=hot_from
        )
        weights = stage(
            map_shard_messages(
                Staged.union([shard_counts, merged_counts]), compute_weights
            )
        )
    shard_counts.discard()
    merged_counts.discard()
    return LanguageModel(order, shards, smoothing, weights)


def _stage_and_sum_tallies(
    messages: DataFrame, order: int
) -> tuple[Staged, np.ndarray]:
    """Stage the messages and sum their tallies for each length from 0 to ``order``."""
    sum_exprs = (
        f"coalesce(sum(if(length = {length}, get(tally, {index}), 0)), 0)"
        for length in range(order + 1)
        for index in range(_TALLY_SIZE)
    )
    staged = Staged(messages, tallies=expr(f"array({', '.join(sum_exprs)})"))
    return staged, np.reshape(staged.metrics["tallies"], (order + 1, _TALLY_SIZE))


def _tally_counts(counts: np.ndarray) -> list[int]:
    counts_of_counts = (int(np.sum(counts == count)) for count in range(1, 5))
    return [*counts_of_counts, len(counts), int(counts.sum())]


def _quantize_log(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log(factors) * STEPS_PER_NAT).astype(np.int64)


def _emit_ngram_counts(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[Columns]:
    """Count the n-grams in each block of texts and route them to their shards."""
    for block in text_blocks(batches, BLOCK_BYTES):
        symbols, offsets = encode_text_symbols(block["text"])
        reversed_ngrams = np.delete(
            [*shifted_symbols(symbols, offsets, order)], offsets[:-1], axis=1
        )
        ngrams = Grams(
            reversed_ngrams, np.ones(reversed_ngrams.shape[1], np.int64)
        ).summed()
        *_, suffix_addresses = addresses(ngrams.backwards[:2], shards)
        payloads = (
            (shard, ngrams.take(indices).packed())
            for shard, indices in group_indices_by_shard(suffix_addresses.homes)
        )
        yield from to_batches(
            ShardMessage(shard, Kind.GRAMS, 0, 0, payload)
            for shard, payload in payloads
        )


def _count(shard: int, received: Iterator[ShardMessage]) -> Iterator[ShardMessage]:
    reversed_ngrams, counts = zip(
        *(Grams.unpacked(message.columns()) for message in received)
    )
    ngrams = Grams(np.hstack(reversed_ngrams), np.hstack(counts)).summed()
    yield ShardMessage(shard, Kind.GRAMS, 0, shard, ngrams.packed())


def _emit_partial_counts(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[ShardMessage]:
    """Route each shard's partial word and context counts to the shards that own those keys.

    Counts of longer n-grams are already complete, so they are tallied locally. The tally for
    length 0 holds the shard's token count.
    """
    for message in from_batches(batches):
        ngrams = Grams.unpacked(message.columns())
        yield ShardMessage(
            message.shard, Kind.TALLY, 0, 0, [], _tally_counts(ngrams.counts)
        )
        for length, level in enumerate(ngrams.levels(shards), 1):
            counts, keys = level.counts, level.shared.keys
            if length > 1:
                yield ShardMessage(
                    message.shard, Kind.TALLY, length, 0, [], _tally_counts(counts)
                )
            extra_columns = (
                (counts == 1, counts == 2, counts > 2) if length > 1 else (level.seen,)
            )
            partial_sums = [
                sum_by_group(level.sharing, column)
                for column in (counts, *extra_columns)
            ]
            for owner_shard, indices in level.shared.by_home():
                payload = pack(
                    delta_encode(keys[indices]),
                    *(column[indices] for column in partial_sums),
                )
                yield ShardMessage(
                    owner_shard, Kind.SHARES, length, message.shard, payload
                )


def _sum_partial_counts(
    shard: int, received: Iterator[ShardMessage]
) -> Iterator[ShardMessage]:
    """Sum partial counts by key, keep the totals, and reply to each sender in its key order."""
    by_length = defaultdict(dict)
    for message in received:
        if message.kind == Kind.TALLY:
            yield message
        else:
            key_deltas, *partial_sums = message.columns()
            by_length[message.length][message.origin] = np.array(
                [key_deltas.cumsum(), *partial_sums]
            )
    for length, by_origin in by_length.items():
        requested_keys, *partial_sums = np.hstack([*by_origin.values()])
        unique_indices, group_ids = distinct(requested_keys)
        keys = requested_keys[unique_indices]
        sums = np.array([sum_by_group(group_ids, column) for column in partial_sums])
        tally = None
        if length == 1:
            tally = (
                _tally_counts(sums[0])
                + np.bincount(keys[sums[1] == 1] & SHAPE_MASK).tolist()
            )
        yield ShardMessage(
            shard, Kind.OWNED, length, shard, pack(delta_encode(keys), *sums), tally
        )
        split_points = np.cumsum([request.shape[1] for request in by_origin.values()])
        for origin, origin_group_ids in zip(
            by_origin, np.split(group_ids, split_points)
        ):
            yield ShardMessage(
                origin,
                Kind.SUMS,
                length,
                shard,
                pack(*sums.take(origin_group_ids, axis=1)),
            )


def _compute_weights(
    shard: int,
    received: Iterator[ShardMessage],
    shards: int,
    smoothing: Smoothing,
    hot_from: float,
) -> Iterator[ShardMessage]:
    """Sum a shard's log-probability gains and log backoff masses into one weight per n-gram."""
    keys, weights, raw_counts = np.hstack(
        [*_gains_and_masses(received, shards, smoothing)]
    )
    unique_indices, group_ids = distinct(keys)
    keys = keys[unique_indices]
    weights = sum_by_group(group_ids, weights)
    raw_counts = sum_by_group(group_ids, raw_counts)
    # The start marker is the only context never counted as a symbol. Every text has one, so it is hot.
    is_hot = (raw_counts >= hot_from) | (raw_counts == 0)
    for kind, mask in ((Kind.HOT_WEIGHTS, is_hot), (Kind.WEIGHTS, ~is_hot)):
        if mask.any():
            yield ShardMessage(
                shard, kind, 0, shard, pack(delta_encode(keys[mask]), weights[mask])
            )


def _gains_and_masses(
    received: Iterator[ShardMessage], shards: int, smoothing: Smoothing
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of keys, partial weights and raw occurrence counts."""
    levels, responses = [], defaultdict(list)
    for message in received:
        if message.kind == Kind.SUMS:
            responses[message.length].append(message.columns())
        elif message.kind == Kind.OWNED and message.length > 1:
            key_deltas, *sums = message.columns()
            yield key_deltas.cumsum(), _quantize_log(
                smoothing.mass(message.length, *sums)
            ), 0 * key_deltas
        elif message.kind == Kind.OWNED:
            key_deltas, counts, raw_counts = message.columns()
            keys = key_deltas.cumsum()
            gains = _quantize_log(smoothing.of_symbols(counts) / smoothing.floor)
            # Scoring adds a shape weight to every token, so cancel it here for known words.
            yield keys, gains - smoothing.shape_weights[keys & SHAPE_MASK], raw_counts
        elif message.kind == Kind.GRAMS:
            levels = Grams.unpacked(message.columns()).levels(shards)

    for length, level in enumerate(levels, 1):
        total, *successor_counts = _lookup_merged_counts(level, responses.pop(length))
        if length == 1:
            probabilities = smoothing.of_symbols(total)
            continue
        backoff_probabilities = (
            smoothing.mass(length, total, *successor_counts)
            * probabilities[level.suffixes]
        )
        probabilities = (
            smoothing.discounted(length, level.counts) / total + backoff_probabilities
        )
        yield level.keys, _quantize_log(
            probabilities / backoff_probabilities
        ), level.seen


def _lookup_merged_counts(
    level: NgramLevel, responses: list[list[np.ndarray]]
) -> np.ndarray:
    """Align the totals returned by the owning shards with the level's n-grams."""
    request_order = np.concatenate([indices for _, indices in level.shared.by_home()])
    response_indices = np.empty_like(request_order)
    response_indices[request_order] = np.arange(len(request_order))
    return np.hstack(responses).take(response_indices[level.sharing], axis=1)
