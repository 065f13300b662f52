"""Score texts by joining their n-grams to the shards of a language model."""

from collections.abc import Iterator
from functools import partial
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firstspin.llm.corpus import select_texts
from firstspin.llm.kneser_ney import (
    BLOCK_BYTES,
    STEPS_PER_NAT,
    Kind,
    LanguageModel,
    Smoothing,
)
from firstspin.llm.ngram_counts import (
    KEY_BITS,
    sum_by_group,
    addresses,
    shifted_symbols,
)
from firstspin.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardMessage,
    to_batches,
    group_indices_by_shard,
    delta_encode,
    map_shards,
    pack,
    map_shard_messages,
)
from firstspin.llm.tasks import Columns, map_partitions, text_blocks
from firstspin.llm.vocabulary import SHAPE_MASK, STUTTER, encode_text_symbols
from firstspin.llm.words import get_parent_indices, segment_sums
from firstspin.runtime.staging import Staged, staged_result

# A text's index within its block is packed with an n-gram key into one non-negative int64.
_TEXT_BITS = 63 - KEY_BITS


@staged_result
def perplexities(docs: DataFrame, model: LanguageModel, passes: int = 2) -> DataFrame:
    """Return ``n_tokens`` (including end-of-text) and ``log_perplexity`` in nats per ``doc_id``.

    Hot n-grams would skew their shards, so their weights are broadcast; the model caps their
    number. All other n-grams are shuffled to their shards. The shards are split across ``passes``
    scans of the texts, which reduces peak shuffle disk usage without changing the result.

    Rows with the same id, including null, are scored together. An empty text has only the
    end-of-text token.
    """
    hot = docs.sparkSession.sparkContext.broadcast(_collect_hot_weights(model))
    emit_lookups = partial(
        _emit_lookups,
        order=model.order,
        shards=model.shards,
        smoothing=model.smoothing,
        hot=hot,
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_tokens", "steps")]

    def run_pass(turn: int) -> Staged:
        lookups = map_partitions(
            select_texts(docs),
            partial(emit_lookups, turn=turn, passes=passes),
            MESSAGE_SCHEMA,
        )
        weights = model.weights.where(
            f"kind = {Kind.WEIGHTS} AND shard % {passes} = {turn}"
        )
        responses = map_shard_messages(lookups.union(weights), _resolve_lookups)
        return Staged(
            map_shards(
                responses,
                _sum_lookup_results,
                "doc_id bigint, n_tokens bigint, steps bigint",
            )
        )

    doc_totals = (
        Staged.union([run_pass(turn) for turn in range(passes)])
        .groupBy("doc_id")
        .agg(*sum_exprs)
    )
    hot.unpersist()
    log_perplexity = -col("steps") / STEPS_PER_NAT / col("n_tokens")
    return doc_totals.select(
        "doc_id", "n_tokens", log_perplexity.alias("log_perplexity")
    )


def _with_shard(keys: np.ndarray, shards: np.ndarray | int) -> np.ndarray:
    return keys | np.int64(shards) << KEY_BITS


def _collect_hot_weights(model: LanguageModel) -> pd.Series:
    parts = [np.zeros((2, 0), np.int64)]
    for row in model.weights.where(f"kind = {Kind.HOT_WEIGHTS}").toArrow().to_pylist():
        key_deltas, weights = ShardMessage(**row).columns()
        parts.append((_with_shard(key_deltas.cumsum(), row["shard"]), weights))
    keys, weights = np.hstack(parts)
    return pd.Series(weights, keys)


def _emit_lookups(
    batches: Iterator[pa.RecordBatch],
    order: int,
    shards: int,
    smoothing: Smoothing,
    hot: Broadcast,
    turn: int,
    passes: int,
) -> Iterator[Columns]:
    """Emit one message of map-side scores and one lookup message per shard for each text block."""
    hot_keys = hot.value.index
    hot_weights = np.append(hot.value, 0)
    is_active_shard = np.arange(shards) % passes == turn
    max_texts = 1 << _TEXT_BITS
    slices = (
        batch.slice(start, max_texts)
        for batch in batches
        for start in range(0, len(batch), max_texts)
    )
    for block in text_blocks(slices, BLOCK_BYTES):
        symbols, offsets = encode_text_symbols(block["text"])
        text_indices = get_parent_indices(offsets)
        shifted = [*shifted_symbols(symbols, offsets, order)]
        zeros = np.zeros((2, len(block)), np.int64)
        token_counts, local_scores = (
            zeros if turn else _unseen_costs(symbols, offsets, smoothing)
        )
        target_shards, entries = [], []
        for first_symbols, ngrams in zip(shifted, addresses(shifted, shards)):
            active_indices = np.flatnonzero(
                (first_symbols != 0) & is_active_shard[ngrams.homes]
            )
            ngrams = ngrams.take(active_indices)
            hot_indices = hot_keys.get_indexer(_with_shard(ngrams.keys, ngrams.homes))
            local_scores += sum_by_group(
                text_indices[active_indices], hot_weights[hot_indices], len(block)
            )
            target_shards.append(ngrams.homes[hot_indices < 0])
            entries.append(
                (ngrams.keys << _TEXT_BITS | text_indices[active_indices])[
                    hot_indices < 0
                ]
            )

        ids = np.array(
            [block["doc_id"].fill_null(0), block["doc_id"].is_null().cast("int64")]
        )
        # The block's checksum is the shuffle key that regroups its lookup responses.
        origin = int(symbols.sum() ^ ids.sum()) % (1 << 31)
        payload = pack(delta_encode(ids[0]), ids[1], token_counts, local_scores)
        messages = [ShardMessage(origin % shards, Kind.SETTLED, 0, origin, payload)]
        entries = np.concatenate(entries)
        for shard, indices in group_indices_by_shard(np.concatenate(target_shards)):
            messages.append(
                ShardMessage(
                    shard, Kind.LOOKUPS, 0, origin, _lookups(entries[indices], ids)
                )
            )
        yield from to_batches(messages)


def _unseen_costs(
    symbols: np.ndarray, offsets: np.ndarray, smoothing: Smoothing
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's token count and its baseline score assuming all n-grams are unseen."""
    token_counts = np.diff(offsets) - 1
    shape_weights = smoothing.shape_weights[symbols & SHAPE_MASK]
    # The probability of STUTTER (a repeated word) is split across all words that could repeat.
    nats = token_counts * log(smoothing.floor) - segment_sums(
        symbols == STUTTER, offsets
    ) * log(smoothing.symbols)
    shape_scores = segment_sums(shape_weights, offsets) - shape_weights[offsets[:-1]]
    return token_counts, np.rint(nats * STEPS_PER_NAT).astype(np.int64) + shape_scores


def _lookups(entries: np.ndarray, ids: np.ndarray) -> list[list[bytes]]:
    """Pack a lookup request: document ids, distinct keys, and the texts requesting each key."""
    keys, text_indices = np.divmod(np.sort(entries), 1 << _TEXT_BITS)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    has_requests = np.bincount(text_indices, minlength=ids.shape[1]) > 0
    request_counts = np.diff(starts, append=len(keys))
    requester_indices = has_requests.cumsum()[text_indices] - 1
    return pack(
        delta_encode(ids[0, has_requests]),
        ids[1, has_requests],
        delta_encode(keys[starts]),
        request_counts,
        requester_indices,
    )


def _resolve_lookups(
    _shard: int, received: Iterator[ShardMessage]
) -> Iterator[ShardMessage]:
    """Join each lookup message to the shard's weights, which arrive before any lookups."""
    keys = np.array([1 << KEY_BITS])
    weights = np.zeros(1, np.int64)
    for message in received:
        if message.kind == Kind.WEIGHTS:
            model_key_deltas, model_weights = message.columns()
            keys = np.append(model_key_deltas.cumsum(), keys)
            weights = np.append(model_weights, weights)
        elif message.kind == Kind.LOOKUPS:
            id_deltas, is_null, key_deltas, request_counts, requester_indices = (
                message.columns()
            )
            positions = np.searchsorted(keys, lookup_keys := key_deltas.cumsum())
            totals = sum_by_group(
                requester_indices,
                np.repeat(
                    weights[positions] * (keys[positions] == lookup_keys),
                    request_counts,
                ),
            )
            response = pack(id_deltas, is_null, 0 * totals, totals)
            yield ShardMessage(message.origin, Kind.SETTLED, 0, 0, response)
        else:
            yield message._replace(shard=message.origin)


def _sum_lookup_results(
    _origin: int, received: Iterator[ShardMessage]
) -> Iterator[Columns]:
    """Sum the partial results from all shards for each document in a block."""
    parts = (
        (id_deltas.cumsum(), *rest)
        for id_deltas, *rest in map(ShardMessage.columns, received)
    )
    ids, is_null, *values = np.hstack([*parts])
    partial_scores = pa.table(
        [pa.array(ids, mask=is_null > 0), *values], ["doc_id", "n", "steps"]
    )
    totals = partial_scores.group_by("doc_id", use_threads=False).aggregate(
        [("n", "sum"), ("steps", "sum")]
    )
    yield {
        "doc_id": totals["doc_id"],
        "n_tokens": totals["n_sum"],
        "steps": totals["steps_sum"],
    }
