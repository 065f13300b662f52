"""Count each document's tokens under a unigram tokenizer, without materializing them.

A text is split into pre-tokens wherever no vocabulary piece spans two adjacent bytes, so the most
likely segmentation can be computed independently for each pre-token. Each task inserts its distinct
pre-tokens into a trie. The Viterbi forward score of a prefix does not depend on later bytes, so
each node is scored once for all pre-tokens that share the prefix, and each pre-token's count is
cached. The trie is reset when it exceeds its size limit.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when
from sentencepiece import SentencePieceProcessor

from firstspin.llm.corpus import select_texts
from firstspin.llm.tasks import Columns, map_partitions, text_blocks
from firstspin.llm.words import split_at_boundaries, flatten_utf8

# Log-probabilities are quantized to this many steps per nat, so that sums and ties are exact.
STEPS_PER_NAT = 1 << 20
# Byte fallback: an out-of-vocabulary byte scores this many nats below the rarest piece.
FALLBACK_PENALTY = 10
# Each node uses about 200 bytes.
MAX_TRIE_NODES = 1_000_000

# A score packs the cost (high bits) and token count (low bits), so ties favour fewer tokens.
_TOKEN_LIMIT = 1 << 32
_SCHEMA = "doc_id bigint, n_pre_tokens bigint, n_tokens bigint, log_probability double"


class UnigramModel:
    """A unigram tokenizer model built from vocabulary pieces and their log-probabilities."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        fallback_log_prob = (
            min(log_probabilities.values(), default=0) - FALLBACK_PENALTY
        )
        pieces = {bytes([byte]): fallback_log_prob for byte in range(256)}
        pieces |= {
            piece.encode(): log_prob for piece, log_prob in log_probabilities.items()
        }
        # Include the suffixes of each piece so that the backward search knows when to stop.
        self.scores = {
            piece[start:]: inf for piece in pieces for start in range(1, len(piece))
        }
        self.is_spanned = np.zeros((256, 256), bool)
        for piece, log_prob in pieces.items():
            self.scores[piece] = round(-log_prob * STEPS_PER_NAT) * _TOKEN_LIMIT + 1
        for left, right in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
            self.is_spanned[left, right] = True


def sentencepiece_vocabulary(path: str) -> dict[str, float]:
    """Load the text pieces and their log-probabilities from a SentencePiece model file.

    BPE models store ranks instead, which are converted to probabilities using Zipf's law. Counts
    then come from a unigram tokenizer with the same vocabulary and only approximate the BPE counts.
    """
    model = SentencePieceProcessor(model_file=path)
    skip_predicates = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(predicate(piece_id) for predicate in skip_predicates)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {piece: -log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)}


class PrefixTrie:
    """A trie of pre-tokens in which each node stores the best segmentation score of its prefix."""

    def __init__(self, model: UnigramModel):
        self._piece_score = model.scores.get
        self._children: dict[int, int] = {}
        self._terminals: dict[bytes, tuple[int, int]] = {}
        self.forward = [0]

    def insert(self, pre_token: bytes) -> tuple[int, int]:
        """Insert a pre-token and return its cost and token count. Only new nodes are scored."""
        if cached := self._terminals.get(pre_token):
            return cached
        children = self._children
        forward = self.forward
        piece_score = self._piece_score
        node, prefix_scores = 0, [0]
        for stop, byte in enumerate(pre_token, 1):
            node = children.setdefault(node << 8 | byte, len(forward))
            if node == len(forward):
                best_score, start = inf, stop - 1
                while start >= 0 and (score := piece_score(pre_token[start:stop])):
                    if prefix_scores[start] + score < best_score:
                        best_score = prefix_scores[start] + score
                    start -= 1
                forward.append(best_score)
            prefix_scores.append(forward[node])
        return self._terminals.setdefault(
            pre_token, divmod(prefix_scores[-1], _TOKEN_LIMIT)
        )


def count_tokens(
    docs: DataFrame, model: UnigramModel, max_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Return ``n_tokens`` and ``log_probability`` for each document's most likely segmentation.

    As in SentencePiece, a space is prepended to the text; no other normalization is applied. Ties
    favour the segmentation with the fewest tokens. A null or empty text has no tokens and
    log-probability 0. Null and duplicate ids are preserved. ``max_nodes`` does not affect results.
    Texts are never truncated, and other columns are not read. Empty input returns no rows.
    """
    prefixed_text = when(col("text") != "", concat(lit(" "), "text")).otherwise("")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    count_func = partial(_count_partition, model=broadcast_model, max_nodes=max_nodes)
    return map_partitions(
        select_texts(docs).withColumn("text", prefixed_text), count_func, _SCHEMA
    )


def _count_partition(
    batches: Iterator[pa.RecordBatch], model: Broadcast, max_nodes: int
) -> Iterator[Columns]:
    trie = PrefixTrie(model.value)
    for block in text_blocks(batches):
        if len(trie.forward) > max_nodes:
            trie = PrefixTrie(model.value)
        yield _count_block(block, model.value, trie)


def _count_block(
    block: pa.RecordBatch, model: UnigramModel, trie: PrefixTrie
) -> Columns:
    data, offsets = flatten_utf8(block["text"])
    pre_tokens = split_at_boundaries(
        data, offsets, ~model.is_spanned[data[:-1], data[1:]]
    )
    cost_count_pairs = map(trie.insert, pre_tokens.spellings)
    costs, counts = np.fromiter(cost_count_pairs, (np.int64, 2)).T
    return {
        "doc_id": block["doc_id"],
        "n_pre_tokens": np.diff(pre_tokens.bounds),
        "n_tokens": pre_tokens.totals(counts),
        "log_probability": -pre_tokens.totals(costs) / STEPS_PER_NAT,
    }
