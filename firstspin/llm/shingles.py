"""Word shingle sets, their exact intersection sizes, and MinHash keys for tensored LSH."""

from itertools import count, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from firstspin.llm.words import (
    lengths_to_offsets,
    build_byte_kind_table,
    get_parent_indices,
    concat_ranges,
    splitmix64_hash,
    split_words,
    segment_sums,
)

_NOT_SPACE = build_byte_kind_table(
    bytes(byte for byte in range(256) if byte not in b" \t\n\v\f\r")
)
_MATRIX_CELLS = 1 << 22


class TensorLshParams(NamedTuple):
    """Tensored LSH parameters: ``halves`` half keys per text, each from ``rows`` MinHash values.

    Every pair of half keys forms a bucket key, so the number of hash tables grows quadratically
    with the number of hashes computed (Andoni and Indyk, 2005).
    """

    halves: int
    rows: int

    @property
    def tables(self) -> int:
        return comb(self.halves, 2)

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts share at least two half keys and so collide."""
        match_prob = similarity**self.rows
        return 1 - (1 - match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * match_prob
        )


def choose_tensor_lsh_params(
    similarity: float, recall: float, rows: int
) -> TensorLshParams:
    """Return the parameters with the fewest half keys that reach ``recall`` at ``similarity``."""
    if not (0 < similarity <= 1 and 0 < recall < 1 and rows > 0):
        raise ValueError(
            "The similarity must be in (0, 1], the recall in (0, 1) and rows positive"
        )
    candidates = (TensorLshParams(halves, rows) for halves in count(2))
    return next(params for params in candidates if params.recall(similarity) >= recall)


class ShingleSets:
    """The distinct ``width``-word shingles of each text, stored as 64-bit hashes.

    A text with fewer than ``width`` words forms a single shingle, or none if it has no words.
    Words are split on ASCII whitespace, and A-Z is lowercased.
    """

    def __init__(self, texts: pa.Array, width: int):
        hashes, offsets = _hash_shingles(texts, width)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        self._shingles = hashes[is_first[:-1]]
        self.sizes = segment_sums(is_first[:-1], offsets)

    def half_keys(self, tensoring: TensorLshParams) -> pa.Array:
        """Return a list of half keys per text, empty if the text has no shingles.

        Keys are salted with their list index, so keys at different indices do not match.
        """
        has_shingles = self.sizes > 0
        starts = lengths_to_offsets(self.sizes)[:-1][has_shingles]
        seeds = splitmix64_hash(
            np.arange(tensoring.halves * tensoring.rows)
        ) | np.uint64(1)
        keys = np.tile(np.arange(tensoring.halves, dtype=np.uint64), (len(starts), 1))
        for half, multipliers in enumerate(seeds.reshape(tensoring)):
            for multiplier in multipliers:
                minhashes = np.minimum.reduceat(self._shingles * multiplier, starts)
                keys[:, half] = splitmix64_hash(keys[:, half]) ^ minhashes
        offsets = lengths_to_offsets(has_shingles * tensoring.halves)
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise intersection sizes for the texts indexed by ``left`` and ``right``."""
        order = np.argsort(self._shingles)
        _, doc_freqs = np.unique(self._shingles[order], return_counts=True)
        text_indices = get_parent_indices(lengths_to_offsets(self.sizes))[order][
            np.repeat(doc_freqs > 1, doc_freqs)
        ]
        offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        chunk_size = max(1, _MATRIX_CELLS // len(self.sizes))
        for start in range(0, len(offsets) - 1, chunk_size):
            chunk_offsets = offsets[start : start + chunk_size + 1]
            incidence = np.zeros((len(self.sizes), len(chunk_offsets) - 1), np.float32)
            incidence[
                text_indices[chunk_offsets[0] : chunk_offsets[-1]],
                get_parent_indices(chunk_offsets),
            ] = 1
            intersection_sizes += (incidence[left] @ incidence[right].T).astype(
                np.int64
            )
        return intersection_sizes


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts), _NOT_SPACE)
    lengths = np.diff(words.bounds)
    starts = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words.spellings), np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[words.codes]
    multipliers = splitmix64_hash(np.arange(width)) | np.uint64(1)
    shingle_hashes = sum(
        padded[i : i - width] * multiplier for i, multiplier in enumerate(multipliers)
    )
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return splitmix64_hash(
        shingle_hashes[concat_ranges(starts[:-1], counts)]
    ), lengths_to_offsets(counts)
