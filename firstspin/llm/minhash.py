"""64-bit word n-gram hashing, MinHash LSH banding and exact Jaccard similarity."""

from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from firstspin.llm.words import (
    WORD_BYTES,
    as_bytes,
    lengths_to_offsets,
    build_byte_kind_table,
    get_parent_indices,
    concat_ranges,
    splitmix64_hash,
    split_words,
)

_WORD_KINDS = build_byte_kind_table(WORD_BYTES)
_MATRIX_CELLS = 1 << 22


class Banding(NamedTuple):
    """LSH parameters: two texts are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the longest bands (fewest false positives) that reach ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    best_banding = None
    for rows in range(1, max_hashes + 1):
        bands = (
            1 if threshold == 1 else ceil(log(1 - recall) / log(1 - threshold**rows))
        )
        if bands * rows > max_hashes:
            break
        best_banding = Banding(bands, rows)
    if best_banding is None:
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )
    return best_banding


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of lowercased word n-grams and the offsets of each text into them.

    A text with at least one word but fewer than ``n`` produces a single n-gram.
    """
    words = split_words(texts, _WORD_KINDS)
    lowercase_vocab = as_bytes(pc.utf8_lower(words.vocabulary.cast(pa.large_string())))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, lowercase_vocab), np.uint64, len(lowercase_vocab)
    )
    lengths = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, n))
    padded = np.zeros(padded_offsets[-1] + n, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes[words.codes]
    combined = sum(
        padded[shift : shift - n] * factor
        for shift, factor in enumerate(_odd_numbers(n))
    )
    counts = np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    return splitmix64_hash(
        combined[concat_ranges(padded_offsets[:-1], counts)]
    ), lengths_to_offsets(counts)


def band_hashes(ngrams: np.ndarray, offsets: np.ndarray, banding: Banding) -> pa.Array:
    """Return one hash per band for each text, or an empty list if the text has no n-grams."""
    has_ngrams = np.diff(offsets) > 0
    starts = offsets[:-1][has_ngrams]
    values = ngrams.astype(np.uint32) | 1
    permutations = _odd_numbers(banding.bands * banding.rows).astype(np.uint32)
    signatures = np.array(
        [np.minimum.reduceat(values * factor, starts) for factor in permutations]
    )
    hashes = splitmix64_hash(np.arange(banding.bands))[:, None]
    for row in signatures.reshape(banding.rows, banding.bands, len(starts)):
        hashes = splitmix64_hash(hashes + row)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(has_ngrams * banding.bands), hashes.T.ravel().view(np.int64)
    )


class NgramSets:
    """The full n-gram sets of a bounded number of texts, as a sparse matrix sorted by n-gram."""

    def __init__(self, texts: pa.Array, n: int):
        ngrams, offsets = ngram_hashes(texts, n)
        order = np.argsort(ngrams, kind="stable")
        sorted_ngrams = ngrams[order]
        text_indices = get_parent_indices(offsets)[order]
        is_new_ngram = np.append(True, sorted_ngrams[1:] != sorted_ngrams[:-1])
        is_distinct = is_new_ngram | np.append(
            True, text_indices[1:] != text_indices[:-1]
        )
        self._ngrams = sorted_ngrams[is_new_ngram]
        self._text = text_indices[is_distinct]
        self._holders = np.diff(
            np.flatnonzero(np.append(is_new_ngram[is_distinct], True))
        )
        self._sizes = np.bincount(self._text, minlength=len(texts))

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise Jaccard similarities between texts indexed by ``left`` and ``right``."""
        is_shared = self._holders > 1
        text_indices = self._text[np.repeat(is_shared, self._holders)]
        column_indices = get_parent_indices(
            lengths_to_offsets(self._holders[is_shared])
        )
        column_count = is_shared.sum()
        chunk_size = max(1, _MATRIX_CELLS // len(self._sizes))
        intersection = np.zeros((len(left), len(right)))
        for start in range(0, column_count, chunk_size):
            entries = slice(
                *np.searchsorted(column_indices, [start, start + chunk_size])
            )
            incidence = np.zeros(
                (len(self._sizes), min(chunk_size, column_count - start)), np.float32
            )
            incidence[text_indices[entries], column_indices[entries] - start] = 1
            intersection += incidence[left] @ incidence[right].T
        return intersection / (
            np.add.outer(self._sizes[left], self._sizes[right]) - intersection
        )

    def core(self, threshold: float) -> tuple[int, np.ndarray]:
        """Return a hash of the consensus set (n-grams in most texts) and a mask of texts near it.

        The intersection of two texts is at least the sum of their overlaps with the consensus set,
        minus its size. Flagged texts overlap it enough that any two of them are guaranteed to meet
        ``threshold``, even if they were flagged in different batches.
        """
        is_consensus = 2 * self._holders > len(self._sizes)
        overlap = np.bincount(
            self._text, np.repeat(is_consensus, self._holders), len(self._sizes)
        )
        margin = (1 + threshold) * (
            overlap - is_consensus.sum() / 2
        ) - threshold * self._sizes
        return int(self._ngrams[is_consensus].sum().view(np.int64)), margin > 1e-6


def _odd_numbers(count: int) -> np.ndarray:
    return splitmix64_hash(np.arange(count)) | np.uint64(1)
