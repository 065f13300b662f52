"""Find words at edit distance 1 using a bidirectional FM-index (Lam et al., 2009).

The indexed text is a vocabulary with a delimiter before each word. A pattern is represented by two
suffix array intervals, one for the text and one for its reverse, so it can be extended in either
direction. A single edit leaves half of a word unchanged, which gives two search schemes: match the
left or right half exactly, then extend across the other half with exactly one edit.

Every step is vectorized over a batch of patterns.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from firstspin.llm.words import lengths_to_offsets

LEFT, RIGHT = -1, 1

_DELIMITER = "\0"
# Maximum number of cells in the pattern-by-symbol table used for branching.
_BRANCH_CELLS = 1 << 20


class Intervals(NamedTuple):
    """Suffix array intervals: start ranks in the text and its reverse, and occurrence counts."""

    forward: np.ndarray
    backward: np.ndarray
    size: np.ndarray

    def take(self, rows: np.ndarray) -> "Intervals":
        return Intervals(*(column[rows] for column in self))


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a cyclic text, stored as one bit vector per symbol."""

    def __init__(self, text: np.ndarray, num_symbols: int):
        bwt = np.full(len(text) // 64 * 64 + 64, num_symbols, text.dtype)
        bwt[: len(text)] = text[_sorted_rotations(text) - 1]
        bit_vectors = [
            np.packbits(bwt < s, bitorder="little") for s in range(num_symbols + 1)
        ]
        self._bits = np.array(bit_vectors).view("<u8")
        counts = np.bitwise_count(self._bits).astype(np.int64)
        self._counts = counts.cumsum(axis=1) - counts

    def smaller(self, symbol: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Count the symbols smaller than ``symbol`` in the first ``rank`` positions of the BWT."""
        cell = symbol * self._bits.shape[1] + (rank >> 6)
        mask = (np.uint64(1) << (rank & 63).astype(np.uint64)) - np.uint64(1)
        return self._counts.take(cell) + np.bitwise_count(self._bits.take(cell) & mask)


def _sorted_rotations(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the text's rotations in sorted order, using prefix doubling."""
    ranks, span = text.astype(np.int64), 1
    while True:
        while span < len(text) and (radix := int(ranks.max()) + 1) < 1 << 31:
            ranks = ranks * radix + np.roll(ranks, -span)
            span = 2 * span
        order = np.argsort(ranks)
        ranks[order] = lengths_to_offsets(np.diff(ranks[order]) > 0)
        if span >= len(text) or ranks[order[-1]] == len(text) - 1:
            return order


def _delimited_code_points(words: Sequence[str]) -> np.ndarray:
    """Return the words' code points, with a delimiter before each word and after the last."""
    code_points = np.frombuffer(
        _DELIMITER.join(["", *words, ""]).encode("utf-32-le"), "<u4"
    )
    if np.count_nonzero(code_points == ord(_DELIMITER)) != len(words) + 1:
        raise ValueError("A word must not hold the null character")
    return code_points


class WordIndex:
    """FM-index over a non-empty vocabulary. A word's id is its position in the sorted ``words``."""

    def __init__(self, words: Sequence[str]):
        self.words = sorted(set(words))
        self._alphabet, text, counts = np.unique(
            _delimited_code_points(self.words)[:-1],
            return_inverse=True,
            return_counts=True,
        )
        # Reserve one extra symbol for characters outside the indexed alphabet.
        self._first_ranks = lengths_to_offsets(counts)
        num_symbols = len(counts) + 1
        text = text.astype(np.min_scalar_type(num_symbols))
        self._sides = {
            LEFT: _BurrowsWheelerTransform(text, num_symbols),
            RIGHT: _BurrowsWheelerTransform(text[::-1], num_symbols),
        }

    def extend(self, patterns: Intervals, symbol: np.ndarray, side: int) -> Intervals:
        """Extend each pattern by one symbol on the given side."""
        start, opposite_start = patterns[:2] if side == LEFT else patterns[1::-1]
        count_smaller = self._sides[side].smaller
        bounds = np.array([start, start + patterns.size])
        num_smaller = count_smaller(symbol, bounds)
        num_equal = count_smaller(symbol + 1, bounds) - num_smaller
        start = self._first_ranks[symbol] + num_equal[0]
        opposite_start = opposite_start + num_smaller[1] - num_smaller[0]
        return Intervals(
            *((start, opposite_start) if side == LEFT else (opposite_start, start)),
            num_equal[1] - num_equal[0],
        )

    def near_words(
        self, queries: Sequence[str], exact_side: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query ids, word ids) at edit distance 1 that match on ``exact_side``.

        The left half of a query has ``len(query) // 2`` characters. A word matching both halves is
        reported only for the left, so the two schemes together find every pair exactly once.
        """
        batch_size = max(1, _BRANCH_CELLS // len(self._alphabet))
        for start in range(0, len(queries), batch_size):
            query_ids, word_ids = _ApproximateSearch(
                self, self._symbols(queries[start : start + batch_size])
            ).run(exact_side)
            yield start + query_ids, word_ids

    def neighbours(
        self, patterns: Intervals, side: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (pattern indices, symbols) for every symbol adjacent to a pattern on ``side``."""
        start = (patterns.forward if side == LEFT else patterns.backward)[:, None]
        symbols = np.arange(len(self._alphabet) + 1)
        count_smaller = self._sides[side].smaller
        num_smaller = count_smaller(
            symbols, start + patterns.size[:, None]
        ) - count_smaller(symbols, start)
        return np.nonzero(np.diff(num_smaller, axis=1))

    def empty_patterns(self, count: int) -> Intervals:
        return Intervals(
            *np.zeros((2, count), np.int64), np.full(count, self._first_ranks[-1])
        )

    def _symbols(self, words: Sequence[str]) -> np.ndarray:
        code_points = _delimited_code_points(words)
        indices = np.searchsorted(self._alphabet, code_points)
        in_alphabet = self._alphabet.take(indices, mode="clip") == code_points
        return np.where(in_alphabet, indices, len(self._alphabet))


class _Cursors(NamedTuple):
    """Active search states: the query id, next position to read and pattern matched so far."""

    query: np.ndarray
    place: np.ndarray
    patterns: Intervals

    def take(self, rows: np.ndarray) -> "_Cursors":
        return _Cursors(self.query[rows], self.place[rows], self.patterns.take(rows))

    @staticmethod
    def join(parts: Sequence["_Cursors"]) -> "_Cursors":
        query_ids, positions, *patterns = np.hstack(
            [(*part[:2], *part.patterns) for part in parts]
        )
        return _Cursors(query_ids, positions, Intervals(*patterns))


class _ApproximateSearch:
    """Runs the search schemes for a batch of queries encoded as one delimited symbol array."""

    def __init__(self, index: WordIndex, text: np.ndarray):
        self._index, self._text = index, text
        delimiters = np.flatnonzero(text == 0)
        self._middles = (delimiters[:-1] + delimiters[1:] + 1) // 2

    def run(self, exact_side: int) -> tuple[np.ndarray, np.ndarray]:
        half_matches = self._half(exact_side)
        cursors = half_matches._replace(
            place=self._inner_ends(-exact_side)[half_matches.query]
        )
        matches = self._match(self._one_error(cursors, -exact_side), -exact_side)
        # A full-word match starts with a delimiter, so its suffix rank equals the word id.
        query_ids = matches.query
        word_ids = matches.patterns.forward
        if exact_side == LEFT:
            return query_ids, word_ids
        prefixes = self._half(LEFT)
        starts, counts = np.zeros((2, len(self._middles)), np.int64)
        starts[prefixes.query], counts[prefixes.query] = (
            prefixes.patterns.forward,
            prefixes.patterns.size,
        )
        is_new = (word_ids < starts[query_ids]) | (
            word_ids >= starts[query_ids] + counts[query_ids]
        )
        return query_ids[is_new], word_ids[is_new]

    def _inner_ends(self, side: int) -> np.ndarray:
        return self._middles - (side == LEFT)

    def _half(self, side: int) -> _Cursors:
        positions = self._inner_ends(side)
        cursors = _Cursors(
            np.arange(len(positions)),
            positions,
            self._index.empty_patterns(len(positions)),
        )
        return self._match(cursors, side)

    def _step(self, cursors: _Cursors, side: int) -> tuple[_Cursors, np.ndarray]:
        """Return the cursors advanced by one symbol and a mask of those that read a delimiter."""
        symbol = self._text[cursors.place]
        extended = self._index.extend(cursors.patterns, symbol, side)
        return _Cursors(cursors.query, cursors.place + side, extended), symbol == 0

    def _match(self, cursors: _Cursors, side: int) -> _Cursors:
        """Return the cursors that match exactly up to and including the word delimiter."""
        completed = [cursors.take(slice(0))]
        while len(cursors.query):
            cursors, at_end = self._step(cursors, side)
            has_match = cursors.patterns.size > 0
            if at_end.any():
                completed.append(cursors.take(has_match & at_end))
            cursors = cursors.take(has_match & ~at_end)
        return _Cursors.join(completed)

    def _one_error(self, cursors: _Cursors, side: int) -> _Cursors:
        """Return all cursors reachable by matching zero or more symbols, then applying one edit."""
        edited = [cursors.take(slice(0))]
        while len(cursors.query):
            advanced, at_end = self._step(cursors, side)
            can_branch = advanced.patterns.size < cursors.patterns.size
            if can_branch.any():
                edited += self._errors(cursors.take(can_branch), side)
            cursors = advanced.take((advanced.patterns.size > 0) & ~at_end)
        return _Cursors.join(edited)

    def _errors(self, cursors: _Cursors, side: int) -> list[_Cursors]:
        """Return cursors for insertions, substitutions and deletions at the first mismatch."""
        row, symbol = self._index.neighbours(cursors.patterns, side)
        is_mismatch = symbol != self._text[cursors.place[row]]
        branches = cursors.take(row[is_mismatch])
        symbol = symbol[is_mismatch]
        has_char = self._text[branches.place] != 0
        skipped = branches._replace(place=branches.place + side)
        deletions = skipped.take(
            has_char & (self._text.take(skipped.place, mode="clip") == symbol)
        )
        extended = self._index.extend(branches.patterns, symbol, side)
        insertions = branches._replace(patterns=extended).take(symbol != 0)
        substitutions = skipped._replace(patterns=extended).take(
            has_char & (symbol != 0)
        )
        return [insertions, substitutions, deletions]
