"""N-gram counts and shard assignment for one block of text or one model shard.

N-grams are sharded by their last two symbols. This co-locates each n-gram with all its suffixes of
two or more symbols, and spreads even the most frequent word's n-grams across all shards. Within a
shard, an n-gram is identified by a 48-bit key.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from firstspin.llm.parcels import group_indices_by_shard, delta_encode, pack
from firstspin.llm.words import splitmix64_hash, stable_argsort

KEY_BITS = 48


class Addresses(NamedTuple):
    """The 64-bit hash and shard id (``homes``) of each n-gram. A unigram's hash is its symbol."""

    hashes: np.ndarray
    homes: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        return self.hashes & ((1 << KEY_BITS) - 1)

    def take(self, indices: np.ndarray) -> "Addresses":
        return Addresses(self.hashes[indices], self.homes[indices])

    def by_home(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard id in ascending order, with its n-gram indices sorted by key."""
        keys = self.keys
        for shard_id, indices in group_indices_by_shard(self.homes):
            yield shard_id, indices[stable_argsort(keys[indices])]


def shifted_symbols(
    symbols: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the symbols lagged by 0 to ``order - 1`` positions, zero-padded at each text start."""
    for _ in range(order):
        yield symbols
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = 0


def addresses(
    reversed_symbols: Sequence[np.ndarray], shards: int
) -> Iterator[Addresses]:
    """Yield the addresses of suffixes of length 1, 2 and so on, given symbols in reverse order."""
    mixed_hashes = 0
    for length, symbols in enumerate(reversed_symbols, 1):
        hashes = symbols ^ mixed_hashes
        if length < max(len(reversed_symbols), 3):
            mixed_hashes = splitmix64_hash(hashes).view(np.int64)
        if length <= 2:
            shard_ids = ((mixed_hashes >> 32 & 0xFFFFFFFF) * shards >> 32).astype(
                np.int32
            )
        yield Addresses(hashes, shard_ids)


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    """Sum integer ``values`` by group id."""
    return np.bincount(group_ids, values, min_length).astype(np.int64)


class NgramLevel(NamedTuple):
    """A shard's distinct n-grams of a single order.

    ``seen`` holds raw occurrence counts. Below the highest order, ``counts`` holds continuation
    counts (the number of distinct preceding symbols), except at the start of a text. ``suffixes``
    are indices into the next lower level.

    ``shared`` holds the addresses that other shards also contribute counts to: the contexts or, at
    the lowest level, the unigrams themselves. ``sharing`` is each n-gram's index into ``shared``.
    """

    keys: np.ndarray
    counts: np.ndarray
    seen: np.ndarray
    suffixes: np.ndarray | None
    shared: Addresses
    sharing: np.ndarray


class Grams(NamedTuple):
    """N-grams of the highest order, one per column of ``backwards``, and their ``counts``."""

    backwards: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> "Grams":
        return Grams(self.backwards.take(indices, axis=1), self.counts[indices])

    def summed(self) -> "Grams":
        *_, ngram_addresses = addresses(self.backwards, 1)
        first_indices, inverse = distinct(ngram_addresses.hashes)
        return Grams(
            self.backwards.take(first_indices, axis=1),
            sum_by_group(inverse, self.counts),
        )

    def packed(self) -> list[list[bytes]]:
        """Serialize with dictionary encoding, so each distinct symbol is stored once."""
        first_indices, codes = distinct(self.backwards.ravel())
        symbols = self.backwards.take(first_indices)
        codes = codes.reshape(self.backwards.shape)
        order = stable_argsort(codes[0] << 32 | codes[:2][-1])
        last_codes, *context_codes = codes.take(order, axis=1)
        return pack(
            delta_encode(symbols),
            self.counts[order],
            delta_encode(last_codes),
            *context_codes
        )

    @staticmethod
    def unpacked(columns: Sequence[np.ndarray]) -> "Grams":
        symbol_deltas, counts, last_code_deltas, *context_codes = columns
        return Grams(
            symbol_deltas.cumsum()[
                np.array([last_code_deltas.cumsum(), *context_codes])
            ],
            counts,
        )

    def levels(self, shards: int) -> list[NgramLevel]:
        """Build the non-empty levels from unigrams up. The n-grams must already be deduplicated."""
        levels, level_indices = [], None
        contexts = [*addresses(self.backwards[1:], shards)]
        lengths = np.count_nonzero(self.backwards, axis=0)
        for length, ngram_addresses in enumerate(addresses(self.backwards, shards), 1):
            indices = np.flatnonzero(lengths >= length)
            if not len(indices):
                break
            first_indices, inverse = distinct(ngram_addresses.hashes[indices])
            first_indices = indices[first_indices]
            occurrences = self.counts[indices]
            suffixes = None if level_indices is None else level_indices[first_indices]
            if levels:
                np.add.at(levels[-1].counts, suffixes, 1)
            level_indices = np.zeros(len(lengths), np.int64)
            level_indices[indices] = inverse
            shared = (contexts[length - 2] if length > 1 else ngram_addresses).take(
                first_indices
            )
            shared_indices, shared_inverse = distinct(shared.hashes)
            keys = ngram_addresses.take(first_indices).keys
            raw_counts = sum_by_group(inverse, occurrences)
            counts = sum_by_group(inverse, occurrences * (lengths[indices] == length))
            levels.append(
                NgramLevel(
                    keys,
                    counts,
                    raw_counts,
                    suffixes,
                    shared.take(shared_indices),
                    shared_inverse,
                )
            )
        return levels


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return first-occurrence indices (sorted by value) and inverse indices, like ``np.unique``."""
    order = stable_argsort(hashes)
    sorted_hashes = hashes[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty_like(order)
    inverse[order] = is_first.cumsum() - 1
    return order[is_first], inverse
