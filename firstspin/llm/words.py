"""Split a block of texts into words without allocating a Python object per word.

Nested lists are stored as a flat array of values plus offsets (also called ``bounds``): list ``i``
is ``values[offsets[i]:offsets[i + 1]]``.
"""

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa

# Bytes allowed in words: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = (ascii_letters + digits).encode() + bytes(range(0x80, 0x100))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens per text. ``codes`` index into the block-local ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def spellings(self) -> list[bytes]:
        return as_bytes(self.vocabulary)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index within the block of the text that contains each token."""
        return get_parent_indices(self.bounds)

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum over the tokens of each text, given one value per vocabulary entry."""
        return segment_sums(vocab_values[self.codes], self.bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit integers.

    Sorting values packed with their indices is much faster than calling ``np.argsort`` directly.
    """
    index_bits = len(values).bit_length()
    value_bits = max(
        int(values.max(initial=0)), ~int(values.min(initial=0))
    ).bit_length()
    dropped_bits = max(0, value_bits + index_bits - 63)
    packed = values >> dropped_bits << index_bits | np.arange(len(values))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    return order[np.argsort(values[order], kind="stable")] if dropped_bits else order


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer, using the constants of the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def as_bytes(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def flatten_utf8(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_kind_table(*kinds: bytes) -> bytes:
    """Build a lookup table for ``split_words``. Each argument lists the bytes of one token kind."""
    kind_by_byte = {
        byte: kind_id for kind_id, kind in enumerate(kinds, 1) for byte in kind
    }
    return bytes(kind_by_byte.get(byte, 0) for byte in range(256))


def translate_bytes(table: bytes, data: np.ndarray) -> np.ndarray:
    """Map each byte to ``table[byte]``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(strings: pa.Array, kind_table: bytes) -> TokenizedTexts:
    """Tokenize strings into maximal runs of bytes of one kind. Bytes of kind 0 are delimiters."""
    data, offsets = flatten_utf8(strings)
    kinds = translate_bytes(kind_table, data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(kinds[boundaries[:-1]])
    starts = boundaries[word_runs]
    word_offsets = lengths_to_offsets(boundaries[word_runs + 1] - starts)
    return _dictionary_encode(
        data[kinds != 0], word_offsets, np.searchsorted(starts, offsets)
    )


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> TokenizedTexts:
    """Split texts between bytes ``i`` and ``i + 1`` where ``split_mask[i]``, keeping every byte."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(data, boundaries, np.searchsorted(boundaries, offsets))


def _dictionary_encode(
    data: np.ndarray, word_offsets: np.ndarray, text_offsets: np.ndarray
) -> TokenizedTexts:
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)
