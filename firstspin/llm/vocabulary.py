"""Encode texts as 64-bit symbols. Tokens are hashed, so tasks need no shared vocabulary."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from firstspin.llm.words import (
    WORD_BYTES,
    build_byte_kind_table,
    splitmix64_hash,
    split_words,
)

_SHAPE_PREDICATES = (
    pc.utf8_is_lower,
    pc.utf8_is_title,
    pc.utf8_is_upper,
    pc.utf8_is_digit,
    pc.utf8_is_alnum,
)
OTHER_SHAPE = len(_SHAPE_PREDICATES)
# The low bits encode the word shape: lower case, capitalized, upper case, digits, mixed or other.
SHAPE_MASK = 7
BEGIN, END, STUTTER = (
    splitmix64_hash(np.arange(3)).view(np.int64) & ~SHAPE_MASK | OTHER_SHAPE
).tolist()

_PUNCTUATION = bytes(byte for byte in range(0x21, 0x7F) if byte not in WORD_BYTES)
_TOKEN_KINDS = build_byte_kind_table(WORD_BYTES, _PUNCTUATION)


def encode_text_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat symbol array and its offsets, with each text wrapped in ``BEGIN`` and ``END``.

    Tokens are case-sensitive words and runs of ASCII punctuation, each hashed to its own symbol.
    A token or bigram, such as a word and its full stop, is replaced by ``STUTTER`` from its third
    consecutive occurrence. Otherwise repeated common words would be scored as likely as prose.
    """
    tokens = split_words(texts, _TOKEN_KINDS)
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens.spellings), np.uint64).view(
        np.int64
    )
    vocabulary = tokens.vocabulary.cast(pa.large_string())
    matches = [np.asarray(has_shape(vocabulary)) for has_shape in _SHAPE_PREDICATES]
    symbols = hashes & ~SHAPE_MASK | np.select(
        matches, range(len(_SHAPE_PREDICATES)), OTHER_SHAPE
    )
    text_idx = tokens.text_numbers
    token_symbols = np.where(
        _detect_repeats(text_idx << 32 | tokens.codes), STUTTER, symbols[tokens.codes]
    )

    offsets = tokens.bounds + 2 * np.arange(len(tokens.bounds))
    encoded = np.full(offsets[-1], END, np.int64)
    encoded[offsets[:-1]] = BEGIN
    encoded[np.arange(len(token_symbols)) + 2 * text_idx + 1] = token_symbols
    return encoded, offsets


def _detect_repeats(tokens: np.ndarray) -> np.ndarray:
    equals_lag1 = tokens[1:] == tokens[:-1]
    equals_lag2 = tokens[2:] == tokens[:-2]
    is_repeat = np.zeros(len(tokens), bool)
    is_repeat[2:] = equals_lag1[1:] & equals_lag1[:-1]
    is_repeat[4:] |= equals_lag2[2:] & equals_lag2[1:-1] & equals_lag2[:-2]
    return is_repeat
