"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them."""

import os
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from firstspin.llm.words import (
    lengths_to_offsets,
    build_byte_kind_table,
    split_at_boundaries,
    flatten_utf8,
    translate_bytes,
    concat_ranges,
)

# Columns named ``ids`` hold token ids as bytes of this type.
ID_TYPE = np.dtype("<u4")

_MEMORY_BYTES = 32 << 20
_WORDS_PER_CALL = 256

_BLANKS = build_byte_kind_table(b" \n")
# The bytes that come last but one in the UTF-8 form of a white space character beyond ASCII.
_WIDE_SPACE_BYTES = build_byte_kind_table(b"\x80\x81\x9a\xc2")


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that the variable ``TOKENIZER_DIR`` names."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Encodes texts without special tokens and ends each with ``end_id``.

    It carries the tokenizer's definition, so executors need not see the file. A byte-level BPE
    never joins a word to the white space after it. Such a tokenizer is therefore asked once for
    each distinct word, which is several times faster; any other is given the whole texts.
    """

    def __init__(self, tokenizer_path: str, end_id: int = 0):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = np.empty(0, ID_TYPE)
        self._known_bounds = lengths_to_offsets([])
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the bounds between them."""
        ids, bounds = (
            self._by_word(texts) if self._is_byte_level else self._by_text(texts)
        )
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_byte_level(self) -> bool:
        model = self._tokenizer.model
        splitter = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and isinstance(model, models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and all(model.token_to_id(byte) is not None for byte in splitter.alphabet())
            and not any(token.lstrip or token.rstrip for token in added)
            and all("!" <= letter <= "~" for token in added for letter in token.content)
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """How many bytes of text each id stands for."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(self.largest_id + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_utf8(texts)
        words = split_at_boundaries(
            data, bounds, _ends_word(data)[:-1] & _is_blank(data[1:])
        )
        known = self._recall(words.vocabulary)
        starts = self._known_bounds[known]
        lengths = self._known_bounds[known + 1] - starts
        ids = self._known_ids[concat_ranges(starts[words.codes], lengths[words.codes])]
        return ids, lengths_to_offsets(words.totals(lengths))

    def _recall(self, words: pa.Array) -> np.ndarray:
        """The place of each distinct word among the known ones, which it joins if it is new."""
        memory = self._known_words, self._known_ids, self._known_bounds
        if sum(part.nbytes for part in memory) > _MEMORY_BYTES:
            self._forget_newer_half()
        asked = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        found = np.flatnonzero(asked >= 0)
        places = np.full(len(words), -1)
        places[asked[found]] = found

        data, bounds = flatten_utf8(words)
        is_inner = _is_blank(data[bounds[:-1]]) & _ends_word(data)[bounds[1:] - 1]
        inner, outer = (
            np.flatnonzero((places < 0) & kind) for kind in (is_inner, ~is_inner)
        )
        new = np.concatenate([inner, outer])
        places[new] = len(self._known_words) + np.arange(len(new))
        self._learn(words.take(new), len(inner))
        return places

    def _learn(self, words: pa.Array, inner: int) -> None:
        """The first words are from inside texts, and keep their tokens if strung together."""
        data, bounds = flatten_utf8(words)
        calls = pairwise([*bounds[:inner:_WORDS_PER_CALL], *bounds[inner:]])
        encoded = (
            self._ids(data[start:stop].tobytes().decode()) for start, stop in calls
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        stops = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds[1:])
        self._known_words = pa.concat_arrays([self._known_words, words])
        self._known_bounds = np.concatenate(
            [self._known_bounds, len(self._known_ids) + stops]
        )
        self._known_ids = np.concatenate([self._known_ids, ids])

    def _forget_newer_half(self) -> None:
        """Common words turn up early, so the older half is the one worth keeping."""
        half = len(self._known_words) // 2
        self._known_words = self._known_words[:half]
        self._known_bounds = self._known_bounds[: half + 1]
        self._known_ids = self._known_ids[: self._known_bounds[-1]]


def _is_blank(data: np.ndarray) -> np.ndarray:
    return translate_bytes(_BLANKS, data) != 0


def _ends_word(data: np.ndarray) -> np.ndarray:
    """For the last byte of a character, whether that character is certainly no white space."""
    is_solid = data > 0x20
    is_solid[1:] &= (data[1:] < 0x80) | (
        translate_bytes(_WIDE_SPACE_BYTES, data[:-1]) == 0
    )
    return is_solid
