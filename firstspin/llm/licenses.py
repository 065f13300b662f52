"""Detect the licenses that documents declare through SPDX identifier tags or free-text notices.

A single Aho-Corasick automaton matches all phrases in one pass over a text's words, ignoring any
punctuation or line breaks between them.
"""

import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from firstspin.llm import license_expressions as expressions
from firstspin.llm.corpus import select_texts
from firstspin.llm.tasks import Columns, map_texts
from firstspin.llm.words import WORD_BYTES, as_bytes

# The most common notices and their labels. Match positions are also reported for these.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# All phrases that identify a license in free text, mapped to their labels.
NOTICES = {
    **BASE_NOTICES,
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "tous droits réservés": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
}
SPDX_TAG = "spdx license identifier"

_SCHEMA = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double, n_tags bigint, n_malformed_tags bigint"
)
# Lowercases A-Z and replaces non-word bytes with spaces, preserving byte offsets.
_NORMALIZATION_TABLE = bytes(
    byte if byte in WORD_BYTES else 0x20 for byte in range(256)
).lower()
_NORMALIZED_TAG_PATTERN = re.compile(
    f"(?<![^ ]){SPDX_TAG.replace(' ', ' +')}(?![^ ])".encode()
)
_TAG_SEPARATOR_PATTERN = re.compile(r"""[ \t:="']*""")
# Two nearby notices are alternatives if "or" separates them, except in a version clause ("or later").
_CHOICE_PATTERN = re.compile(r"\bor\b(?! (at your option )?(any )?(later|newer))")
_MAX_CHOICE_GAP_WORDS = 8


class _PhraseMatch(NamedTuple):
    """A matched phrase spanning word indices ``first`` (inclusive) to ``stop`` (exclusive)."""

    first: int
    stop: int
    phrase: str


class _ScanResult(NamedTuple):
    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: str
    labels: str
    score: float
    n_tags: int
    n_malformed_tags: int


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return the detected license families and a restriction score for each row of ``docs``.

    ``n_base`` counts ``BASE_NOTICES`` matches; ``first_word`` and ``last_word`` are the zero-based
    word indices where the first and last match start, or null if there are none. ``base_labels``
    and ``labels`` (which covers all notices and tags) are deduplicated, sorted and comma-separated.
    ``score`` ranges from 0 (no restriction found) to 1 (all rights reserved). A text's tags and
    notices are combined with AND, except for notices joined by "or". A malformed tag counts as an
    unknown license.

    A null or empty text has no words, empty labels and score 0. Null and duplicate ids pass through.
    Texts are never truncated, and other columns are not read. Empty input returns no rows.
    """
    return map_texts(select_texts(docs), _scan_block, _SCHEMA)


def _scan_block(block: pa.RecordBatch) -> Columns:
    results = [_scan_text(text) for text in as_bytes(block["text"])]
    return {"doc_id": block["doc_id"], **dict(zip(_ScanResult._fields, zip(*results)))}


def _scan_text(text: bytes) -> _ScanResult:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    matches = list(_find_phrases(words))
    notices = [match for match in matches if match.phrase != SPDX_TAG]
    base_notices = [match for match in notices if match.phrase in BASE_NOTICES]
    tags = (
        _extract_tag_expressions(text, normalized)
        if len(notices) < len(matches)
        else []
    )

    labels = {NOTICES[match.phrase] for match in notices}.union(
        *map(expressions.families, tags)
    )
    scores = (
        [expressions.score_restriction(_build_notice_expression(notices, words))]
        if notices
        else []
    )
    malformed_count = 0
    for tag in tags:
        try:
            scores.append(expressions.score_restriction(tag))
        except ValueError:
            malformed_count += 1
            labels.add(expressions.UNKNOWN)
            tag_families = {expressions.UNKNOWN, *expressions.families(tag)}
            scores += [
                expressions.RESTRICTION_SCORES[family] for family in tag_families
            ]
    return _ScanResult(
        n_words=len(words),
        n_base=len(base_notices),
        first_word=min((match.first for match in base_notices), default=None),
        last_word=max((match.first for match in base_notices), default=None),
        base_labels=",".join(
            sorted({BASE_NOTICES[match.phrase] for match in base_notices})
        ),
        labels=",".join(sorted(labels)),
        score=max(scores, default=0.0),
        n_tags=len(tags),
        n_malformed_tags=malformed_count,
    )


@cache
def _build_automaton() -> ahocorasick.Automaton:
    """Build a whole-word matcher for UTF-8 text decoded as Latin-1 (one character per byte)."""
    automaton = ahocorasick.Automaton()
    for phrase in (*NOTICES, SPDX_TAG):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    return automaton


def _find_phrases(words: list[bytes]) -> Iterator[_PhraseMatch]:
    padded_text = f" {b' '.join(words).decode('latin-1')} "
    previous_end, stop = 0, 0
    for match_end, phrase in _build_automaton().iter(padded_text):
        stop += padded_text.count(" ", previous_end, match_end)
        previous_end = match_end
        yield _PhraseMatch(stop - phrase.count(" ") - 1, stop, phrase)


def _extract_tag_expressions(text: bytes, normalized: bytes) -> list[list[str]]:
    """Tokenize the expression after each tag, using the raw text because punctuation matters."""
    decoded = text.decode("latin-1")
    return [
        expressions.tokenize_expression(
            decoded, _TAG_SEPARATOR_PATTERN.match(decoded, tag.end()).end()
        )
        for tag in _NORMALIZED_TAG_PATTERN.finditer(normalized)
    ]


def _build_notice_expression(
    notices: list[_PhraseMatch], words: list[bytes]
) -> list[str]:
    """Combine notices into one license expression, ignoring matches nested in longer ones."""
    outermost: list[_PhraseMatch] = []
    for notice in sorted(notices, key=lambda match: (match.first, -match.stop)):
        if not outermost or notice.stop > outermost[-1].stop:
            outermost.append(notice)
    tokens = ["(", NOTICES[outermost[0].phrase]]
    for previous, current in pairwise(outermost):
        gap_words = words[previous.stop : current.first]
        is_choice = len(gap_words) <= _MAX_CHOICE_GAP_WORDS and _CHOICE_PATTERN.search(
            b" ".join(gap_words).decode("latin-1")
        )
        tokens += ["or"] if is_choice else [")", "and", "("]
        tokens.append(NOTICES[current.phrase])
    return [*tokens, ")"]
