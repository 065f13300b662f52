"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-ins."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from firstspin.llm.corpus import bind_once, select_texts


class QualityRule(NamedTuple):
    """Fails if its ``measure`` is below ``low`` or above ``high``, from ``min_words`` words on."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


# What rules can test: each measure is one count of a text, divided by another if one is named.
MEASURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

BASE_RULES = (
    QualityRule("too_short", "words", low=10),
    QualityRule("repeated_phrases", "repeat_word_share", high=0.2),
)
RULES = (
    QualityRule("odd_word_length", "word_length", low=2, high=14),
    QualityRule("many_symbols", "symbols_per_word", high=0.1),
    QualityRule("few_letters", "letter_share", low=0.6, min_words=30),
    QualityRule("shouting", "capital_share", high=0.4),
    QualityRule("few_stop_words", "stop_word_share", low=0.04, min_words=50),
    QualityRule("duplicate_lines", "duplicate_line_share", high=0.5),
    QualityRule("bullet_list", "bullet_line_share", high=0.9, min_words=50),
    QualityRule("teaser_lines", "ellipsis_line_share", high=0.3, min_words=50),
)

# The commonest function words of each language.
STOP_WORDS = {
    "en": (
        "a an and are as at be by for from have in is it not of on or that the this to was with"
    ).split(),
    "de": (
        "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu"
    ).split(),
    "es": "a al con de del el en es la las los no para por que se un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}

REPEAT_WINDOW = 5
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, Collection[str]] = STOP_WORDS,
) -> DataFrame:
    """Per row of ``docs``: counts of its text, the ``failed_rules``, and whether it is ``kept``.

    Words are split at ASCII white space, and lines at line feeds; lines without a word are ignored.
    ``n_dup_lines`` equal an earlier line. ``n_repeat_words`` stand in a run of five words that
    occurs more than once. ``base_failed`` tells whether one of ``BASE_RULES`` fails; these hold
    besides ``rules``. A measure exactly on a threshold passes, and so does an undefined one: a
    share of nothing, or that of stop words if ``lang`` is null, absent or has no list.

    A null or empty text counts 0 throughout and is too short. Null and repeated ids pass through.
    Texts of any length are read whole, and other columns not at all. No documents give no rows.
    """
    lang = col("lang") if "lang" in docs.columns else lit(None)
    counted = select_texts(docs, lang.cast("string").alias("lang")).select(
        "doc_id", inline(array(_counts(col("text"), col("lang"), stop_words)))
    )
    all_rules = (*BASE_RULES, *rules)
    failed = concat_ws(",", *(when(_fails_rule(rule), rule.name) for rule in all_rules))
    return counted.select(
        "doc_id",
        *_BASE_COUNT_COLUMNS,
        _fails_any_rule(BASE_RULES).alias("base_failed"),
        (~_fails_any_rule(all_rules)).alias("kept"),
        failed.alias("failed_rules"),
        *(name for name in counted.columns[1:] if name not in _BASE_COUNT_COLUMNS),
    )


def _fails_rule(rule: QualityRule) -> Column:
    count, whole = MEASURES[rule.measure]
    value = try_divide(count, whole) if whole else col(count)
    outside = (value < lit(rule.low)) | (value > lit(rule.high))
    return coalesce(outside, lit(False)) & (col("n_words") >= rule.min_words)


def _fails_any_rule(rules: Sequence[QualityRule]) -> Column:
    return array_contains(array(*map(_fails_rule, rules)), True)


def _counts(
    text: Column, lang: Column, stop_words: Mapping[str, Collection[str]]
) -> Column:
    def count_all(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        letters = parts["letters"]
        stop_word_counts = [
            when(lang == language, _count_matching_words(words, listed))
            for language, listed in stop_words.items()
        ]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_letters": length(letters),
            "n_capitals": length(regexp_replace(letters, r"\P{Lu}+", "")),
            "n_stop_words": coalesce(*stop_word_counts, lit(None)),
            "n_lines": size(lines),
            "n_bullet_lines": _count_matching_lines(lines, 1, r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": _count_matching_lines(lines, -8, r"(\.\.\.|…)\s*$"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, r"[^\p{L}\p{M}]+", "").alias("letters"),
    )
    return bind_once(parts, count_all)


def _count_matching_words(words: Column, listed: Collection[str]) -> Column:
    spellings = sorted({*listed, *(word.capitalize() for word in listed)})
    return size(F.filter(words, lambda word: word.isin(spellings)))


def _count_matching_lines(lines: Column, start: int, pattern: str) -> Column:
    """The lines that match within eight characters from ``start``, not counting outer spaces."""
    return size(
        F.filter(lines, lambda line: substring(trim(line), start, 8).rlike(pattern))
    )


def _count_repeat_words(words: Column) -> Column:
    """Hashes show cheaply that most texts repeat no window; the others are compared by words."""
    window_count = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), window_count - 1)

    def window(start: Column) -> list[Column]:
        return [words[start + shift] for shift in range(REPEAT_WINDOW)]

    def spelled(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(*window(start)))
    repeated_starts = bind_once(
        sort_array(transform(starts, spelled)), _repeated_window_starts
    )
    return (
        when(window_count < 2, 0)
        .when(size(array_distinct(hashes)) == window_count, 0)
        .otherwise(bind_once(sort_array(repeated_starts), _count_covered_words))
    )


def _repeated_window_starts(windows: Column) -> Column:
    def is_repeated(window: Column, place: Column) -> Column:
        before, after = (get(windows, place + step)["words"] for step in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    return F.filter(windows, is_repeated)["start"]


def _count_covered_words(starts: Column) -> Column:
    """The words inside windows with these ascending starts."""
    newly_covered = transform(
        starts,
        lambda start, place: least(start - get(starts, place - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(newly_covered, lit(0), lambda total, more: total + more)
