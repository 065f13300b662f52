"""Score document toxicity by detecting abusive clauses.

A fixed grammar parses each line in its dominant language. Labelled documents are used to learn
additional insults, in any language, and to calibrate clause scores into a document probability.
Negated and reported attacks are excluded from calibration, so labels cannot undo their discount.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    explode,
    inline,
    lit,
    log1p,
    octet_length,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from firstspin.llm.corpus import select_texts, text_or_empty
from firstspin.llm.tasks import Columns, map_texts
from firstspin.llm.toxicity_grammar import TRIGGERS, score_clauses
from firstspin.llm.toxicity_words import INSULTS, WORD_CLASSES, Symbol
from firstspin.llm.words import (
    WORD_BYTES,
    TokenizedTexts,
    build_byte_kind_table,
    flatten_utf8,
    translate_bytes,
    split_words,
    segment_sums,
)
from firstspin.operators.joins import prefiltered_join, skew_join
from firstspin.runtime.staging import Staged, stage, staged_result

THRESHOLD = 0.3
# A term that ends in "*" is a stem, which matches every word with that prefix.
STEM_LENGTHS = range(4, 8)
# Log-odds weights used without labels: the intercept, then a coefficient for each of ``_features``.
DEFAULT_COEFFICIENTS = (-4.0, 4.0, 1.0, 1.5)
# Hedged attacks raise a score by less than this fraction of ``1 - score``.
HEDGED_SHARE = 0.25
# Learned lexicons up to this size are broadcast. Larger ones are joined to the texts.
MAX_BROADCAST_BYTES = 4 << 20

_MIN_STRENGTH = 0.5
_MIN_STEM_FORMS = 3
_MIN_CREDIT = 0.75
_PRIOR_WEIGHT = 0.3

_MARKS = {
    b"\n": Symbol.STOP,
    b".!?;": Symbol.STOP,
    b",:": Symbol.PAUSE,
    b'"': Symbol.QUOTE,
}
_TOKEN_KINDS = build_byte_kind_table(WORD_BYTES, *_MARKS)
_WORD_KIND, _LINE_BREAK_KIND = 1, 2
_SYMBOL_OF_KIND = np.array([Symbol.OTHER, Symbol.OTHER, *_MARKS.values()])
_CLASSES = [
    {word: symbol for symbol, words in classes.items() for word in words.split()}
    | dict.fromkeys(INSULTS.split(), Symbol.INSULT)
    for classes in WORD_CLASSES.values()
]
_LISTED_WORDS = sorted(set().union(*_CLASSES))
# Symbol lookup by language and word, with a last column for unlisted words. -1 means no symbol.
_LISTED_SYMBOLS = np.array(
    [[vocab.get(w, -1) for w in [*_LISTED_WORDS, ""]] for vocab in _CLASSES]
)
_CLAUSES = (
    "doc_id bigint, n_words bigint, n_clauses bigint, worst_clause double, evidence double, "
    "worst_hedged double"
)


@staged_result
def score_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``score`` from 0 to 1, binary ``predicted`` label and clause metrics.

    ``labels`` marks ids as ``toxic`` 0 or 1. Rows with a null label or id are ignored, and
    conflicting labels resolve to 1. Labels are used only for training: given the model, a score
    depends only on the text. Without labels the built-in words and ``DEFAULT_COEFFICIENTS`` apply.

    The threshold is inclusive. Texts are never truncated, and a null or empty text scores the same
    as one with no matching clause. Null and duplicate ids are preserved, and other columns are not
    read. Empty input returns no rows.
    """
    valid_df = labels.select("doc_id", col("toxic").cast("int")).dropna()
    doc_labels = Staged(
        valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), rate=avg("toxic")
    )
    examples = prefiltered_join(select_texts(docs), doc_labels, "doc_id")
    insults = learn_toxic_terms(examples, doc_labels.metrics["rate"] or 0.0)
    clauses = stage(score_toxic_clauses(docs, insults))

    intercept, *coefs = _fit_logistic_weights(clauses.join(doc_labels.frame, "doc_id"))
    logit = sum(
        (coef * feature for coef, feature in zip(coefs, _features())), lit(intercept)
    )
    score = 1 - (1 - HEDGED_SHARE * col("worst_hedged")) / (1 + exp(logit))
    predicted = (score >= threshold).cast("int")
    return clauses.select(
        "doc_id",
        score.alias("score"),
        predicted.alias("predicted"),
        *clauses.columns[1:],
    )


def score_toxic_clauses(docs: DataFrame, insults: DataFrame) -> DataFrame:
    """Aggregate each document's clause scores as ``n_clauses``, ``worst_clause`` and ``evidence``.

    These are the count, maximum and sum. Negated and reported attacks are scored only in
    ``worst_hedged``. ``insults`` extends the built-in lexicon and may be of any size. It has one
    row per lower-case ``term``, with a ``strength`` of at most 1.
    """
    lexicon = Staged(
        insults.select("term", "strength"), size=F.sum(octet_length("term") + 16)
    )
    if (lexicon.metrics["size"] or 0) <= MAX_BROADCAST_BYTES:
        lexicon_arrays = [
            column.combine_chunks() for column in lexicon.frame.toArrow().columns
        ]
        broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon_arrays)
        return map_texts(
            select_texts(docs),
            lambda block: _score_block(block, *broadcast_lexicon.value),
            _CLAUSES,
        )
    hashed_docs = select_texts(docs, xxhash64(text_or_empty()).alias("text_hash"))
    doc_terms = map_texts(
        hashed_docs, _extract_distinct_words, "text_hash bigint, word string"
    ).withColumn("term", _explode_terms())
    matches = skew_join(doc_terms, lexicon.frame, "term").groupBy("text_hash")
    matches = matches.agg(collect_set(struct("term", "strength")).alias("insults"))
    return map_texts(
        skew_join(hashed_docs, matches, "text_hash", "left"),
        lambda block: _score_block(block, *block["insults"].flatten().flatten()),
        _CLAUSES,
    )


def learn_toxic_terms(examples: DataFrame, toxic_rate: float) -> DataFrame:
    """Return the ``term`` and ``strength`` of each word and stem that predicts the ``toxic`` label.

    Strength is a term's smoothed toxic rate, rescaled so that the base ``toxic_rate`` maps to 0.
    Rare words can look strong merely by co-occurring with insults. To filter them out, each toxic
    document splits one unit of credit among its candidate terms in proportion to their support, and
    a term must total ``_MIN_CREDIT``. Documents with identical candidate sets are deduplicated.
    """
    occurrences = stage(
        map_texts(
            examples, _count_words_by_label, "word string, doc_id bigint, clean bigint"
        )
    )
    word_counts = occurrences.groupBy("word").agg(
        count("doc_id").alias("toxic"), F.sum("clean").alias("clean")
    )
    by_term = word_counts.withColumn("term", _explode_terms()).groupBy("term")
    smoothed_rate = F.sum("toxic") / (F.sum("toxic") + F.sum("clean") + 1)
    candidates = stage(
        by_term.agg(
            F.sum("toxic").alias("support"),
            try_divide(smoothed_rate - toxic_rate, lit(1 - toxic_rate)).alias(
                "strength"
            ),
            count_if(col("toxic") > 0).alias("forms"),
        )
        .filter(col("strength") >= _MIN_STRENGTH)
        .filter(~col("term").endswith("*") | (col("forms") >= _MIN_STEM_FORMS))
    )
    toxic_doc_terms = occurrences.filter("doc_id IS NOT NULL").select(
        "doc_id", _explode_terms().alias("term")
    )
    sorted_terms = sort_array(collect_set(struct("term", "strength", "support")))
    term_sets = (
        skew_join(toxic_doc_terms, candidates, "term")
        .groupBy("doc_id")
        .agg(sorted_terms.alias("terms"))
    )
    distinct_sets = term_sets.select("terms").distinct()
    exploded_terms = distinct_sets.select(
        xxhash64("terms").alias("case"), inline("terms")
    )
    credit = col("support") / F.sum("support").over(Window.partitionBy("case"))
    selected_terms = (
        exploded_terms.withColumn("credit", credit)
        .groupBy("term", "strength")
        .agg(F.round(F.sum("credit"), 6).alias("credit"))
        .filter(col("credit") >= _MIN_CREDIT)
    )
    return selected_terms.select("term", "strength")


def _explode_terms() -> Column:
    """Explode ``word`` into one row for itself and one for each of its stems."""
    stems = [
        when(F.length("word") >= length, concat(substring("word", 1, length), lit("*")))
        for length in STEM_LENGTHS
    ]
    return explode(array_compact(array("word", *stems)))


def _features() -> list[Column]:
    """Return the maximum clause score, the log-scaled total, and the log-scaled density."""
    density = 100 * col("evidence") / (col("n_words") + 20)
    return [col("worst_clause"), log1p("evidence"), log1p(density)]


def _fit_logistic_weights(labelled_df: DataFrame) -> list[float]:
    """Fit a logistic regression on binned features, L2-regularized towards the default weights."""
    binned_cols = [
        F.round(feature, 1).alias(f"x{i}") for i, feature in enumerate(_features())
    ]
    bin_counts = sorted(
        labelled_df.groupBy(*binned_cols).agg(count("*"), F.sum("toxic")).collect()
    )
    prior = np.array(DEFAULT_COEFFICIENTS)
    matrix = np.array([(1, *row) for row in bin_counts], float).reshape(
        -1, len(prior) + 2
    )
    features = matrix[:, :-2]
    n_docs = matrix[:, -2]
    n_toxic = matrix[:, -1]

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        delta = weights - prior
        return (
            n_docs @ np.logaddexp(0, logits)
            - n_toxic @ logits
            + _PRIOR_WEIGHT * delta @ delta / 2
        )

    weights = prior
    while True:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (n_docs * probs - n_toxic) + _PRIOR_WEIGHT * (
            weights - prior
        )
        hessian = features.T * (n_docs * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _PRIOR_WEIGHT * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-9:
            return weights.tolist()
        weights = weights - step


def _tokenize(strings: pa.Array) -> TokenizedTexts:
    """Split texts into lower-case words and the punctuation tokens used by the grammar."""
    ascii_quoted = pc.replace_substring_regex(strings, "[“”„«»]", '"')
    normalized = pc.replace_substring_regex(ascii_quoted, "[‘’–—…¡¿]", " ")
    return split_words(pc.utf8_lower(normalized), _TOKEN_KINDS)


def _get_token_kinds(tokens: TokenizedTexts) -> np.ndarray:
    data, offsets = flatten_utf8(tokens.vocabulary)
    return translate_bytes(_TOKEN_KINDS, data[offsets[:-1]])


def _distinct_text_token_pairs(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(tokens.text_numbers << 32 | tokens.codes)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)


def _extract_distinct_words(block: pa.RecordBatch) -> Columns:
    tokens = _tokenize(block["text"])
    text_idx, codes = _distinct_text_token_pairs(tokens)
    return {
        "text_hash": block["text_hash"].take(text_idx),
        "word": tokens.vocabulary.take(codes),
    }


def _count_words_by_label(block: pa.RecordBatch) -> Columns:
    """Emit a row per (word, toxic document) pair, and one per word with its clean document count."""
    tokens = _tokenize(block["text"])
    text_idx, codes = _distinct_text_token_pairs(tokens)
    is_word = _get_token_kinds(tokens)[codes] == _WORD_KIND
    is_toxic = block["toxic"].to_numpy()[text_idx] > 0
    toxic_idx = np.flatnonzero(is_word & is_toxic)
    clean_codes, clean_counts = np.unique(
        codes[is_word & ~is_toxic], return_counts=True
    )
    doc_ids = block["doc_id"].take(text_idx[toxic_idx]), pa.nulls(
        len(clean_codes), pa.int64()
    )
    return {
        "word": tokens.vocabulary.take(np.concatenate([codes[toxic_idx], clean_codes])),
        "doc_id": pa.concat_arrays(doc_ids),
        "clean": np.concatenate([np.zeros_like(toxic_idx), clean_counts]),
    }


def _lookup_term_strengths(
    words: pa.Array, terms: pa.Array, strengths: pa.Array
) -> np.ndarray:
    """Return the maximum strength of each word and its stems, or 0 if none of them match."""
    wildcard, separator = (pa.scalar(text, pa.large_string()) for text in ("*", ""))
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
    forms = [
        words,
        *(pc.binary_join_element_wise(stem, wildcard, separator) for stem in stems),
    ]
    term_idx = pc.index_in(pa.concat_arrays(forms), terms.cast(pa.large_string()))
    return (
        strengths.take(term_idx)
        .fill_null(0)
        .to_numpy()
        .reshape(len(forms), -1)
        .max(axis=0)
    )


def _classify_tokens(
    tokens: TokenizedTexts,
    line_offsets: np.ndarray,
    terms: pa.Array,
    strengths: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the grammar symbol and strength of each token.

    Each line uses the language with the most lexicon matches. Ties go to the first language listed.
    """
    vocabulary = tokens.vocabulary.cast(pa.large_string())
    codes = tokens.codes
    word_idx = pc.index_in(
        vocabulary, pa.array(_LISTED_WORDS, pa.large_string())
    ).fill_null(-1)
    builtin_symbols = _LISTED_SYMBOLS[:, word_idx.to_numpy()]
    votes = [
        segment_sums(is_known[codes], line_offsets) for is_known in builtin_symbols >= 0
    ]
    language_idx = np.repeat(np.argmax(votes, axis=0), np.diff(line_offsets))

    learned_strengths = _lookup_term_strengths(vocabulary, terms, strengths)
    fallback_symbols = np.where(
        learned_strengths > 0, Symbol.INSULT, _SYMBOL_OF_KIND[_get_token_kinds(tokens)]
    )
    symbols = np.where(builtin_symbols >= 0, builtin_symbols, fallback_symbols)
    weights = np.where(
        (builtin_symbols < 0) & (learned_strengths > 0), learned_strengths, 1.0
    )
    return symbols[language_idx, codes], weights[language_idx, codes]


def _score_block(
    block: pa.RecordBatch, terms: pa.Array, strengths: pa.Array
) -> Columns:
    tokens = _tokenize(block["text"])
    kinds = _get_token_kinds(tokens)
    offsets = np.union1d(
        tokens.bounds, np.flatnonzero(kinds[tokens.codes] == _LINE_BREAK_KIND)
    )
    symbols, weights = _classify_tokens(tokens, offsets, terms, strengths)
    # The state machine resets on each line, so lines without a trigger can be skipped.
    trigger_idx = np.flatnonzero(np.isin(symbols, TRIGGERS))
    lines = np.unique(np.searchsorted(offsets, trigger_idx, "right") - 1)
    scores = [[] for _ in range(len(block))]
    for line, text_idx in zip(
        lines, np.searchsorted(tokens.bounds, offsets[lines], "right") - 1
    ):
        span = slice(offsets[line], offsets[line + 1])
        scores[text_idx] += score_clauses(
            symbols[span].tolist(), weights[span].tolist()
        )
    return {
        "doc_id": block["doc_id"],
        "n_words": tokens.totals(kinds == _WORD_KIND),
        "n_clauses": [len(clauses) for clauses in scores],
        "worst_clause": [
            max((direct for direct, _ in clauses), default=0.0) for clauses in scores
        ],
        "evidence": [sum((direct for direct, _ in clauses), 0.0) for clauses in scores],
        "worst_hedged": [
            max((hedged for _, hedged in clauses), default=0.0) for clauses in scores
        ],
    }
