from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from firstspin.llm import queries
from firstspin.llm.corpus import read_labels
from firstspin.llm.kneser_ney import DEFAULT_DISCOUNTS, train_language_model
from firstspin.llm.parcels import ShardMessage, pack
from firstspin.llm.perplexity import perplexities
from firstspin.llm.quality_classifier import (
    PerplexityThresholds,
    classify_quality,
    text_fold,
)
from firstspin.llm.vocabulary import (
    BEGIN,
    END,
    SHAPE_MASK,
    OTHER_SHAPE,
    STUTTER,
    encode_text_symbols,
)
from firstspin.llm.words import stable_argsort
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, prose

TRUSTED = [(seed, prose(seed, 150), "en") for seed in range(60)]


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, sentences, order, size):
        raw_counts = Counter(
            tuple(symbols[max(0, stop - order) : stop])
            for symbols in sentences
            for stop in range(2, len(symbols) + 1)
        )
        self.size, self.followers, self.discounts, counts = (
            size,
            defaultdict(dict),
            {},
            Counter(),
        )
        for length in range(order, 0, -1):
            counts = Counter(ngram[1:] for ngram in counts)
            counts.update(
                {
                    ngram: count
                    for ngram, count in raw_counts.items()
                    if len(ngram) == length
                }
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, estimated = Counter(counts.values()), [0]
            if all(n[k] for k in range(1, 5)):
                y = n[1] / (n[1] + 2 * n[2])
                estimated = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[length] = [
                0,
                *(estimated if min(estimated) > 0 else DEFAULT_DISCOUNTS),
            ]

    def probability(self, context, symbol):
        backoff_prob = (
            self.probability(context[1:], symbol) if context else 1 / self.size
        )
        next_counts = self.followers.get(context)
        discounts = self.discounts[len(context) + 1]
        if not next_counts:
            return backoff_prob
        ngram_count = next_counts.get(symbol, 0)
        discount_mass = sum(discounts[min(count, 3)] for count in next_counts.values())
        return (
            ngram_count - discounts[min(ngram_count, 3)] + discount_mass * backoff_prob
        ) / sum(next_counts.values())


def test_encodes_distinct_symbols_and_shapes_and_masks_repetition():
    texts = pa.array(["so so été Été ÉTÉ 12 1aB!", "", "so so so so", "so"])
    symbols, offsets = encode_text_symbols(texts)
    so, *others = symbols[2:9].tolist()
    assert len({BEGIN, END, STUTTER, so, *others}) == 10
    assert [symbol & SHAPE_MASK for symbol in others] == list(range(OTHER_SHAPE + 1))
    assert [part.tolist() for part in np.split(symbols, offsets[1:-1])] == [
        [BEGIN, so, so, *others, END],
        [BEGIN, END],
        [BEGIN, so, so, STUTTER, STUTTER, END],
        [BEGIN, so, END],
    ]


def test_masks_repeated_word_with_punctuation_but_not_list_separators():
    assert [s == STUTTER for s in encode_symbols("So. So. So.")[1:-1]] == [
        False
    ] * 4 + [True] * 2
    assert STUTTER not in encode_symbols("one, two, three, four, five")


def test_large_vocabulary_retains_singleton_words_and_ngrams(make_docs):
    # Synthetic vocabulary.
    model = train_language_model(
        make_docs([(0, " ".join(f"w{n}" for n in range(40_000)))])
    )
    docs = make_docs([(1, "w7 w8 w9"), (2, "w9 w8 w7"), (3, "x7 x8 x9"), (4, "$ % &")])
    in_order, reordered, unseen, punctuation = (
        row[2] for row in collect_sorted_rows(perplexities(docs, model))
    )
    assert in_order < reordered < unseen < punctuation
    assert model.smoothing.symbols == 40_002


def encode_symbols(text):
    return encode_text_symbols(pa.array([text or ""]))[0].tolist()


class ReferenceScorer:
    """Score texts with the reference model, weighting out-of-vocabulary words by word shape."""

    def __init__(self, texts, order):
        sentences = [encode_symbols(text) for text in texts]
        self.order = order
        self.seen = Counter(symbol for symbols in sentences for symbol in symbols[1:])
        self.model = ReferenceKneserNeyModel(sentences, order, len(self.seen) + 1)
        self.shapes = Counter(range(OTHER_SHAPE + 1))
        self.shapes.update(
            symbol & SHAPE_MASK for symbol, n in self.seen.items() if n == 1
        )

    def probability(self, context, symbol):
        shape_weight = (
            1
            if symbol in self.seen
            else self.shapes[symbol & SHAPE_MASK] / self.shapes.total()
        )
        return shape_weight * self.model.probability(context, symbol)

    def log_perplexity(self, text):
        symbols = encode_symbols(text)
        log_likelihood = sum(
            log(
                self.probability(
                    tuple(symbols[max(0, pos - self.order + 1) : pos]), symbols[pos]
                )
            )
            - (symbols[pos] == STUTTER) * log(self.model.size)
            for pos in range(1, len(symbols))
        )
        return -log_likelihood / (len(symbols) - 1)


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_shard_message_round_trips_columns(columns):
    message = ShardMessage(
        0, 0, 0, 0, pack(*(np.array(column, np.int64) for column in columns))
    )
    assert [column.tolist() for column in message.columns()] == columns


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(2**62, 2**62 + 9)))
def test_stable_argsort_matches_numpy(numbers):
    values = np.array(numbers, np.int64)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()


@pytest.mark.parametrize("order", [1, 3, 4])
def test_perplexity_matches_reference_with_joined_or_local_weights(make_docs, order):
    train_rows = [*TRUSTED, (98, "Solo"), (99, None)]
    reference = ReferenceScorer([row[1] for row in train_rows], order)
    vocabulary = [*reference.seen, *encode_symbols("été Été ÉTÉ 12 1aB!")[1:-1]]
    context = tuple(encode_symbols(TRUSTED[0][1])[: order - 1])
    assert sum(
        reference.probability(context, symbol) for symbol in vocabulary
    ) == pytest.approx(1)

    rows = [
        *TRUSTED[:3],
        *((seed, prose(seed)) for seed in range(70, 80)),
        (80, ""),
        (81, "a a a"),
    ]
    rows.append((None, f"Solo Unheard {TRUSTED[0][1]}"))
    docs = make_docs(rows)
    train_df = make_docs(train_rows)
    all_joined = collect_sorted_rows(
        perplexities(docs, train_language_model(train_df, order, 0, 2000), passes=3)
    )
    mostly_local = collect_sorted_rows(
        perplexities(docs, train_language_model(train_df, order, 5000), passes=1)
    )
    assert all_joined == mostly_local
    assert {row[0]: row[1] for row in all_joined} == {
        row[0]: len(row[1].replace(".", " .").split()) + 1 for row in rows
    }
    expected = {row[0]: reference.log_perplexity(row[1]) for row in rows}
    assert {row[0]: row[2] for row in all_joined} == pytest.approx(expected, abs=1e-4)


def test_predictions_match_out_of_fold_reference_models(make_docs):
    # Intentionally garbled text with increasing amounts of noise.
    garbled = [(200 + n, f"{prose(n, 40)} {'X#9 ' * 4 * n}", "en") for n in range(20)]
    clean = [
        (seed, prose(seed), "en" if seed % 2 else None) for seed in range(100, 160)
    ]
    rows = TRUSTED + clean + garbled
    docs = make_docs(rows)
    folds = dict(collect_sorted_rows(docs, "doc_id", text_fold()))
    scorers = [
        ReferenceScorer([r[1] for r in TRUSTED if folds[r[0]] != f], 3) for f in (0, 1)
    ]
    log_perplexities = {
        row[0]: round(scorers[folds[row[0]]].log_perplexity(row[1]), 2) for row in rows
    }

    def is_within_threshold(doc_id, text, lang):
        baseline = np.quantile(
            [log_perplexities[row[0]] for row in rows if row[2] == lang], 0.6
        )
        return (
            log_perplexities[doc_id]
            <= baseline + log(8) + 8 / (len(encode_symbols(text)) - 1) ** 0.5
        )

    predictions = dict(
        collect_sorted_rows(
            classify_quality(docs, make_docs(TRUSTED)), "doc_id", "kept"
        )
    )
    assert predictions == {row[0]: is_within_threshold(*row) for row in rows}
    assert {predictions[row[0]] for row in garbled} == {True, False}


def test_garbled_and_blank_texts_are_rejected(make_docs):
    # Intentionally garbled text.
    garbled = [
        (500, "!! ".join(prose(1).upper().split()), "en"),
        (501, "buy " * 400, "en"),
    ]
    garbled.append((502, "".join(f"{word} " * 6 for word in prose(2).split()), "en"))
    clean = [(seed, prose(seed), "en") for seed in range(100, 220)]
    result = classify_quality(
        make_docs(TRUSTED + clean + garbled + EDGE_CASE_ROWS), make_docs(TRUSTED)
    )
    predictions = dict(collect_sorted_rows(result, "doc_id", "kept"))

    assert (
        result.count()
        == len(predictions)
        == 183 + len({doc_id for doc_id, _ in EDGE_CASE_ROWS})
    )
    assert all(predictions[row[0]] for row in TRUSTED + clean)
    assert [predictions[doc_id] for doc_id in (500, 501, 502, 9001, 9002, 9003)] == [
        False
    ] * 6
    assert predictions[9004] and None not in predictions.values()


def test_trusted_texts_and_their_near_duplicates_are_kept(make_docs):
    # Synthetic texts with disjoint vocabularies.
    rows = [(n, " ".join(f"w{n}x{pos}" for pos in range(3000))) for n in range(10)]
    docs = make_docs([*rows, (10, f"{rows[0][1]} more")])
    assert (
        collect_sorted_rows(classify_quality(docs, make_docs(rows[:2])), "kept")
        == [(True,)] * 11
    )


def test_quantile_is_computed_per_language(make_docs):
    english_rows = [(seed, prose(seed), "en") for seed in range(100, 121)]
    other_lang_rows = [(seed, prose(seed)[::-1], "xx") for seed in range(200, 221)]
    result = classify_quality(
        make_docs(english_rows + other_lang_rows),
        make_docs(TRUSTED),
        PerplexityThresholds(0.5, 1, 0),
    )
    for _, rows in result.toPandas().groupby("lang"):
        log_perplexity = np.log(rows.perplexity).round(2)
        assert (
            rows.kept.tolist() == (log_perplexity <= log_perplexity.median()).tolist()
        )


def test_classifies_held_out_half_of_sample_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = queries.read_documents(spark, folder)
    labels = read_labels(spark, folder)
    result = classify_quality(
        docs, queries.filter_high_quality(docs, labels.where("doc_id % 2 = 0"))
    )
    holdout = result.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert holdout[holdout.quality == 1].kept.mean() >= 0.98
    assert holdout[holdout.quality == 0].kept.mean() <= 0.05


@pytest.mark.parametrize("percent", [10, 34, 68])
def test_thresholds_are_robust_to_trusted_fraction(spark, data_dir, percent):
    folder = f"{data_dir}/sf0.1"
    docs = queries.read_documents(spark, folder).join(
        read_labels(spark, folder), "doc_id"
    )
    high_quality_fraction = docs.selectExpr("avg(quality)").first()[0]
    is_trusted = (
        f"quality = 1 AND pmod(hash(doc_id), 100) < {percent / high_quality_fraction}"
    )
    result = classify_quality(docs, docs.where(is_trusted))
    holdout = result.join(docs.where(f"NOT ({is_trusted})"), "doc_id").groupBy(
        "quality"
    )
    retention_rates = dict(collect_sorted_rows(holdout.agg(expr("avg(int(kept))"))))
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.05
