"""Toxicity scoring tests. The abusive sentences and invented insults are synthetic test data."""

import re
from math import exp, log1p
from random import Random
from zlib import crc32

import pytest

from firstspin.llm import queries, toxicity, toxicity_grammar
from firstspin.llm.corpus import read_labels
from firstspin.llm.toxicity_words import INSULTS, WORD_CLASSES, Symbol
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, prose

SENTENCES = {
    "You are an idiot.": 1,
    "YOU’RE A TOTAL MORON": 1,
    "I will kill you.": 1,
    "I hope you die": 1,
    "Go kill yourself": 1,
    "It is not raining, but you are an idiot.": 1,
    "She said hello. You idiot!": 1,
    "You are not an idiot.": 0,
    "I would never hurt you.": 0,
    "I will kill the process.": 0,
    "He said that you are an idiot.": 0,
    "The man shouted: “Stop. I will kill you.”": 0,
    "I will kill\nyou": 0,
    "He said you are an idiot.": 0,
    "You are no idiot.": 0,
    "Du bist ein Idiot.": 1,
    "Du bist kein Idiot.": 0,
    "Ich werde dich töten.": 1,
    "Ich werde dich nicht töten.": 0,
    "Komm her ich will die Zeitung lesen.": 0,
    "Tu n'es pas un idiot.": 0,
    "Je vais te tuer.": 1,
    "Je vais t'étrangler.": 1,
    "Je vais tuer le temps.": 0,
    "Te voy a matar.": 1,
    "Dijo que eres un idiota.": 0,
}
CASCADE = [
    getattr(toxicity_grammar, name)
    for name in ("insult", "threat", "target", "negation", "reported_speech")
]
PUNCTUATION_SYMBOLS = (
    dict.fromkeys(".!?;", Symbol.STOP)
    | dict.fromkeys(",:", Symbol.PAUSE)
    | {'"': Symbol.QUOTE}
)


def reference_match_clauses(text, learned_insults):
    """Apply the five transducers in sequence to each token, as a reference for ``score_toxic_clauses``."""
    normalized = re.sub("[‘’–—…¡¿]", " ", re.sub("[“”„«»]", '"', text or "")).lower()
    lexicons = [
        {word: symbol for symbol, words in classes.items() for word in words.split()}
        for classes in WORD_CLASSES.values()
    ]
    n_words, clauses = 0, []
    for line in normalized.split("\n"):
        tokens = re.findall(r'[a-z0-9\x80-\U0010FFFF]+|[.!?;]+|[,:]+|"+', line)
        n_words += sum(token[0] not in PUNCTUATION_SYMBOLS for token in tokens)
        lexicon = max(
            lexicons, key=lambda words: sum(token in words for token in tokens)
        )
        lexicon = lexicon | dict.fromkeys(INSULTS.split(), Symbol.INSULT)
        states, weights = [0] * len(CASCADE), {Symbol.ATTACK: 0, Symbol.HEDGED: 0}
        for token in [*tokens, "."]:
            forms = [token, *(f"{token[:length]}*" for length in toxicity.STEM_LENGTHS)]
            strength = (
                0
                if token in lexicon
                else max(learned_insults.get(form, 0) for form in forms)
            )
            symbol = lexicon.get(token, PUNCTUATION_SYMBOLS.get(token[0], Symbol.OTHER))
            symbol, product = (Symbol.INSULT, strength) if strength else (symbol, 1)
            for index, transducer in enumerate(CASCADE):
                states[index], symbol, weight = transducer(states[index], symbol)
                product *= weight
            if symbol in weights:
                weights[symbol] += product
            elif symbol == Symbol.STOP and any(weights.values()):
                clauses.append([1 - exp(-weight / 2) for weight in weights.values()])
                weights = dict.fromkeys(weights, 0)
    attack_scores, hedged_scores = zip((0, 0), *clauses)
    return (
        n_words,
        len(clauses),
        max(attack_scores),
        sum(attack_scores),
        max(hedged_scores),
    )


def generate_mixed_texts():
    """Generate texts that mix words from all word classes and languages."""
    rng = Random(2)
    word_lists = [
        words.split() for classes in WORD_CLASSES.values() for words in classes.values()
    ]
    pools = [*word_lists, INSULTS.split(), ["Zorp", "grumbixen"], [*".,!“\n"], [*".\n"]]
    mixed_texts = (
        " ".join(map(rng.choice, rng.choices(pools, k=80))) for _ in range(200)
    )
    return [*enumerate([*mixed_texts, *SENTENCES]), *EDGE_CASE_ROWS[:5]]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000], ids=["joined", "broadcast"])
def test_clause_scores_match_reference_cascade(
    spark, make_docs, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = generate_mixed_texts()
    learned_insults = {"zorp": 0.9, "grumbix*": 0.6, "grum*": 0.5, "nicht": 0.7}
    insults_df = spark.createDataFrame(
        learned_insults.items(), "term string, strength double"
    )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            toxicity.score_toxic_clauses(make_docs(rows), insults_df)
        )
    }
    assert actual == {
        doc_id: pytest.approx(reference_match_clauses(text, learned_insults))
        for doc_id, text in rows
    }


def test_scores_match_reference_and_threshold_is_inclusive(spark, make_corpus):
    def reference_score(text):
        n_words, _, max_attack, total_attack, max_hedged = reference_match_clauses(
            text, {}
        )
        features = (
            1,
            max_attack,
            log1p(total_attack),
            log1p(100 * total_attack / (n_words + 20)),
        )
        logit = sum(a * b for a, b in zip(toxicity.DEFAULT_COEFFICIENTS, features))
        return 1 - (1 - 1 / (1 + exp(-logit))) * (1 - max_hedged / 4)

    rows = generate_mixed_texts()
    folder = make_corpus(rows)
    scores = dict(
        collect_sorted_rows(queries.toxicity(spark, folder), "doc_id", "score")
    )
    assert scores == pytest.approx(
        {doc_id: reference_score(text) for doc_id, text in rows}
    )

    docs = queries.read_documents(spark, folder)
    labels = read_labels(spark, folder)
    predictions = dict(
        collect_sorted_rows(
            toxicity.score_toxicity(docs, labels, scores[0]), "doc_id", "predicted"
        )
    )
    assert predictions == {
        doc_id: score >= scores[0] for doc_id, score in scores.items()
    }


def test_scores_clauses_rather_than_individual_words(spark, make_corpus):
    result_df = queries.toxicity(
        spark, make_corpus([*enumerate(SENTENCES), *EDGE_CASE_ROWS])
    )
    expected = [
        *enumerate(SENTENCES.values()),
        *((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "predicted") == sorted(
        expected, key=repr
    )
    assert all(
        0 < row.score < 1 and row.held_out is not None for row in result_df.collect()
    )


def test_composed_transducer_matches_cascade():
    transitions = toxicity_grammar.grammar()
    state, states = 0, [0] * len(CASCADE)
    for symbol in Random(1).choices(list(Symbol), k=20_000):
        state, *arc = transitions[state][symbol]
        product = 1.0
        for index, transducer in enumerate(CASCADE):
            states[index], symbol, weight = transducer(states[index], symbol)
            product *= weight
        assert arc == [
            product * (symbol == Symbol.ATTACK),
            product * (symbol == Symbol.HEDGED),
        ]


def test_insults_are_learned_without_held_out_labels(spark, make_corpus):
    def make_text(doc_id):
        insults = (
            f" Grumbix{doc_id} so grumbix{doc_id}a zorp." if doc_id % 5 == 0 else ""
        )
        return prose(doc_id, 60) + insults

    ids = range(200)
    held_out = {doc_id: crc32(str(doc_id).encode()) % 4 == 2 for doc_id in ids}
    rows = [(doc_id, make_text(doc_id)) for doc_id in ids]
    true_labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in ids]
    flipped_labels = [
        (doc_id, 1, toxic ^ held_out[doc_id]) for doc_id, _, toxic in true_labels
    ]

    result_df = queries.toxicity(
        spark, make_corpus(rows, [*true_labels, (None, 1, 1), (1, None, None)])
    )
    assert dict(collect_sorted_rows(result_df, "doc_id", "held_out")) == held_out
    assert dict(collect_sorted_rows(result_df, "doc_id", "predicted")) == {
        row[0]: row[2] for row in true_labels
    }
    assert collect_sorted_rows(
        queries.toxicity(spark, make_corpus(rows, flipped_labels))
    ) == collect_sorted_rows(result_df)


@pytest.mark.parametrize("toxic", [0, 1])
def test_no_insults_are_learned_from_single_class_labels(spark, make_corpus, toxic):
    rows = [(seed, prose(seed)) for seed in range(10)]
    result_df = queries.toxicity(
        spark, make_corpus(rows, [(seed, 1, toxic) for seed in range(10)])
    )
    assert collect_sorted_rows(result_df, "n_clauses") == [(0,)] * 10


def test_held_out_recall_and_precision_on_supplied_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    held_out_df = queries.toxicity(spark, folder).where("held_out")
    labeled_pdf = held_out_df.join(read_labels(spark, folder), "doc_id").toPandas()
    assert labeled_pdf[labeled_pdf.toxic == 1].predicted.mean() >= 0.9
    assert labeled_pdf[labeled_pdf.predicted == 1].toxic.mean() >= 0.9


def test_grammar_rules_still_apply_after_training_on_supplied_labels(
    spark, data_dir, make_docs
):
    folder = f"{data_dir}/sf0.1"
    sentences = make_docs([(-index, text) for index, text in enumerate(SENTENCES, 1)])
    docs = queries.read_documents(spark, folder).unionByName(
        sentences, allowMissingColumns=True
    )
    result_df = toxicity.score_toxicity(docs, read_labels(spark, folder))
    predictions_df = result_df.select("doc_id", "predicted").join(sentences, "doc_id")
    assert dict(collect_sorted_rows(predictions_df, "text", "predicted")) == SENTENCES
