import re
from collections import Counter
from random import Random

from firstspin.llm.quality_rules import QualityRule, apply_quality_rules
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, prose
from tests.plans import initial_plan


def base_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_counts_match_reference(make_docs):
    rng = Random(1)
    parts = ["a ", "a ", "a ", "b\n", "🙂 ", "#\t", "\r\n", "ab\xa0"]
    rows = [(n, "".join(rng.choices(parts, k=n))) for n in range(120)] + EDGE_CASE_ROWS
    filler = " ".join(map(str, range(40)))
    rows += [
        (200, f"v w x y z {filler} v w x y z"),
        (201, f"v w x y z {filler[2:]} v w x y z"),
    ]

    result = apply_quality_rules(make_docs(rows))
    expected = sorted((base_counts(*row) for row in rows), key=repr)
    assert collect_sorted_rows(result, *result.columns[:7]) == expected
    assert result.filter("base_failed AND kept").isEmpty()


def test_each_rule_rejects_only_targeted_text(make_docs):
    words = prose(1, 120).split()
    lines = [prose(seed, 12) for seed in range(10)]
    # Intentionally garbled texts, keyed by the rule each should fail.
    cases = {
        "": prose(1, 120),
        "too_short": "Too few words",
        "repeated_phrases": f"{prose(1)} {prose(1)}",
        "odd_word_length": " ".join(word * 20 for word in words[:20]),
        "many_symbols": " ".join(
            word + "#" * (pos % 5 == 0) for pos, word in enumerate(words)
        ),
        "few_letters": " ".join(f"{word} {pos:05}" for pos, word in enumerate(words)),
        "shouting": prose(1, 40).upper(),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "duplicate_lines": prose(1) + "\nMenu" * 4,
        "bullet_list": "\n".join(f"  - {line}" for line in lines),
        "teaser_lines": "\n".join(f"{line}.. " for line in lines),
    }
    docs = make_docs(
        [(doc_id, text, "en") for doc_id, text in enumerate(cases.values())]
    )
    result = apply_quality_rules(docs).orderBy("doc_id").collect()
    assert [(row.failed_rules, row.kept) for row in result] == [
        (name, not name) for name in cases
    ]


def test_custom_rules_replace_defaults(spark):
    docs = spark.createDataFrame(
        [(1, prose(1, 20).upper()), (2, prose(1, 21))], ["doc_id", "text"]
    )
    rules = [
        QualityRule("too_long", "words", high=20),
        QualityRule("unknowable", "stop_word_share", low=1),
    ]
    result = apply_quality_rules(docs, rules)
    assert collect_sorted_rows(result, "doc_id", "failed_rules") == [
        (1, ""),
        (2, "too_long"),
    ]


def test_filter_plan_tokenizes_once_without_python_udfs_or_shuffle(spark, make_corpus):
    docs = spark.read.parquet(f"{make_corpus(EDGE_CASE_ROWS)}/documents.parquet")
    plan = initial_plan(apply_quality_rules(docs).filter("kept"), "formatted")
    assert len(re.findall(r"regexp_extract_all\(text#\d+, \[\^", plan)) == 1
    assert not re.search("Python|Arrow|Exchange", plan)
