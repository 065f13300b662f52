"""Tests for spelling variant grouping, using synthetic words and misspellings."""

import re
from collections import Counter
from itertools import product
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from firstspin.llm.fm_index import LEFT, RIGHT, WordIndex
from firstspin.llm.spelling_variants import group_spelling_variants, extract_letter_runs
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS


def is_near(left, right):
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def find_variant_pairs(words, queries):
    index = WordIndex(words)
    return sorted(
        (queries[query_idx], index.words[word_idx])
        for exact_side in (LEFT, RIGHT)
        for batch in index.near_words(queries, exact_side)
        for query_idx, word_idx in zip(*batch)
    )


def brute_force_variants(rows):
    lowercased = ((text or "").encode().lower().decode() for _, text in rows)
    counts = Counter(
        run for text in lowercased for run in re.findall("[a-zÀ-ÿ]+", text)
    )
    vocabulary = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    neighbors = {
        word: [other for other in sorted(vocabulary) if is_near(word, other)]
        for word in vocabulary
    }
    top_neighbor = {
        word: max(candidates, key=vocabulary.get)
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in top_neighbor.items()
        if vocabulary[form] >= 10 * vocabulary[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    result = (
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            vocabulary.get(corrections.get(word)),
        )
        for word, n in vocabulary.items()
    )
    return sorted(result, key=repr)


def test_search_finds_each_pair_once_in_exhaustive_vocabulary():
    words = [
        "".join(letters)
        for length in range(8)
        for letters in product("aé", repeat=length)
    ]
    assert find_variant_pairs(words, words) == sorted(
        p for p in product(words, words) if is_near(*p)
    )


@given(
    st.sets(st.text("abc", max_size=6), min_size=1, max_size=40),
    st.lists(st.text("abz🙂", max_size=6), max_size=20),
)
def test_supports_out_of_vocabulary_queries(words, queries):
    expected = sorted(pair for pair in product(queries, words) if is_near(*pair))
    assert find_variant_pairs(words, queries) == expected


def test_word_containing_delimiter_raises():
    with pytest.raises(ValueError):
        WordIndex(["two\0words"])


@pytest.mark.parametrize("shard_characters", [1000, 500_000])
def test_variant_groups_match_brute_force(make_docs, shard_characters):
    rng = Random(1)
    shared_prefix_words = [
        "same" + "".join(rng.choices("abcé", k=4 + n % 2)) for n in range(500)
    ]
    random_words = ["".join(rng.choices("xÉ", k=rng.randint(6, 9))) for _ in range(300)]
    counts = {
        word: rng.choice([1, 2, 2, 3, 20, 30])
        for word in shared_prefix_words + random_words
    }
    chain = {
        "language": 2000,
        "lenguage": 200,
        "lenguag": 20,
        "lenguagx": 2,
        "languages": 201,
    }
    tied = {"coloured": 20, "colourer": 20, "coloure": 2, "y" * 3000: 20, "y" * 2999: 2}
    counts |= chain | tied
    texts = [f"{word.title()}, " + f"{word}1" * (n - 1) for word, n in counts.items()]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    letter_runs = extract_letter_runs(make_docs(rows)).selectExpr(
        "*", "0 AS n", "0 AS form", "0 AS shard"
    )
    result = collect_sorted_rows(
        group_spelling_variants(letter_runs, shard_characters=shard_characters)
    )
    assert result == brute_force_variants(rows)
    assert ("lenguag", "lenguage", "language", 20, 2, 200) in result
    assert ("coloure", "coloured", "coloured", 2, 2, 20) in result


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "solitary")]])
def test_returns_no_rows_without_repeated_words(make_docs, rows):
    result = group_spelling_variants(extract_letter_runs(make_docs(rows)))
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert result.isEmpty()
