from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from firstspin.llm import queries
from firstspin.llm.corpus import read_benchmark, read_documents
from firstspin.llm.lexical_search import (
    build_impact_index,
    read_impact_index,
    search_index,
    write_impact_index,
)
from firstspin.llm.nra import PostingLists, top_documents
from firstspin.llm.words import lengths_to_offsets
from firstspin.runtime import files
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, reference_tokenize, prose


def search_top_k(lists, weights, k, document_count):
    entries = [
        entry
        for postings in lists
        for entry in sorted(postings.items(), key=lambda e: -e[1])
    ]
    documents, impacts = np.array(entries).T
    offsets = lengths_to_offsets(np.array([len(postings) for postings in lists]))
    posting_lists = PostingLists(documents, impacts, offsets, document_count)
    return top_documents(posting_lists, np.arange(len(lists)), np.array(weights), k)


def brute_force_search(rows, items, k):
    docs = [
        (doc_id, Counter(reference_tokenize(text)))
        for doc_id, text in rows
        if reference_tokenize(text)
    ]
    doc_freq = Counter(term for _, terms in docs for term in terms)
    total_terms = sum(terms.total() for _, terms in docs)
    query_terms = defaultdict(list)
    ranked = []
    for item_id, text in set(items):
        query_terms[item_id] += reference_tokenize(text)

    def bm25_score(terms, query):
        length_norm = 75 + 25 * terms.total() * len(docs) // total_terms
        return sum(
            floor(1000 * log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + 12 * length_norm))
            for term in query
            if term in terms
        )

    for item_id, query in query_terms.items():
        scores = [(doc_id, bm25_score(terms, query)) for doc_id, terms in docs]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        ranked += [
            (item_id, rank, *hit) for rank, hit in enumerate(scores[:k], 1) if hit[1]
        ]
    return sorted(ranked, key=repr)


@given(
    st.lists(
        st.tuples(
            st.dictionaries(
                st.integers(0, 39), st.sampled_from([1, 2, 3, 50]), min_size=1
            ),
            st.integers(1, 3),
        ),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 6),
)
def test_top_k_matches_exact_scores_and_tie_order(weighted_lists, k):
    totals = Counter()
    for postings, weight in weighted_lists:
        totals.update(
            {document: weight * impact for document, impact in postings.items()}
        )
    top = search_top_k(*zip(*weighted_lists), k, 40)
    expected = sorted(totals.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
    assert list(zip(top.documents, top.scores)) == expected


def test_search_terminates_early_once_top_k_is_final():
    tail = dict.fromkeys(range(2, 10_000), 1)
    top = search_top_k(
        [{0: 90, 1: 80, **tail}, {1: 70, 0: 50, **tail}], [1, 1], 2, 10_000
    )
    assert (top.documents.tolist(), top.scores.tolist()) == ([1, 0], [150, 140])
    assert top.entries_read == 4


def test_scan_continues_only_in_lists_with_unresolved_top_documents():
    tail = dict.fromkeys(range(1, 10_000), 2)
    top = search_top_k([{0: 90, **tail}, {**tail, 0: 1}], [1, 1], 1, 10_000)
    assert (top.scores.tolist(), top.entries_read) == ([91], 10_001)


@pytest.mark.parametrize(
    "shard_bytes, block_terms, k", [(2000, 1500, 3), (1 << 20, 10**6, 20)]
)
def test_ranking_matches_brute_force(spark, make_corpus, shard_bytes, block_terms, k):
    duplicates = [
        (doc_id, "a crowd of equal texts") for doc_id in [None, *range(700, 670, -1)]
    ]
    rows = [
        *((n, prose(n, 10 + 3 * n)) for n in range(80)),
        *duplicates,
        *EDGE_CASE_ROWS,
    ]
    items = [
        *((n, prose(n, 12)) for n in range(8)),
        (10, "CROWD crowd"),
        (11, "unheard"),
    ]
    items += EDGE_CASE_ROWS
    folder = make_corpus(rows, benchmark=items)

    index = build_impact_index(read_documents(spark, folder), shard_bytes)
    benchmark_df = read_benchmark(spark, folder).selectExpr(
        "*", "1 AS item", "2 AS term", "3 AS doc_id"
    )
    result = search_index(index, benchmark_df, k, block_terms)
    assert result.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result) == brute_force_search(rows, items, k)


@pytest.mark.parametrize(
    "rows", [[*enumerate(map(prose, range(30))), *EDGE_CASE_ROWS], []]
)
def test_saved_index_is_searchable_without_source_texts(
    spark, make_corpus, make_docs, tmp_path, rows
):
    items = [(n, prose(n, 12)) for n in range(4)]
    index_path = str(tmp_path / "[an] index")
    write_impact_index(make_docs(rows), index_path, shard_bytes=4000)
    with pytest.raises(AnalysisException, match="already exists"):
        write_impact_index(make_docs([(1, "another corpus")]), index_path)

    new_session = spark.newSession()
    benchmark_df = read_benchmark(new_session, make_corpus([], benchmark=items))
    result = search_index(read_impact_index(new_session, index_path), benchmark_df, k=5)
    assert collect_sorted_rows(result) == brute_force_search(rows, items, 5)


def test_reading_incomplete_index_raises(spark, make_docs, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "publish_text")
        write_impact_index(make_docs([(1, "word")]), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no finished index"):
        read_impact_index(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "word")]),
        ([(1, None), (2, "?")], [(1, "word")]),
        ([(1, "word")], []),
        ([(n, "word") for n in range(600)], [(1, "word")]),
    ],
    ids=["no documents", "no terms", "no items", "a term of no weight"],
)
def test_search_without_scored_matches_returns_no_rows(spark, make_corpus, rows, items):
    assert queries.benchmark_search(spark, make_corpus(rows, benchmark=items)).isEmpty()
