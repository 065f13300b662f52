from math import inf

from tokenizers import Tokenizer, models

from firstspin.llm.encoding import tokenizer_file
from firstspin.llm.queries import SENTENCEPIECE_FILE
from firstspin.llm.token_counts import (
    FALLBACK_PENALTY,
    PrefixTrie,
    UnigramModel,
    count_tokens,
    sentencepiece_vocabulary,
)
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, prose

PIECES = {
    " ": -2,
    " a": -3,
    "a": -2,
    "b": -2,
    "ab": -4,
    "ba": -3,
    "aba": -5,
    "b a": -1,
    "é": -6,
}


def reference_viterbi(text: str) -> tuple[int, float]:
    """Run the Viterbi algorithm on the full text, without pre-tokenization or prefix caching."""
    fallback = {
        bytes([byte]): min(PIECES.values()) - FALLBACK_PENALTY for byte in range(256)
    }
    pieces = fallback | {piece.encode(): log_prob for piece, log_prob in PIECES.items()}
    data = f" {text}".encode() if text else b""
    best = [(0, 0)]
    for stop in range(1, len(data) + 1):
        best.append(
            min(
                (
                    best[start][0] - pieces.get(data[start:stop], -inf),
                    best[start][1] + 1,
                )
                for start in range(max(0, stop - 3), stop)
            )
        )
    return best[-1][1], float(-best[-1][0])


def test_counts_match_reference_viterbi(make_docs):
    rows = [(1, "ab"), (2, "ababab ab abé b a"), (3, "b ab  aba"), *EDGE_CASE_ROWS]
    result_df = count_tokens(make_docs(rows), UnigramModel(PIECES))
    expected = [(doc_id, *reference_viterbi(text)) for doc_id, text in rows]
    assert collect_sorted_rows(
        result_df, "doc_id", "n_tokens", "log_probability"
    ) == sorted(expected, key=repr)


def test_counts_match_unigram_tokenizer(make_docs):
    vocabulary = sentencepiece_vocabulary(tokenizer_file(SENTENCEPIECE_FILE))
    tokenizer = Tokenizer(models.Unigram(list(vocabulary.items())))
    rows = [(seed, prose(seed, 200)) for seed in range(30)]
    result_df = count_tokens(make_docs(rows), UnigramModel(vocabulary))
    assert dict(collect_sorted_rows(result_df, "doc_id", "n_tokens")) == {
        doc_id: len(tokenizer.encode(f" {text}").ids) for doc_id, text in rows
    }


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(UnigramModel(PIECES))
    assert [trie.insert(word)[1] for word in (b"abab", b"aba", b"abb", b"abab")] == [
        2,
        1,
        2,
        2,
    ]
    assert len(trie.forward) == len(["", "a", "ab", "aba", "abab", "abb"])


def test_counts_are_independent_of_trie_size_limit(session_with, make_corpus):
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [*((seed, prose(seed)) for seed in range(20)), *EDGE_CASE_ROWS]
    docs = spark.read.parquet(f"{make_corpus(rows)}/documents.parquet")
    model = UnigramModel(
        {" the": -1.0, " ba": -2.0, "ce": -2.5, " bace": -4.5, "di": -3.0}
    )
    assert collect_sorted_rows(
        count_tokens(docs, model, max_nodes=0)
    ) == collect_sorted_rows(count_tokens(docs, model))
