from hashlib import sha256
from random import Random

from firstspin.llm import queries
from firstspin.llm.corpus import read_benchmark, read_documents
from firstspin.llm.decontamination import (
    build_index,
    find_matches,
    indexed_documents,
    item_windows,
)
from firstspin.operators import joins
from firstspin.runtime.staging import stage
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, reference_tokenize, prose


def brute_force_contamination(rows, benchmark) -> list[tuple]:
    items_by_ngram = {}
    for item_id, text in benchmark:
        words = reference_tokenize(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            items_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    result = []
    for doc_id, text in rows:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_items = set()
        for start in range(len(words)):
            for stop in range(start + 1, min(start + 10, len(words)) + 1):
                if item_ids := items_by_ngram.get(tuple(words[start:stop])):
                    matched_positions.update(range(start, stop))
                    matched_items |= item_ids - {None}
        digest = sha256(",".join(sorted(map(str, matched_items))).encode()).hexdigest()
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_items),
                digest,
                bool(matched_positions),
            )
        )
    return sorted(result, key=repr)


def test_contamination_report_matches_brute_force(spark, make_corpus, monkeypatch):
    rng = Random(1)
    benchmark = [(seed, prose(seed, 30)) for seed in range(5, 15)]
    benchmark += [
        (15, prose(5, 30)),
        (15, "Two-Words"),
        (16, "ß"),
        (None, "lost its id"),
    ]
    benchmark += [(17, "la " * 12), (18, None), (19, "..."), (20, "é k")]

    def sample_passage():
        words = rng.choice(benchmark[:10])[1].split()
        start = rng.randrange(20)
        return rng.choice([" ", ",\n"]).join(words[start : start + rng.randint(8, 14)])

    rows = [
        (n, f"{sample_passage()} {prose(100 + n, n)} {sample_passage().upper()}")
        for n in range(60)
    ]
    rows += [(70, "two words two"), (71, "la " * 500), (72, "la " * 9), *EDGE_CASE_ROWS]
    folder = make_corpus(rows, benchmark=benchmark)
    expected = brute_force_contamination(rows, benchmark)

    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, folder).drop("n_near_items")
        )
        == expected
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", -1)
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, folder).drop("n_near_items")
        )
        == expected
    )


def test_proximity_search_tolerates_inserted_or_transposed_words(spark, make_corpus):
    texts = [
        "x " * 29 + "a b c d e f g h i j",
        "x " * 29 + "a b c d e x x f g h i j",
        "a b c e d f g h i j",
        "a b c d e x x x f g h i j",
        "a b c d e g h i j f",
    ]
    folder = make_corpus(enumerate(texts), benchmark=[(1, "a b c d e f g h i j")])
    index = stage(build_index(read_documents(spark, folder)))
    matches = find_matches(index, item_windows(read_benchmark(spark, folder)))

    matched_docs = matches.join(indexed_documents(index), "doc")
    assert collect_sorted_rows(matched_docs, "doc_id", "start", "is_exact") == [
        (0, 29, True),
        (1, 29, False),
        (2, 0, False),
    ]
    report = queries.benchmark_contamination(spark, folder)
    assert collect_sorted_rows(
        report.filter("n_near_items = 1 AND NOT contaminated"), "doc_id"
    ) == [(1,), (2,)]
