from random import Random

import numpy as np
import pyarrow as pa
import pytest

from firstspin.llm import jaccard_join
from firstspin.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from firstspin.llm.minhash import Banding, band_hashes, choose_banding, ngram_hashes
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, reference_tokenize, prose


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    texts = [prose(seed) for seed in range(20)]
    texts += [
        apply_random_edits(prose(0, 150), rng.randrange(4), rng) for _ in range(60)
    ]
    texts += [numbered_words(start, start + 100) for start in range(0, 200, 8)]
    texts += [
        prose(1).upper(),
        "Two words",
        "two, WORDS!",
        "two words more",
        "?!",
        "!?",
        "?!",
    ]
    # Jaccard similarity to the first of these texts: exactly 0.8, then just below 0.8.
    texts += [numbered_words(1000, stop) for stop in (1039, 1032, 1031)]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def brute_force_jaccard_join(rows) -> list[tuple]:
    def extract_ngrams(text):
        words = [word.lower() for word in reference_tokenize(text)]
        starts = range(max(1, len(words) - 4))
        return (
            {tuple(words[start : start + 5]) for start in starts}
            if words
            else {text or ""}
        )

    ngram_sets = [extract_ngrams(text) for _, text in rows]
    adjacency = [
        {j for j, b in enumerate(ngram_sets) if 5 * len(a & b) >= 4 * len(a | b)}
        for a in ngram_sets
    ]
    result = []
    for (doc_id, _), neighbors in zip(rows, adjacency):
        component = neighbors
        while (
            expanded := set().union(*(adjacency[node] for node in component))
        ) != component:
            component = expanded
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        result.append(
            (doc_id, min(ids, default=None), len(neighbors) - 1, len(component))
        )
    return sorted(result, key=repr)


@pytest.mark.parametrize("tile_texts", [1024, 7])
def test_classes_and_link_counts_match_brute_force(make_docs, rows, tile_texts):
    classes = jaccard_classes(make_docs(rows), tile_texts=tile_texts)
    assert collect_sorted_rows(classes.drop("text_md5")) == brute_force_jaccard_join(
        rows
    )


def test_counts_large_near_duplicate_cluster_without_all_pairs_comparison(
    make_docs, monkeypatch
):
    rng = Random(2)
    shuffle_counts = []
    original_tile_pairs = jaccard_join._tile_pairs

    def spy_tile_pairs(*args):
        pairs = original_tile_pairs(*args)
        shuffle_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_tile_pairs", spy_tile_pairs)
    docs = make_docs(
        [(doc_id, apply_random_edits(prose(1, 150), 1, rng)) for doc_id in range(5000)]
    )
    classes = jaccard_classes(docs, tile_texts=100)
    assert set(collect_sorted_rows(classes, "class_id", "n_links")) == {(0, 4999)}
    # Comparing all tiles would shuffle each text about a thousand times.
    assert shuffle_counts[0] < 5000 * 60


def test_deduplication_keeps_one_row_per_class(make_docs):
    docs = make_docs(
        [(3, prose(1)), (2, prose(1) + " end"), (4, prose(2)), *EDGE_CASE_ROWS]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert set(collect_sorted_rows(deduplicated)) <= set(collect_sorted_rows(docs))
    expected_ids = [2, 4, 9001, 9003, 9004, 9005, 9006, 9007, 9007, None, -9008, 2**62]
    assert collect_sorted_rows(deduplicated, "doc_id") == sorted(
        ((doc_id,) for doc_id in expected_ids), key=repr
    )


def test_chooses_strictest_banding_that_meets_target_recall():
    assert choose_banding(0.8, 0.99, 128) == Banding(bands=16, rows=6)
    assert Banding(16, 6).recall(0.8) >= 0.99 > Banding(128 // 7, 7).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.999, 8)


def test_band_collision_rate_matches_theoretical_recall():
    starts = range(0, 200_000, 100)
    banding = Banding(4, 5)
    text_arrays = (
        pa.array(numbered_words(start, start + length) for start in starts)
        for length in (54, 44)
    )
    long_hashes, short_hashes = (
        band_hashes(*ngram_hashes(texts, 5), banding) for texts in text_arrays
    )
    collisions = np.array(long_hashes.to_pylist()) == np.array(short_hashes.to_pylist())
    assert collisions.any(axis=1).mean() == pytest.approx(banding.recall(0.8), abs=0.03)


def test_deduplication_preserves_non_orderable_columns(make_docs):
    docs = make_docs([(1, "same"), (1, "same"), (2, "same")]).selectExpr(
        "*", "map('k', 1) AS tags"
    )
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id", "tags") == [
        (1, {"k": 1})
    ]
