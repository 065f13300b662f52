from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from firstspin.llm import near_dedup
from firstspin.llm.near_dedup import (
    SimilarityConfig,
    duplicate_components,
    keep_representatives,
)
from firstspin.llm.shingles import (
    ShingleSets,
    TensorLshParams,
    choose_tensor_lsh_params,
)
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, prose

STRICT_SIMILARITY = SimilarityConfig(percent=85)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_components(rows, threshold_pct):
    shingle_sets = [shingles(text) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    min_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    result = (
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, shingle_sets, min_ids)
    )
    return sorted(result, key=repr)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_tensor_lsh_meets_recall_with_fewer_hashes_than_tables():
    lsh_params = STRICT_SIMILARITY.tensoring
    assert (lsh_params.halves * lsh_params.rows, lsh_params.tables) == (57, 171)
    assert (
        lsh_params.recall(0.85)
        >= STRICT_SIMILARITY.recall
        > TensorLshParams(18, 3).recall(0.85)
    )
    with pytest.raises(ValueError):
        choose_tensor_lsh_params(0, 0.9, 3)


def test_lsh_collision_rate_matches_predicted_recall():
    lsh_params = TensorLshParams(halves=6, rows=2)
    num_pairs = 2000
    starts = [100 * pair + shift for pair in range(num_pairs) for shift in (0, 10)]
    texts = [numbered_words(start, start + 34) for start in starts]
    keys = ShingleSets(pa.array(texts), 5).half_keys(lsh_params).flatten().to_numpy()
    left_keys, right_keys = keys.reshape(num_pairs, 2, -1).transpose(1, 0, 2)
    collision_rate = np.mean((left_keys == right_keys).sum(axis=1) >= 2)
    assert collision_rate == pytest.approx(lsh_params.recall(20 / 40), abs=0.04)


@pytest.mark.parametrize("tile_texts", [6, 1024])
def test_components_match_brute_force(make_docs, tile_texts):
    rng = Random(tile_texts)
    clusters = [
        apply_random_edits(prose(n % 3, 120), rng.randrange(5), rng) for n in range(150)
    ]
    chain = [numbered_words(3 * step, 3 * step + 60) for step in range(40)]
    boundary_texts = [
        numbered_words(1000, 1021),
        numbered_words(1000, 1024),
        numbered_words(2000, 2020),
    ]
    short_texts = [
        numbered_words(2000, 2024),
        "Two WORDS",
        "two\twords ",
        "two words.",
        "É",
        "é",
    ]
    texts = [
        *clusters,
        *chain,
        *boundary_texts,
        *short_texts,
        f"{EDGE_CASE_ROWS[3][1]} and more",
    ]
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *EDGE_CASE_ROWS]

    result = duplicate_components(make_docs(rows), STRICT_SIMILARITY, tile_texts)
    assert result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert collect_sorted_rows(result) == brute_force_components(rows, 85)


def test_keep_representatives_preserves_text_and_extra_columns(make_docs):
    duplicate_id_rows = [(3, f"{prose(1)} again"), (3, prose(2))]
    rows = [
        (1, prose(1)),
        (2, prose(1)),
        *duplicate_id_rows,
        (4, f"{prose(2)} again"),
        *EDGE_CASE_ROWS,
    ]
    docs = make_docs(rows).selectExpr("*", "map('origin', doc_id) AS notes")

    deduped_df = keep_representatives(docs, STRICT_SIMILARITY)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(*row, "other") for row in rows if row[0] not in (2, 4)]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == sorted(
        expected, key=repr
    )


def test_large_cluster_is_connected_without_pairwise_tile_comparison(
    make_docs, monkeypatch
):
    monkeypatch.delattr(near_dedup, "_remaining_visits")
    rows = [(n, f"{prose(1, 150)} visitor{n}") for n in range(3000)]
    result = duplicate_components(make_docs(rows), tile_texts=200)
    assert collect_sorted_rows(result.groupBy("component_id").count()) == [(0, 3000)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " "), (None, "")]])
def test_blank_texts_form_singleton_components(make_docs, rows):
    assert collect_sorted_rows(
        duplicate_components(make_docs(rows))
    ) == brute_force_components(rows, 80)
