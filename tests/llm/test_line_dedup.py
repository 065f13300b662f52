from itertools import islice, product
from random import Random

import pytest

from firstspin.llm.line_dedup import (
    COUNT_COLUMNS,
    dedup_lines,
    variant_keys,
    within_edit_distance,
)
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_lines_share_variant_key_iff_within_edit_distance(edits):
    lines = [
        "".join(letters)
        for length in range(6)
        for letters in product("a🙂", repeat=length)
    ]
    keys = {line: set().union(*variant_keys(line, edits)) for line in lines}
    for left, right in product(lines, lines):
        is_within_distance = levenshtein(left, right) <= edits
        assert (
            bool(keys[left] & keys[right])
            == within_edit_distance(left, right, edits)
            == is_within_distance
        )


def test_variant_key_batches_are_bounded_for_long_lines():
    assert max(map(len, islice(variant_keys("xy" * 15_000, 2), 100))) <= 30_002


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_dedup_matches_brute_force(make_docs, edits):
    rng = Random(edits)
    originals = ["".join(rng.choices("abcé ", k=length)) for length in range(1, 16)] + [
        "",
        " ",
    ]

    def mutate(line):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "漢"])
                + line[pos + rng.randrange(2) :]
            )
        return line

    rows = [(n, "\n".join(map(mutate, rng.choices(originals, k=6)))) for n in range(40)]
    seen_lines, expected = [], []
    for doc_id, text in rows:
        retained_lines, counts = [], [0, 0, 0]
        for line in text.split("\n"):
            is_exact_dup = line in seen_lines
            candidates = seen_lines if line.strip() else []
            is_near_dup = not is_exact_dup and any(
                levenshtein(line, other) <= edits for other in candidates
            )
            if not is_exact_dup and not is_near_dup:
                retained_lines.append(line)
            if line.strip():
                seen_lines.append(line)
                counts = [
                    counts[0] + 1,
                    counts[1] + is_exact_dup,
                    counts[2] + is_near_dup,
                ]
        expected.append((doc_id, "\n".join(retained_lines), *counts))

    result = dedup_lines(make_docs(rows), edits)
    assert collect_sorted_rows(result, "doc_id", "text", *COUNT_COLUMNS) == sorted(
        expected, key=repr
    )


def test_handles_edge_cases_and_large_near_duplicate_cluster(make_docs):
    cluster = [
        (n, f"posted by visitor {chr(0x4E00 + n)} on a rainy day") for n in range(3000)
    ]
    long_near_duplicate = (9900, "x" * 15_000 + "y" + "x" * 15_000)
    docs = make_docs([*cluster, *EDGE_CASE_ROWS, long_near_duplicate])
    result = dedup_lines(docs)

    unchanged = [cluster[0], *((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)]
    emptied = [(doc_id, "") for doc_id, _ in [*cluster[1:], long_near_duplicate]]
    assert collect_sorted_rows(result, "doc_id", "text") == sorted(
        unchanged + emptied, key=repr
    )
    assert result.columns == [*docs.drop("n_lines").columns, *COUNT_COLUMNS]
