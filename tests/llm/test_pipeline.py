import numpy as np
import pytest

import corpus_pipeline
from firstspin.llm import queries
from firstspin.llm.corpus import DOCUMENT_COLUMNS, read_documents
from firstspin.operators import joins
from firstspin.runtime.concurrency import map_concurrently
from firstspin.runtime.staging import stage
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, prose

STAGES = dict(corpus_pipeline.STAGES)
QUERIES = [
    queries.license_scan,
    queries.token_counts,
    queries.quality_classifier,
    queries.near_duplicate_classes,
    queries.toxicity,
    queries.token_file_round_trip,
    queries.deduplicated_lines,
    queries.packed_sequences,
    queries.quality_rules,
    queries.benchmark_contamination,
    corpus_pipeline.run,
]


def test_each_stage_removes_only_targeted_documents(
    spark, make_corpus, token_ids, monkeypatch
):
    clean_rows = [(seed, prose(seed, 150), "en") for seed in range(100)]
    dirty_rows = [
        # Intentionally garbled text.
        (200, "### ".join(prose(200).upper().split()), "en"),
        (201, prose(1, 150), "en"),
        (202, f"{prose(202, 150)}\n{prose(2, 150)[:-1]}", "en"),
        (203, f"{prose(3, 150)} And so it is.", "en"),
        (204, f"{prose(204)} {prose(900, 18)}", "en"),
    ]
    labels = [(seed, 1, 0) for seed in range(0, 100, 3)]
    folder = make_corpus(
        clean_rows + dirty_rows, labels, benchmark=[(1, prose(900, 18))]
    )

    docs, removed_ids = read_documents(spark, folder), []
    for apply_stage in list(STAGES.values())[:-1]:
        output_df = stage(apply_stage(spark, docs, folder))
        assert output_df.columns == list(DOCUMENT_COLUMNS)
        removed_ids.append(
            collect_sorted_rows(docs.join(output_df, "doc_id", "left_anti"), "doc_id")
        )
        docs = output_df
    assert removed_ids == [[(200,)], [(201,)], [(203,)], [(204,)]]
    deduped_text = prose(202, 150)
    assert collect_sorted_rows(docs.filter("doc_id = 202"), "text", "n_chars") == [
        (deduped_text, len(deduped_text))
    ]

    # Disable key broadcasts so the full run exercises the large-corpus code path.
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", -1)
    packed = collect_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id", "ids")
    assert dict(packed) == {
        doc_id: np.array(token_ids(text), "<u4").tobytes()
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    }


def test_removes_near_duplicate_already_shortened_by_line_dedup(
    spark, make_corpus, make_docs
):
    lines = [prose(seed, 60) for seed in range(6)]
    near_duplicate = [*lines[:3], *(f"{line} And more." for line in lines[3:])]
    partial_overlap = [lines[0], prose(7, 200)]
    folder = make_corpus(
        enumerate(map("\n".join, [lines, near_duplicate, partial_overlap]))
    )
    line_deduped_df = stage(
        STAGES["line_dedup"](spark, read_documents(spark, folder), folder)
    )
    assert line_deduped_df.count() == 3
    assert collect_sorted_rows(
        STAGES["ngram_jaccard_join"](spark, line_deduped_df, folder), "doc_id"
    ) == [(0,), (2,)]

    unrelated_df = make_docs([(doc_id, prose(10 + doc_id)) for doc_id in range(3)])
    assert STAGES["ngram_jaccard_join"](spark, unrelated_df, folder).count() == 3


def test_each_stage_handles_edge_case_rows(spark, make_corpus):
    folder = make_corpus(EDGE_CASE_ROWS, benchmark=[(1, "quite another"), (None, None)])
    docs = read_documents(spark, folder)
    results = map_concurrently(
        spark, lambda name: STAGES[name](spark, docs, folder).collect(), STAGES
    )
    ids = {name: [row.doc_id for row in rows] for name, rows in results.items()}

    def get_dropped_ids(name):
        return {doc_id for doc_id, _ in EDGE_CASE_ROWS} - set(ids[name])

    assert get_dropped_ids("quality_classifier") == {9001, 9002, 9003}
    assert len(ids["line_dedup"]) == len(EDGE_CASE_ROWS)
    assert (
        get_dropped_ids("ngram_jaccard_join") == {9002}
        and ids["ngram_jaccard_join"].count(9006) == 1
    )
    assert get_dropped_ids("benchmark_decontamination") == {9007}
    assert (
        not get_dropped_ids("best_fit_packing")
        and ids["best_fit_packing"].count(None) == 2
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_every_query_handles_empty_input(spark, make_corpus, rows):
    folder = make_corpus(rows, labels=[(1, 1, 1), (2, 1, 0)])
    counts = map_concurrently(
        spark, lambda query: len(query(spark, folder).collect()), QUERIES
    )
    assert list(counts.values()) == [len(rows)] * 10 + [0]
