"""Results must not change when shuffle output is lost, as happens on executor failure."""

import pytest

from firstspin.llm import queries
from firstspin.llm.corpus import read_documents
from firstspin.llm.spelling_variants import group_spelling_variants, extract_letter_runs
from tests.builders import collect_sorted_rows
from tests.llm.samples import prose
from tests.test_lost_executors import losing_shuffle_output


def spelling_variants(spark, folder):
    return group_spelling_variants(
        extract_letter_runs(read_documents(spark, folder), 4), 4
    )


@pytest.fixture(scope="module")
def folder(make_corpus):
    rows = [(n, f"{prose(n % 40, 150)}\n{prose(n, 4)}", "en") for n in range(100)]
    labels = [(n, 1, 0) for n in range(30)]
    return make_corpus(rows, labels, benchmark=[(n, prose(n, 15)) for n in range(5)])


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_classifier,
        queries.near_duplicate_classes,
        queries.deduplicated_lines,
        queries.packed_sequences,
        queries.benchmark_contamination,
        queries.near_duplicate_components,
        queries.benchmark_search,
        spelling_variants,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, folder, query):
    with losing_shuffle_output(spark) as losses:
        recovered_rows = collect_sorted_rows(query(spark, folder))
    assert losses
    assert recovered_rows == collect_sorted_rows(query(spark, folder)) != []
