"""Compare built-in queries with their reference SQL on supplied, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firstspin.queries import find_queries
from tests.builders import write_tables
from tests.comparison import assert_same_table, run_sql, get_reference_sql

QUERIES = find_queries()
WITH_SQL = sorted(name for name, query in QUERIES.items() if get_reference_sql(query))
# The compaction query returns rows even for empty tables, so it is tested separately.
WITHOUT_SQL = sorted(QUERIES.keys() - WITH_SQL - {"compact_catalog"})


@pytest.fixture(scope="module")
def folders(data_dir, awkward_folder, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "supplied": f"{data_dir}/sf0.001",
        "awkward": awkward_folder,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected tests' queries, run concurrently as each is mostly idle."""

    def run_query(name, dataset):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["supplied", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, data):
    expected = run_sql(get_reference_sql(QUERIES[name]), folders[data])
    assert_same_table(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_approximate_query_returns_rows_iff_input_is_nonempty(results, name, data):
    assert (results[name, data].result().num_rows > 0) == (data != "empty")
