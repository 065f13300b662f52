"""Compare Spark queries with their reference SQL on the sample corpus and edge-case rows."""

import duckdb
import pytest

from firstspin.llm import queries, sql
from tests.comparison import assert_same_table
from tests.llm.samples import EDGE_CASE_ROWS

SQL_BY_QUERY = {
    queries.near_duplicate_classes: sql.NEAR_DUPLICATE_CLASSES_SQL,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicate_components: sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.benchmark_search: sql.BENCHMARK_SEARCH_SQL,
}


@pytest.fixture(params=["supplied", "odd"])
def folder(request, data_dir, make_corpus):
    if request.param == "supplied":
        return f"{data_dir}/sf0.01"
    items = [
        (1, "quite another"),
        (2, "a row repeated that is"),
        (None, "lost its id"),
        (3, None),
    ]
    return make_corpus(EDGE_CASE_ROWS, benchmark=items)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_table(query(spark, folder).toArrow(), expected)
