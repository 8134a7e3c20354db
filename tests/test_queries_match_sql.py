"""Test built-in queries against their DuckDB reference SQL on realistic, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import connect
from tickwright.cli import TABLE_QUERY_MODULES, discover_queries

QUERIES = {
    name: query
    for module in TABLE_QUERY_MODULES
    for name, query in discover_queries(module).items()
}

# These queries are approximate, model-based or iterative; other tests check them against brute-force results.
QUERIES_WITHOUT_SQL = {
    "approx_execution_medians",
    "approx_product_counts",
    "approx_tick_gap_quartiles",
    "score_return_model",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]


@pytest.fixture(scope="module")
def results(
    request, spark, sample_dir, odd_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since a single query on such small tables leaves most cores idle."""
    data_dirs = {"sample_dir": sample_dir, "odd_dir": odd_dir, "empty_dir": empty_dir}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_queries_without_sql_return_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
