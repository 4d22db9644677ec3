"""Compare each query that has an exact result with its SQL or brute-force reference on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from caskwork.catalog import QUERIES
from caskwork.plans.crime import sql as crime_sql
from caskwork.plans.ingest import sql as ingest_sql
from caskwork.plans.quotes import sql as quotes_sql
from caskwork.plans.sales import sql as sales_sql
from caskwork.plans.study import sql as study_sql
from caskwork.streaming import sql as streaming_sql
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import BRUTE_FORCE, run_sql

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        crime_sql,
        ingest_sql,
        quotes_sql,
        sales_sql,
        study_sql,
        streaming_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
EXACT_QUERIES = sorted(REFERENCE_SQL | BRUTE_FORCE)


@pytest.fixture(
    scope="module",
    params=[
        ("spark", "sample_dir"),
        ("strained", "awkward_dir"),
        ("spark", "empty_dir"),
    ],
    ids=["sample", "awkward", "empty"],
)
def results(request):
    """Yield the data directory and a future per query. Small queries are latency-bound, so run them concurrently."""
    session, data_dir = map(request.getfixturevalue, request.param)

    def run_query(name):
        return collect_rows(QUERIES[name](session, data_dir))

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_returns_expected_rows(results, name):
    data_dir, futures = results
    expected = (
        run_sql(data_dir, REFERENCE_SQL[name])
        if name in REFERENCE_SQL
        else BRUTE_FORCE[name](data_dir)
    )
    assert_same_rows(futures[name].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - EXACT_QUERIES))
def test_query_without_reference_returns_rows_unless_input_is_empty(
    results, empty_dir, name
):
    data_dir, futures = results
    assert bool(futures[name].result()) == (data_dir != empty_dir)
