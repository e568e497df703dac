"""Run every catalog query on typical, edge-case and empty data, comparing with its reference SQL where defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from viewtide.plans.catalog import QUERIES


@pytest.fixture(scope="module", params=["archive_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name):
        return QUERIES[name].run(spark.newSession(), data_dir).toArrow()

    selected_queries = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, results, data_dir, empty_dir):
    actual = results[name].result()
    if QUERIES[name].sql:
        assert_matches_sql(actual, QUERIES[name].sql, data_dir)
    assert actual.num_rows > 0 or data_dir == empty_dir
