"""Tests that every query with a SQL definition matches that definition's columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql_definition
from tests.support.sessions import LARGE_DATA_CONF
from tillbook.catalog import get_all_queries
from tillbook.definitions import list_sql_definitions
from tillbook.reporting.kpis import KPI_TABLES

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_definitions()]
CONF_BY_DATASET = {"sample_dir": {}, "odd_dir": LARGE_DATA_CONF, "empty_dir": {}}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(request, spark):
    """Yield a comparison future per selected query on one dataset. Planning dominates, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in CONF_BY_DATASET[request.param].items():
        session.conf.set(key, value)

    def compare(name):
        assert_matches_sql_definition(
            QUERIES[name](session, data_dir), data_dir, name, ordered=name in KPI_TABLES
        )

    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, name)
            for name in QUERIES_WITH_SQL
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
