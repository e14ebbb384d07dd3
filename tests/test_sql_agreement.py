"""Parity tests comparing each query that has reference SQL with that SQL's result in DuckDB.

The reference SQL for query ``name`` is the constant ``NAME`` in the sibling ``sql`` module.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.building import LARGE_DATA_CONF
from tests.comparing import assert_same_as_sql
from trendlens.catalog import all_queries
from trendlens.trends.results import LENIENT_PROFILE

QUERIES = all_queries()


def statement_of(name):
    module_name = QUERIES[name].__module__.replace(".queries", ".sql")
    return find_spec(module_name) and getattr(
        import_module(module_name), name.upper(), None
    )


def has_ordered_output(name):
    return name.removesuffix("_strict") in LENIENT_PROFILE or name.startswith("view_")


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    scenarios = {
        "sample": (sample_dir, {}),
        "awkward": (awkward_dir, {}),
        "huge": (awkward_dir, LARGE_DATA_CONF),
        "empty": (empty_dir, {}),
    }

    def compare(name, scenario):
        data_dir, spark_conf = scenarios[scenario]
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dir)
        assert_same_as_sql(
            result_df, data_dir, statement_of(name), has_ordered_output(name)
        )

    selected = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected
    ]
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "huge", "empty"])
@pytest.mark.parametrize("name", list(filter(statement_of, QUERIES)))
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
