"""Check that each query with a reference SQL statement matches it on sample, edge-case and empty datasets."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from flockhouse.crosscheck import sql_for, statements
from flockhouse.insights import queries as insights
from flockhouse.plans import queries as jobs
from flockhouse.quality import queries as audits
from flockhouse.reports import queries as reports
from flockhouse.star import queries as builds
from flockhouse.star.model import derive_star
from tests.support import assert_same_table, run_sql

QUERIES = {
    name: query
    for module in (jobs, builds, audits, reports, insights)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in statements()
}
DATASETS = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases concurrently, since a single small query cannot saturate the cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]

    def run_query(name, raw_dir):
        return QUERIES[name](spark, raw_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", DATASETS)
def test_query_equals_its_sql(request, results, dataset, name):
    actual = results[name, dataset].result()

    assert_same_table(actual, run_sql(request.getfixturevalue(dataset), sql_for(name)))
    assert actual.num_rows > 0 or dataset == "empty_dir"


@pytest.mark.parametrize("name", ["dim_date", "dim_congregation"])
def test_generated_dimension_equals_its_sql(spark, empty_dir, name):
    assert_same_table(
        derive_star(spark, empty_dir)[name].toArrow(), run_sql(empty_dir, sql_for(name))
    )
