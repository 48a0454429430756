"""Tests that every query matches its SQL definition on both typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.definitions import DEFINITIONS


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def compare(query, folder):
        assert_matches_sql(query(spark, folder), DEFINITIONS[query], folder)

    selected_items = request.session.items
    cases = [
        item.callspec.params for item in selected_items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["dataset"]): pool.submit(
            compare, case["query"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["awkward_dataset", "small_dataset"])
@pytest.mark.parametrize("query", DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(comparisons, query, dataset):
    comparisons[query, dataset].result()
