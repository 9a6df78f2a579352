from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tickerloom.queries.catalogue import all_queries

QUERIES = {name: query for name, query in all_queries().items() if query.sql}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected SQL comparisons concurrently, since a single comparison leaves most cores idle."""

    def compare(query):
        assert_matches_sql(query.run(spark, data_dir), query.sql, data_dir)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare, QUERIES[name])
            for name in dict.fromkeys(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
