"""Cross-check each query against its accompanying reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyard.queries.catalog import cross_check_sql, named_queries, build_sql_statement
from tests.support import assert_same_rows, run_sql

QUERIES = named_queries()
# The reference SQL for these queries omits their free-text columns.
PARTIAL_CROSS_CHECKS = {
    "data_quality_audit": "audit_counts",
    "account_segments": "segment_members",
    "segment_profiles": "segment_totals",
}
STATEMENTS = cross_check_sql() | {
    name: build_sql_statement(file) for name, file in PARTIAL_CROSS_CHECKS.items()
}


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def folder(request, small_data, awkward_data) -> str:
    return small_data if request.param == "realistic" else awkward_data


@pytest.fixture(scope="module")
def results(spark, folder, request):
    """Run the selected queries concurrently ahead of their tests, since a single query leaves most cores idle."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, folder)
        return result_df.columns, result_df.collect()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, folder, name):
    expected_columns, expected_rows = run_sql(STATEMENTS[name], folder)
    columns, rows = results[name].result()
    assert columns == expected_columns or name in PARTIAL_CROSS_CHECKS
    assert_same_rows(
        [[row[column] for column in expected_columns] for row in rows], expected_rows
    )
