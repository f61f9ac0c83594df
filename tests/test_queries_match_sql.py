"""Tests that each named query with a reference SQL statement returns the same result as that SQL."""

from collections import defaultdict

import pytest

from gavel.plans import sql
from tests.query_results import QueryResultCache, selected_cases
from tests.sql_checks import assert_same_table, run_sql

# Queries that compute the same result as another query and reuse its reference SQL.
EQUIVALENT_SQL_QUERIES = {
    "history_csv_export": "listing_history",
    "stream_live_market": "live_market",
    "stream_snapshot_files": "ingest_snapshots",
}

# Together these queries cover every lookup join. The joins are salted when no table can be broadcast.
QUERIES_WITH_LOOKUPS = [
    "backfill_until_stalled",
    "bargains_per_poll",
    "competition_at_listing",
    "doubtful_sold_labels",
    "point_in_time_features",
    "request_signals",
    "stack_offers",
    "store_audit",
    "stream_poll_competition",
    "training_features",
    "underpriced_listings",
]
CASES = [
    *(
        (name, dataset, False)
        for dataset in ("sample_dir", "awkward_dir", "empty_dir")
        for name in (*sql.names(), *EQUIVALENT_SQL_QUERIES)
    ),
    *((name, "awkward_dir", True) for name in QUERIES_WITH_LOOKUPS),
]


@pytest.fixture(scope="module")
def result_of(request, spark, unbroadcast):
    """Yield a query result getter, using one session per dataset to isolate concurrent temp views."""
    sessions = defaultdict(spark.newSession)

    def build_query_args(name, dataset, salted):
        return (
            name,
            unbroadcast if salted else sessions[dataset],
            request.getfixturevalue(dataset),
        )

    with QueryResultCache() as cache:
        for case in selected_cases(request):
            cache.start(*build_query_args(**case))
        yield lambda *case: cache.table(*build_query_args(*case))


@pytest.mark.parametrize(("name", "dataset", "salted"), CASES)
def test_query_matches_reference_sql(result_of, request, name, dataset, salted):
    expected = run_sql(
        request.getfixturevalue(dataset),
        sql.build_statement(EQUIVALENT_SQL_QUERIES.get(name, name)),
    )
    assert (
        expected.num_rows or dataset == "empty_dir"
    ), "the dataset does not exercise the query"
    assert_same_table(result_of(name, dataset, salted), expected)
