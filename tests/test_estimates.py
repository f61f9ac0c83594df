"""Tests that approximate queries stay within their stated error bounds."""

import math

import pytest

from gavel.operators.profiles import MEASURE_COLUMNS, approximate_market_size
from gavel.plans import prices, reports, sql
from gavel.runtime import materialize
from tests.builders import collect_tuples
from tests.sql_checks import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_rank_error(estimate, values, quantile, rank_error):
    min_rank = max(math.floor((quantile - rank_error) * len(values)), 1)
    max_rank = min(math.ceil((quantile + rank_error) * len(values)), len(values))
    return sorted(values)[min_rank - 1] <= estimate <= sorted(values)[max_rank - 1]


def test_historical_prices_are_within_one_percent_rank_error(spark, data_dir):
    sales_sql = f"({sql.build_statement('labelled_cohort')}) WHERE sold AND unit_price IS NOT NULL"
    prices_by_item_sql = f"SELECT item_id, list(unit_price) FROM {sales_sql} GROUP BY item_id ORDER BY item_id"
    exact = run_sql(data_dir, prices_by_item_sql)
    estimates = collect_tuples(prices.approx_historical_prices(spark, data_dir))
    for (item_id, count, estimate), row in zip(
        estimates, exact.to_pylist(), strict=True
    ):
        expected_id, values = row.values()
        assert (item_id, count) == (expected_id, len(values))
        assert is_within_rank_error(estimate, values, 0.5, 0.01)


def test_quartiles_are_within_a_tenth_of_a_percent_rank_error(spark, data_dir):
    cohort_sql = f"SELECT * FROM ({sql.build_statement('listing_history')}) WHERE time_left = 'VERY_LONG'"
    exact = run_sql(data_dir, cohort_sql)
    estimates = collect_tuples(reports.approx_cohort_quartiles(spark, data_dir))
    assert [measure for measure, *_ in estimates] == sorted(MEASURE_COLUMNS)
    for measure, count, *quartiles in estimates:
        values = exact[measure].drop_null().to_pylist()
        assert count == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                is_within_rank_error(estimate, values, quantile, 0.001)
                if values
                else estimate is None
            )


def test_market_size_is_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT DISTINCT seen_at::DATE AS seen_date, count(*) OVER that_day,
            count(DISTINCT auction_id) OVER that_day, count(DISTINCT item_id) OVER that_day,
            count(DISTINCT auction_id) OVER so_far, count(DISTINCT item_id) OVER so_far
        FROM auction_feed
        WINDOW that_day AS (PARTITION BY seen_at::DATE), so_far AS (ORDER BY seen_at::DATE)
        ORDER BY seen_date
        """,
    )
    estimates = collect_tuples(reports.approx_market_size(spark, data_dir))
    for estimated, row in zip(estimates, exact.to_pylist(), strict=True):
        expected = tuple(row.values())
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_market_size_is_invariant_to_duplicates_order_and_partitioning(spark):
    feed_df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "id AS auction_id",
        "IF(id < 50000, id % 3000, NULL) AS item_id",
        "make_timestamp_ntz(2024, 1, int(1 + id / 25000), 0, 0, 0) AS seen_at",
    )

    def collect_estimates(df):
        return collect_tuples(
            approximate_market_size(materialize(df)).drop("row_count")
        )

    for variant_df in (
        feed_df.union(feed_df),
        feed_df.repartition(40),
        feed_df.orderBy(-feed_df.auction_id),
    ):
        assert collect_estimates(variant_df) == collect_estimates(feed_df)
