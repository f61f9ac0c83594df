"""Tests that point-in-time features and the backtest do not leak future data."""

import pytest

from gavel.jobs import ingest
from gavel.jobs.backtest import backtest
from gavel.models.regressors import build_linear_regression
from gavel.operators.hindsight import point_in_time_features
from gavel.rules import SaleRules
from tests.builders import (
    feed,
    at_hour,
    item,
    make_listing,
    market,
    make_feed_row,
    collect_tuples,
)

RULES = SaleRules(as_of=at_hour(250))


@pytest.fixture(scope="module")
def rising_market(spark):
    """Build a market where one item's price jumps from 2 to 9 gold on the last matured day."""
    sales = [
        make_listing(hour, silver=200, first_seen=at_hour(hour)) for hour in (0, 70, 71)
    ]
    return market(
        spark,
        [*sales, make_listing(200, silver=900, first_seen=at_hour(200))],
        [item(10)],
    )


def test_daily_prices_become_available_after_last_hour_matures(rising_market):
    features_df = point_in_time_features(rising_market, RULES)
    signals = collect_tuples(
        features_df, "auction_id", "historical_price", "median_competitor_price"
    )
    assert signals == [(0, 0, 0), (70, 0, 2), (71, 2, 2), (200, 2, 2)]


def test_listing_backdated_by_late_poll_is_not_its_own_competitor(spark, store):
    competitor = make_listing(1, silver=200, first_seen=at_hour(3))
    sale = make_listing(2, silver=777, first_seen=at_hour(5))
    store.load(market(spark, [competitor, sale], [item(10)]))
    ingest.ingest_feed(store, feed(spark, make_feed_row(2, 4, late=30, buyout=77_700)))
    features_df = point_in_time_features(store.market(), RULES).where("auction_id = 2")
    assert collect_tuples(
        features_df, "median_competitor_price", "lowest_competitor_price"
    ) == [(2, 2)]


def test_future_price_spike_does_not_leak_into_predictions(rising_market):
    errors = collect_tuples(
        backtest(rising_market, RULES, build_linear_regression()), "test_rows", "mae"
    )
    assert errors == [(1, 7)] * 5
