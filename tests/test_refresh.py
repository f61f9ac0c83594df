"""Tests that refreshed tables match a full rebuild."""

import pytest

from gavel.jobs import ingest, refresh
from gavel.operators.history import listing_history
from gavel.rules import SaleRules
from gavel.sources import specs
from tests.builders import (
    InjectedFailure,
    collect_column,
    feed,
    at_hour,
    item,
    make_listing,
    market,
    make_feed_row,
    collect_tuples,
)

EARLIER = SaleRules(at_hour(60))
LATER = SaleRules(at_hour(200))


@pytest.fixture(autouse=True)
def stored_market(spark, store):
    listings = [
        make_listing(0, item_id=40),
        make_listing(1, item_id=10, times_seen=12),
        make_listing(2, item_id=20, silver=200),
        make_listing(9, item_id=20, silver=400, first_seen=at_hour(50)),
    ]
    store.load(market(spark, listings, [item(10), item(20), item(30)]))


@pytest.fixture
def new_polls(spark):
    return feed(
        spark,
        make_feed_row(1, 12),
        make_feed_row(4, 70, item_id=30),
        make_feed_row(5, 199, item_id=30),
    )


def assert_history_is_current(store, rules, expected_auction_ids):
    history_df = store.table(specs.HISTORY).read()
    assert collect_tuples(history_df) == collect_tuples(
        listing_history(store.market(), rules)
    )
    assert collect_column(history_df, "auction_id") == expected_auction_ids


def test_rerun_completes_interrupted_history_refresh(store, new_polls, crash_once):
    refresh.refresh_history(store, EARLIER)
    crash_once("history", "advance_bookmark")
    with pytest.raises(InjectedFailure):
        refresh.refresh_history(store, LATER, ingest.ingest_feed(store, new_polls))
    refresh.refresh_history(store, LATER, ingest.ingest_feed(store, new_polls))
    assert_history_is_current(store, LATER, [1, 2, 4, 9])


def test_full_refresh_reflects_catalog_changes_and_earlier_as_of_time(spark, store):
    refresh.refresh_history(store, LATER)
    store.load(market(spark, [], [item(40)]))
    refresh.refresh_history(store, LATER)
    assert_history_is_current(store, LATER, [0, 1, 2, 9])
    refresh.refresh_history(store, EARLIER)
    assert_history_is_current(store, EARLIER, [0, 1, 2])


def test_historical_prices_are_inserted_updated_and_deleted(store, new_polls):
    prices_table = store.table(specs.HISTORICAL_PRICES)
    refresh.refresh_historical_prices(store, EARLIER)
    assert collect_tuples(prices_table.read()) == [(10, 1, 1), (20, 1, 2)]
    ingest.ingest_feed(store, new_polls)
    for _ in range(2):
        refresh.refresh_historical_prices(store, LATER)
        assert collect_tuples(prices_table.read()) == [(20, 2, 3), (30, 1, 1)]
