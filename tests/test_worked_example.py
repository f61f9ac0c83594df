"""Tests against a small, hand-verifiable market dataset with rows on both sides of every threshold."""

from datetime import datetime

import pytest
from pyspark.ml.feature import SQLTransformer

from gavel import schemas
from gavel.jobs import pricing
from gavel.operators import (
    audits,
    demand,
    history,
    items,
    offers,
    polls,
    profiles,
    signals,
)
from gavel.rules import SaleRules
from gavel.runtime import materialize
from gavel.sources.csv_reports import read_report
from gavel.sources.specs import REJECTED_REQUESTS
from tests import builders
from tests.builders import (
    collect_column,
    feed,
    files,
    item,
    make_listing,
    make_feed_row,
    collect_tuples,
)

RULES = SaleRules(as_of=datetime(2024, 1, 10, 12, 10))
SUNDAY = datetime(2024, 1, 7, 9, 30)


@pytest.fixture(scope="module")
def market(spark):
    listings = [
        make_listing(
            1, silver=400, quantity=2, first_seen=SUNDAY.replace(minute=5), times_seen=3
        ),
        make_listing(
            2, silver=300, first_seen=SUNDAY.replace(minute=55), times_seen=12
        ),
        make_listing(3, silver=1000, first_seen=SUNDAY, times_seen=13),
        make_listing(4, silver=100, first_seen=SUNDAY, time_left="LONG"),
        make_listing(5, silver=0, first_seen=SUNDAY),
        make_listing(
            6,
            item_id=20,
            silver=800,
            first_seen=datetime(2024, 1, 8, 12, 59),
            times_seen=20,
        ),
        make_listing(7, item_id=20, silver=700, first_seen=datetime(2024, 1, 8, 13)),
        make_listing(8, item_id=30, silver=500, first_seen=SUNDAY),
    ]
    catalog = [
        item(10, sell_gold=0, sell_silver=50),
        item(20, sell_gold=3, sell_silver=0),
    ]
    return builders.market(spark, listings, catalog)


@pytest.fixture(scope="module")
def cohort(market):
    return materialize(history.build_market_cohort(market, RULES))


@pytest.fixture(scope="module")
def live(spark):
    feed_df = feed(
        spark,
        make_feed_row(101, 5, buyout=4_000),
        make_feed_row(101, 5, buyout=4_000),
        make_feed_row(102, 5, buyout=50_000, quantity=10),
        make_feed_row(103, 5, buyout=15_099),
        make_feed_row(104, 5, buyout=20_000, item_id=20),
        make_feed_row(105, 5, buyout=10_000, item_id=30),
        make_feed_row(106, 5, buyout=99),
        make_feed_row(107, 5, bid=None),
    )
    return materialize(polls.get_buyable_listings(feed_df))


@pytest.fixture(scope="module")
def appraiser(market, live):
    stub_model = SQLTransformer(
        statement="SELECT *, historical_price AS prediction FROM __THIS__"
    )
    return pricing.Appraiser(
        pricing.compute_market_signals(market, live, RULES), stub_model
    )


def test_history_includes_only_matured_listings_with_known_item_and_buyout(market):
    assert collect_column(history.listing_history(market, RULES), "auction_id") == [
        1,
        2,
        3,
        4,
        6,
    ]
    assert collect_tuples(
        items.find_missing_items(market.listings, market.item_catalog)
    ) == [(30, 1)]


def test_funnel_counts_listings_by_exclusion_reason_or_sale_outcome(market):
    funnel_df = (
        audits.compute_history_funnel(market, RULES)
        .groupBy("outcome")
        .sum("listing_count")
    )
    excluded_counts = dict.fromkeys(
        ["not_matured", "no_buyout", "unknown_item", "other_duration"], 1
    )
    assert dict(collect_tuples(funnel_df)) == excluded_counts | {"sold": 2, "unsold": 2}


def test_listing_is_labeled_sold_with_at_most_twelve_sightings(cohort):
    assert collect_tuples(cohort, "auction_id", "sold") == [
        (1, True),
        (2, True),
        (3, False),
        (6, False),
    ]
    assert collect_tuples(demand.compute_sold_share(cohort)) == [
        (False, 2, 50),
        (True, 2, 50),
    ]


def test_sale_rules_are_configurable(market):
    rules = SaleRules(RULES.as_of, maturity_hours=47, max_sightings=3)
    assert collect_column(
        history.build_market_cohort(market, rules).where("sold"), "auction_id"
    ) == [1, 7]


def test_weekdays_are_ranked_by_total_listing_count(cohort):
    assert collect_tuples(demand.count_listings_by_weekday(cohort)) == [
        (0, 1, 0, 2),
        (6, 3, 2, 1),
    ]


def test_profile_counts_non_null_values_in_history_and_cohort(market):
    history_df = history.listing_history(market, RULES)
    profile = {
        column: stats
        for column, *stats in collect_tuples(
            profiles.profile_history(history_df, RULES)
        )
    }
    assert sorted(profile) == sorted(schemas.HISTORY.names)
    assert profile["buyout_price"] == ["double", 5, 27, 5, 4]
    assert profile["item_rand"] == ["bigint", 5, 27, 0, 0]
    assert profiles.profile_history(history_df.where("false"), RULES).count() == 27


def test_unsold_listings_count_toward_competition_but_not_historical_price(cohort):
    assert collect_tuples(signals.historical_prices(cohort)) == [(10, 2, 2.5)]
    assert collect_tuples(signals.training_features(cohort)) == [
        (1, 2, 2.5, 3, 2, 2),
        (2, 1, 2.5, 3, 2, 3),
    ]


def test_live_competition_includes_unknown_items_and_ignores_duplicates(live):
    assert collect_tuples(signals.compute_competition(live)) == [
        (10, 3, 0.5, 0.4),
        (20, 1, 2, 2),
        (30, 1, 1, 1),
    ]


def test_quote_one_returns_unit_and_stack_prices(appraiser):
    quote_df = appraiser.quote_one(item_id=10, quantity=4)
    assert collect_tuples(quote_df) == [
        (10, 4, 2.5, 0.5, 0.4, "Item 10", "Plain", None, 2.5, 10)
    ]


def test_quote_uses_zero_signals_for_unknown_item_and_null_price_for_null_quantity(
    spark, appraiser
):
    requests = [{"item_id": 99, "quantity": 1}, {"quantity": 1}, {"item_id": 10}]
    quotes_df = appraiser.quote(builders.make_df(spark, schemas.REQUEST_LINE, requests))
    actual = collect_tuples(
        quotes_df, "item_id", "historical_price", "name", "recommended_unit_price"
    )
    assert actual == [(None, 0, None, 0), (10, 2.5, "Item 10", None), (99, 0, None, 0)]


def test_report_file_quotes_prices_valid_requests_and_rejects_malformed_lines(
    spark, appraiser, store, tmp_path
):
    request_files_df = files(
        spark, {"file_name": "a.csv", "body": "item_id,quantity\n10,4\n10,4\n10,x\n"}
    )
    quotes_df = pricing.report_file_quotes(
        appraiser, store, request_files_df, str(tmp_path)
    )
    assert collect_tuples(quotes_df, "item_id", "recommended_unit_price") == [
        (10, 2.5),
        (10, 2.5),
    ]
    assert collect_tuples(
        read_report(spark, str(tmp_path), quotes_df.schema)
    ) == collect_tuples(quotes_df)
    assert collect_tuples(store.table(REJECTED_REQUESTS).read()) == [
        ("a.csv", 4, "10,x")
    ]


def test_best_offers_compare_unit_price_to_stack_buyout_by_default(
    spark, appraiser, live, tmp_path
):
    scored_df = pricing.report_best_offers(appraiser, live, str(tmp_path))
    actual = collect_tuples(scored_df, "auction_id", "price_difference", "is_offer")
    assert actual == [(101, 2.1, True), (102, -2.5, False), (103, 1, True)]
    ratios = collect_tuples(
        scored_df, "relative_competitor_price", "relative_historical_price"
    )
    assert set(ratios) == {(0.8, 0.16)}
    assert collect_column(
        read_report(spark, str(tmp_path), scored_df.schema), "auction_id"
    ) == [101, 103]

    pricing.report_best_offers(
        appraiser, live, str(tmp_path), min_margin=2, per_stack=True
    )
    assert collect_column(
        read_report(spark, str(tmp_path), scored_df.schema), "auction_id"
    ) == [101, 102]


def test_stack_valuation_finds_offers_missed_by_unit_valuation(cohort, live):
    offers_df = offers.stack_offers(live, signals.historical_prices(cohort))
    assert collect_tuples(offers_df, "auction_id", "is_unit_offer") == [
        (101, True),
        (102, False),
        (103, True),
    ]


def test_stack_at_exact_vendor_price_is_not_underpriced(spark, market, live, tmp_path):
    underpriced_df = pricing.report_underpriced(
        live, market.item_catalog, str(tmp_path)
    )
    assert collect_tuples(underpriced_df) == [
        (101, "Item 10", 0.4, 0.5, True),
        (104, "Item 20", 2, 3, True),
    ]
    assert collect_tuples(
        read_report(spark, str(tmp_path), underpriced_df.schema)
    ) == collect_tuples(underpriced_df)


def test_best_sellers_group_by_name_skip_nulls_and_break_ties_by_value(spark):
    catalog = [
        item(1, name="b"),
        item(2, name="b"),
        item(3, name="a"),
        item(4, name="B"),
    ]
    sales = [
        make_listing(auction_id, item_id)
        for auction_id, item_id in enumerate([1, 2, 3, 4])
    ]
    market = builders.market(spark, sales, catalog)
    cohort_df = history.build_market_cohort(market, RULES)
    ranked_df = demand.rank_best_sellers(
        cohort_df, market.item_catalog, {"name": 2, "item_class": 5}
    )
    assert collect_tuples(ranked_df) == [("name", 1, "b", 2), ("name", 2, "B", 1)]
