"""Refresh the derived history and price tables from the core tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gavel.functions import times
from gavel.operators import history, signals
from gavel.operators.history import Market
from gavel.rules import SaleRules
from gavel.sources.extents import BatchBounds, compute_batch_bounds, in_ranges
from gavel.sources.specs import HISTORICAL_PRICES, HISTORY
from gavel.sources.store import MarketStore


def refresh_history(
    store: MarketStore, rules: SaleRules, batch_bounds: BatchBounds | None = None
) -> None:
    """Refresh the history table as of ``rules.as_of``, writing only changed rows.

    If the only change since the last refresh is a single load of polls, pass its ``batch_bounds``
    to recompute only that batch's auctions and the newly matured ones.
    """
    table = store.table(HISTORY)
    watermark = table.bookmark()
    if watermark is None or rules.matured_before < watermark:
        table.replace(history.listing_history(store.market(), rules))
    else:
        refresh_bounds = (
            _get_refresh_extent(store.listings.read(), rules, watermark, batch_bounds)
            if batch_bounds
            else None
        )
        market = Market(
            *(core_table.read(refresh_bounds) for core_table in store.core_tables)
        )
        table.sync(history.listing_history(market, rules), refresh_bounds)
    table.advance_bookmark(rules.matured_before)


def refresh_historical_prices(store: MarketStore, rules: SaleRules) -> None:
    """Sync the price table to the prices as of ``rules.as_of`` via inserts, updates and deletes."""
    store_historical_prices(store, history.build_market_cohort(store.market(), rules))


def store_historical_prices(store: MarketStore, cohort: DataFrame) -> DataFrame:
    """Sync the price table to a cohort's historical prices, and return its rows."""
    table = store.table(HISTORICAL_PRICES)
    table.sync(signals.historical_prices(cohort))
    return table.read()


def _get_refresh_extent(
    listings: DataFrame,
    rules: SaleRules,
    watermark: datetime,
    batch_bounds: BatchBounds,
) -> BatchBounds:
    newly_matured = col("first_seen") >= times.lit_ntz(watermark)
    in_batch = in_ranges("auction_id", batch_bounds["auction_id"])
    listings_to_refresh = listings.where(
        history.has_matured(rules) & (newly_matured | in_batch)
    )
    return compute_batch_bounds(listings_to_refresh, "auction_id", "first_seen")
