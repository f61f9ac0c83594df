"""Batch handlers that emit events exactly once: new listings, underpriced alerts and price quotes.

The output table doubles as the deduplication state and never expires, so no event is emitted twice,
regardless of how long an auction runs or how often a batch is replayed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from gavel.jobs.ingest import get_poll_extent
from gavel.jobs.pricing import Appraiser
from gavel.operators import offers, polls
from gavel.operators.selection import get_first_per_key
from gavel.runtime import materialize
from gavel.sources.extents import compute_batch_bounds
from gavel.sources.specs import NEW_LISTINGS, QUOTES, UNDERPRICED_ALERTS
from gavel.sources.store import MarketStore

# Rows that arrive later than this are stale: their auction has already ended.
MAX_DELAY = timedelta(hours=50)


def emit_new_listings(
    store: MarketStore, batch: DataFrame, max_delay: timedelta = MAX_DELAY
) -> None:
    """Emit a listing for each auction from its first valid row to arrive within ``max_delay``."""
    on_time_df = polls.filter_by_arrival_delay(
        polls.filter_valid_rows(batch), max_delay
    )
    listings_df = polls.get_first_sightings(on_time_df, polls.ARRIVAL_ORDER)
    store.table(NEW_LISTINGS).insert_absent(listings_df, get_poll_extent(batch))


def raise_underpriced_alerts(store: MarketStore, batch: DataFrame) -> None:
    """Emit one alert per auction, for the first row to arrive that is below the vendor price.

    Among rows with the same auction, item, buyout and quantity, only the first can trigger an
    alert, so rows are deduplicated before the catalog join.
    """
    dedup_keys = ["auction_id", "item_id", "buyout_price", "quantity"]
    priced_df = polls.get_priced_rows(batch).select(
        *dedup_keys, "unit_price", *polls.ARRIVAL_ORDER
    )
    candidates_df = materialize(
        get_first_per_key(priced_df, dedup_keys, polls.ARRIVAL_ORDER)
    )
    underpriced_df = offers.find_underpriced_listings(
        candidates_df, store.item_catalog.read()
    )
    alerts_df = get_first_per_key(underpriced_df, ["auction_id"], polls.ARRIVAL_ORDER)
    store.table(UNDERPRICED_ALERTS).insert_absent(alerts_df, get_poll_extent(batch))


def answer_requests(store: MarketStore, appraiser: Appraiser, batch: DataFrame) -> None:
    """Emit a quote for each request."""
    quotes_df = appraiser.quote(batch.dropDuplicates(["request_id"]))
    store.table(QUOTES).insert_absent(
        quotes_df, compute_batch_bounds(batch, "request_id", "requested_at")
    )
