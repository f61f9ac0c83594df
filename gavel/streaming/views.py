"""Batch handlers that incrementally maintain materialized views, matching a full recomputation."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, min_by, struct

from gavel import schemas
from gavel.functions import times
from gavel.jobs.ingest import get_poll_extent
from gavel.operators import history, polls, signals
from gavel.operators.skew import estimate_skewed_keys, skew_aware_join
from gavel.rules import SaleRules
from gavel.runtime import materialize, repartition_by_size
from gavel.sources import specs
from gavel.sources.extents import BatchBounds, merge_ranges
from gavel.sources.store import MarketStore


def update_live_market(store: MarketStore, batch: DataFrame) -> None:
    """Maintain the buyable listings of the latest poll.

    A newer poll overwrites the table, late rows of the current poll are appended, and older polls
    are ignored. The poll time is stored as a watermark, because a poll with no buyable listings
    writes no rows.
    """
    table = store.table(specs.LIVE_MARKET)
    watermark = table.bookmark()
    latest_poll = batch.agg(F.max("seen_at")).first()[0]
    if latest_poll is None or (watermark and latest_poll < watermark):
        return
    listings_df = polls.get_buyable_listings(
        batch.where(col("seen_at") == times.lit_ntz(latest_poll))
    )
    if latest_poll == watermark:
        table.insert_absent(listings_df)
    else:
        table.replace(listings_df)
        table.advance_bookmark(latest_poll)


def update_poll_competition(store: MarketStore, batch: DataFrame) -> None:
    """Recompute competitor prices for each (item, poll) pair that has a listing in the batch.

    A single shuffle of the log serves both the join on these keys and the price ranking. Skewed
    keys, with too many listings for one task, are instead ranked in buckets whenever the batch's
    bounds cover their poll.
    """
    log_table = store.table(specs.POLL_COMPETITION_LOG)
    keys = ["item_id", "seen_at"]
    priced_df = polls.get_priced_rows(batch)
    bounds = get_poll_extent(batch)
    log_table.insert_absent(priced_df.dropDuplicates(log_table.key), bounds)
    log_df = log_table.read({"seen_at": bounds["seen_at"]}).select(*keys, "unit_price")
    skewed_keys = estimate_skewed_keys(log_df, keys)
    batch_keys = priced_df.select(keys).distinct()
    listings_df = repartition_by_size(
        log_df.join(skewed_keys, keys, "anti"), keys
    ).join(batch_keys.hint("merge"), keys)
    prices_df = signals.compute_competition(listings_df, keys, small_groups=True)
    if not skewed_keys.isEmpty():
        prices_df = prices_df.union(
            signals.compute_competition(log_df.join(skewed_keys, keys, "semi"), keys)
        )
    store.table(specs.POLL_COMPETITION).upsert(prices_df)


def update_listing_outcomes(
    store: MarketStore,
    batch: DataFrame,
    batch_id: str,
    rules_at: Callable[[datetime], SaleRules] = SaleRules,
) -> None:
    """Label the auctions that have matured as of the latest poll.

    Only newly matured auctions, and matured auctions with a new row in the batch, are labelled.
    A late row can therefore correct an outcome or remove it from the cohort.
    """
    outcomes_table = store.table(specs.LISTING_OUTCOMES)
    bounds = get_poll_extent(batch)
    if not bounds["seen_at"]:
        return
    _upsert_auction_states(store, polls.filter_valid_rows(batch), bounds, batch_id)

    watermark = outcomes_table.bookmark()
    latest_poll = bounds["seen_at"][-1][1]
    rules = rules_at(max(latest_poll, watermark or latest_poll))
    id_ranges = bounds["auction_id"]
    needs_label = col("batch_id") == batch_id
    if watermark:
        previous_cutoff = rules_at(watermark).matured_before
        maturing_df = store.table(specs.COUNTED_SIGHTINGS).read(
            {"seen_at": [(previous_cutoff, rules.matured_before)]}
        )
        id_ranges = merge_ranges(
            [*id_ranges, *get_poll_extent(maturing_df)["auction_id"]]
        )
        needs_label |= col("first_seen") >= times.lit_ntz(previous_cutoff)
    states_df = store.table(specs.AUCTION_STATES).read({"auction_id": id_ranges})
    to_label_df = materialize(states_df.where(needs_label & history.has_matured(rules)))
    matched_df = skew_aware_join(
        history.filter_with_buyout(to_label_df),
        store.item_catalog.read(),
        ["item_id"],
        "semi",
    )
    outcomes_table.sync(
        history.labelled_cohort(matched_df, rules),
        {"auction_id": id_ranges},
        among=to_label_df,
    )
    outcomes_table.advance_bookmark(rules.as_of)


def _upsert_auction_states(
    store: MarketStore, valid_df: DataFrame, bounds: BatchBounds, batch_id: str
) -> None:
    """Merge a batch's new sightings into each auction's state: earliest values and sighting count.

    Each row records the id of the batch that last updated it, which makes replays idempotent.
    """
    sightings_table = store.table(specs.COUNTED_SIGHTINGS)
    states_table = store.table(specs.AUCTION_STATES)
    sightings_table.insert_absent(valid_df, bounds, batch_id, polls.distinct_sightings)
    new_counts_df = history.count_sightings(sightings_table.loaded_by(batch_id, bounds))
    incoming_df = polls.get_first_sightings(valid_df).join(new_counts_df, "auction_id")
    values = struct([name for name in schemas.LISTINGS.names if name != "auction_id"])
    updated_df = (
        incoming_df.unionByName(states_table.read(bounds), allowMissingColumns=True)
        .groupBy("auction_id")
        .agg(
            min_by(values, "first_seen").alias("earliest"),
            F.sum("times_seen").alias("times_seen"),
            bool_or(isnull("batch_id")).alias("has_news"),
            bool_or(col("batch_id").eqNullSafe(batch_id)).alias("is_done"),
        )
        .where("has_news AND NOT is_done")
    )
    states_table.upsert(
        updated_df.select("*", "earliest.*", lit(batch_id).alias("batch_id"))
    )
