"""Ingest polls: store each listing as it was first seen, and log every sighting.

Writes are idempotent and independent: each inserts only the rows missing from its own table. They
can therefore run concurrently, and rerunning a partially failed load completes it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, count, lit

from gavel.operators import polls, snapshots
from gavel.runtime import cached, materialize, run_concurrently, repartition_by_size
from gavel.sources.extents import BatchBounds, compute_batch_bounds
from gavel.sources.specs import REJECTED_FEED_ROWS, REJECTED_SNAPSHOTS
from gavel.sources.store import MarketStore


def ingest_snapshots(store: MarketStore, files: DataFrame) -> BatchBounds:
    """Load ``(file_name, body)`` snapshots, quarantine bad data, and return the batch bounds."""
    with cached(snapshots.parse_snapshots(files)) as parsed:
        bounds, _ = run_concurrently(
            store.spark,
            lambda: load_valid_entries(store, parsed),
            lambda: quarantine_snapshots(store, parsed),
        )
    return bounds


def ingest_poll(store: MarketStore, files: DataFrame, seen_at: datetime) -> DataFrame:
    """Load arbitrarily named snapshots as one poll, and return ``entries_received`` per auction.

    File names can repeat across polls, so quarantined names are prefixed with the poll time.
    """
    parsed = materialize(snapshots.parse_snapshots(files, seen_at))
    prefixed_name = concat(lit(f"{seen_at.isoformat()}/"), "file_name")
    run_concurrently(
        store.spark,
        lambda: load_valid_entries(store, parsed),
        lambda: quarantine_snapshots(
            store, parsed.withColumn("file_name", prefixed_name)
        ),
    )
    entries = snapshots.valid_entries(parsed)
    return entries.groupBy("auction_id").agg(count("*").alias("entries_received"))


def validate_snapshots(store: MarketStore, files: DataFrame) -> DataFrame:
    """Quarantine invalid files and entries without loading data, and return a per-file summary."""
    parsed = snapshots.parse_snapshots(files)
    validation_results = materialize(
        parsed.drop(*polls.REQUIRED_FIELDS, *polls.OPTIONAL_FIELDS)
    )
    quarantine_snapshots(store, validation_results)
    return snapshots.summarise_files(validation_results)


def load_valid_entries(
    store: MarketStore, parsed: DataFrame, load_id: str | None = None
) -> BatchBounds:
    """Load the valid entries of parsed snapshots and return the batch bounds."""
    entries = snapshots.valid_entries(parsed)
    bounds = get_poll_extent(entries)
    listings = polls.get_first_sightings(entries, snapshots.ENTRY_ORDER)
    run_concurrently(
        store.spark,
        lambda: store.listings.insert_absent(listings, bounds, load_id),
        lambda: store.sightings.insert_absent(
            entries, bounds, load_id, polls.distinct_sightings
        ),
    )
    return bounds


def quarantine_snapshots(store: MarketStore, parsed: DataFrame) -> None:
    """Write invalid files and entries to the quarantine table with their rejection reasons."""
    store.table(REJECTED_SNAPSHOTS).insert_absent(
        snapshots.get_rejected_entries(parsed)
    )


def ingest_feed(
    store: MarketStore, feed: DataFrame, order: Sequence[str] = polls.POLL_ORDER
) -> BatchBounds:
    """Load raw poll rows into the listings and sightings tables, and return the batch bounds."""
    bounds = get_poll_extent(feed)
    run_concurrently(
        store.spark,
        lambda: _insert_listings(store, feed, order, bounds),
        lambda: _insert_sightings(store, feed, bounds),
        lambda: _quarantine_rejected_rows(store, feed, bounds),
    )
    return bounds


def merge_listings(
    store: MarketStore, feed: DataFrame, order: Sequence[str] = polls.POLL_ORDER
) -> BatchBounds:
    """Load only the listings from raw poll rows, and return the batch bounds."""
    bounds = get_poll_extent(feed)
    run_concurrently(
        store.spark,
        lambda: _insert_listings(store, feed, order, bounds),
        lambda: _quarantine_rejected_rows(store, feed, bounds),
    )
    return bounds


def append_sightings(store: MarketStore, feed: DataFrame) -> DataFrame:
    """Load only the sightings from raw poll rows, and return a per-poll row reconciliation."""
    bounds = get_poll_extent(feed)
    time_bounds = {"seen_at": bounds["seen_at"]}
    existing = store.sightings.read(time_bounds)
    _insert_sightings(store, feed, bounds)
    return polls.reconcile_sightings(feed, existing, store.sightings.read(time_bounds))


def repair_first_sightings(store: MarketStore, feed: DataFrame) -> DataFrame:
    """Upsert listings that have an earlier sighting in a late-arriving poll.

    Returns the corrected listings, with their previous timestamp in ``old_first_seen``.
    """
    bounds = get_poll_extent(feed)
    existing = store.listings.read(bounds)
    repaired = store.listings.upsert(
        polls.get_first_sighting_corrections(existing, polls.filter_valid_rows(feed))
    )
    old_first_seen = existing.join(repaired, "auction_id", "semi").selectExpr(
        "auction_id", "first_seen AS old_first_seen"
    )
    return store.listings.read(bounds).join(old_first_seen, "auction_id")


def get_poll_extent(df: DataFrame) -> BatchBounds:
    """Return the ``auction_id`` and ``seen_at`` ranges of a batch of poll rows."""
    return compute_batch_bounds(df, "auction_id", "seen_at")


def _insert_listings(
    store: MarketStore, feed: DataFrame, order: Sequence[str], bounds: BatchBounds
) -> None:
    columns = dict.fromkeys(
        [*polls.REQUIRED_FIELDS, *polls.OPTIONAL_FIELDS, "seen_at", *order]
    )
    # Finding first sightings requires a sort. Repartition so no task buffers a whole file split.
    valid_df = repartition_by_size(
        polls.filter_valid_rows(feed).select(*columns), ["auction_id"]
    )
    store.listings.insert_absent(polls.get_first_sightings(valid_df, order), bounds)


def _insert_sightings(store: MarketStore, feed: DataFrame, bounds: BatchBounds) -> None:
    valid_df = polls.filter_valid_rows(feed)
    store.sightings.insert_absent(
        valid_df, bounds, find_absent=polls.distinct_sightings
    )


def _quarantine_rejected_rows(
    store: MarketStore, feed: DataFrame, bounds: BatchBounds
) -> None:
    store.table(REJECTED_FEED_ROWS).insert_absent(polls.get_rejected_rows(feed), bounds)
