"""Batch handlers that ingest streamed snapshots or raw poll rows into the store's core tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from gavel.jobs import ingest
from gavel.jobs.backfill import CatalogBackfill
from gavel.operators.polls import ARRIVAL_ORDER
from gavel.sources import landing
from gavel.sources.extents import BatchBounds
from gavel.sources.store import MarketStore
from gavel.streaming.runner import BatchHandler

BatchLoader = Callable[[DataFrame], BatchBounds]


def snapshot_load(store: MarketStore, folder: str) -> BatchLoader:
    """Return a loader for the snapshot files in ``folder`` that also quarantines empty files."""

    def load_batch(batch: DataFrame) -> BatchBounds:
        files_df = landing.rebalance_files_by_size(batch).union(
            landing.empty_files(batch.sparkSession, folder)
        )
        return ingest.ingest_snapshots(store, files_df)

    return load_batch


def feed_load(store: MarketStore) -> BatchLoader:
    """Return a loader for batches of poll rows.

    A listing keeps the values of its first row to arrive. Unlike the row from the earliest poll,
    that row does not depend on batch boundaries.
    """
    return partial(ingest.ingest_feed, store, order=ARRIVAL_ORDER)


def make_listing_loader(store: MarketStore) -> BatchLoader:
    """Return a loader like :func:`feed_load` that does not write the sighting log."""
    return partial(ingest.merge_listings, store, order=ARRIVAL_ORDER)


def with_backfill(
    loader: BatchLoader, store: MarketStore, read_documents: Callable[[], DataFrame]
) -> BatchHandler:
    """Wrap ``loader`` to backfill all missing items after each batch, re-reading the documents."""
    backfill = CatalogBackfill(store, limit=None)

    def handle_batch(batch: DataFrame) -> None:
        bounds = loader(batch)
        backfill.run(read_documents(), bounds)

    return handle_batch
