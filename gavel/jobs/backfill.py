"""Backfill listed items that are missing from the item catalog, using item documents."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from gavel.operators import items
from gavel.operators.selection import take_lowest
from gavel.rules import BACKFILL_LIMIT
from gavel.runtime import cached, materialize, run_concurrently, scratch_scope
from gavel.sources.extents import BatchBounds
from gavel.sources.specs import REJECTED_ITEM_DOCUMENTS, WANTED_ITEMS
from gavel.sources.store import MarketStore
from gavel.sources.table import Table


class BackfillReport(NamedTuple):
    """Summary of one backfill run. ``still_missing`` holds the item ids not yet in the catalog."""

    ids_requested: int
    items_added: int
    ids_still_missing: int
    still_missing: DataFrame


class CatalogBackfill:
    """Backfills the ``limit`` lowest missing item ids per run, or all of them if it is None.

    The first run scans all listings for missing items and tracks them in the ``WANTED_ITEMS``
    table. Later runs can be incremental, reading only that table and the newly loaded listings.
    """

    def __init__(self, store: MarketStore, limit: int | None = BACKFILL_LIMIT):
        self.store = store
        self.limit = limit
        self.quarantine = store.table(REJECTED_ITEM_DOCUMENTS)
        self.wanted = store.table(WANTED_ITEMS)
        self._notes_are_complete = False

    def run(
        self,
        documents: DataFrame,
        batch_bounds: BatchBounds | None = None,
        load_id: str | None = None,
    ) -> BackfillReport:
        """Run one backfill after the listings within ``batch_bounds`` have been stored.

        Invalid documents are quarantined and never parsed again. A retry with the same
        ``load_id`` selects the same ids rather than the next batch, and reports the same counts.
        """
        catalog = self.store.item_catalog
        with scratch_scope():
            missing_df = materialize(self._missing_ids(batch_bounds, load_id))
            requested_df = items.filter_documents_by_item(
                documents, take_lowest(missing_df, "item_id", self.limit)
            )
            unprocessed_df = requested_df.join(
                self.quarantine.read(), ["fetch_id", "item_id"], "anti"
            )
            untracked_df = missing_df.join(self.wanted.stored_keys(), "item_id", "anti")
            with cached(items.parse_item_documents(unprocessed_df)) as parsed_df:
                missing_count, added_count, *_ = run_concurrently(
                    self.store.spark,
                    missing_df.count,
                    lambda: _insert_if_nonempty(
                        catalog, items.build_catalog_rows(parsed_df), load_id
                    ),
                    lambda: _insert_if_nonempty(
                        self.quarantine, items.get_rejected_documents(parsed_df)
                    ),
                    lambda: _insert_if_nonempty(self.wanted, untracked_df),
                )
        self._notes_are_complete = True
        still_missing_df = self.wanted.read().join(
            catalog.stored_keys(), "item_id", "anti"
        )
        requested_count = (
            missing_count if self.limit is None else min(self.limit, missing_count)
        )
        return BackfillReport(
            requested_count, added_count, missing_count - added_count, still_missing_df
        )

    def forget(self) -> None:
        """Force a full scan on the next run. Call after storing listings without a backfill."""
        self._notes_are_complete = False

    def _missing_ids(
        self, batch_bounds: BatchBounds | None, load_id: str | None
    ) -> DataFrame:
        catalog = self.store.item_catalog
        listings_df = self.store.listings.read(
            batch_bounds if self._notes_are_complete else None
        )
        candidate_ids_df = listings_df.select("item_id").union(self.wanted.read())
        missing_df = items.find_missing_items(
            candidate_ids_df, catalog.stored_keys()
        ).select("item_id")
        return (
            missing_df.union(catalog.loaded_by(load_id).select("item_id"))
            if load_id
            else missing_df
        )


def _insert_if_nonempty(table: Table, df: DataFrame, load_id: str | None = None) -> int:
    """Insert any new rows and return the input row count.

    Most runs have nothing to insert, so the write is skipped to avoid accumulating empty files.
    """
    row_count = df.count()
    if row_count:
        table.insert_absent(df, load_id=load_id)
    return row_count
