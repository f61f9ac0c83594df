"""Queries for the item catalog and its backfill."""

from pyspark.sql import DataFrame, SparkSession

from gavel.jobs.backfill import CatalogBackfill
from gavel.operators import changes, items
from gavel.plans import common
from gavel.rules import BACKFILL_LIMIT
from gavel.runtime import repartition_to_cores, create_scratch_folder
from gavel.sources.csv_reports import write_report


def item_vendor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item catalog with the price a vendor pays for each item, in gold."""
    return items.with_vendor_price(common.market(spark, data_dir).item_catalog)


def read_item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each item response into a row marked valid, incomplete or unreadable."""
    return items.parse_item_documents(_read_item_documents(spark, data_dir)).drop(
        "fetched_at", "body"
    )


def missing_item_ids(
    spark: SparkSession, data_dir: str, limit: int = BACKFILL_LIMIT
) -> DataFrame:
    """Return listed items missing from the catalog, flagging those in the next backfill batch."""
    return items.build_backfill_queue(_find_missing_items(spark, data_dir), limit)


def backfill_items(
    spark: SparkSession, data_dir: str, limit: int = BACKFILL_LIMIT
) -> DataFrame:
    """Backfill the ``limit`` lowest missing item ids and return the inserted catalog rows."""
    store = common.create_dataset_store(spark, data_dir)
    before_df = store.item_catalog.read()
    CatalogBackfill(store, limit).run(common.table(spark, data_dir, "item_documents"))
    return store.item_catalog.read().join(before_df, "item_id", "anti")


def backfill_all_items(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Run an unlimited backfill, write still-missing ids to CSV and return the full catalog."""
    store = common.create_dataset_store(spark, data_dir)
    before_df = store.item_catalog.read()
    result = CatalogBackfill(store, limit=None).run(
        _read_item_documents(spark, data_dir)
    )
    write_report(result.still_missing, report or create_scratch_folder(spark))
    return changes.flag_new_rows(before_df, store.item_catalog.read(), "item_id")


def backfill_until_stalled(
    spark: SparkSession, data_dir: str, limit: int = BACKFILL_LIMIT
) -> DataFrame:
    """Simulate repeated backfills to find which items load, always fail or are blocked by failures."""
    documents_df = _read_item_documents(spark, data_dir)
    return items.simulate_backfill(
        _find_missing_items(spark, data_dir), documents_df, limit
    )


def _find_missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    market = common.market(spark, data_dir)
    return items.find_missing_items(market.listings, market.item_catalog)


def _read_item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(common.table(spark, data_dir, "item_documents"))
