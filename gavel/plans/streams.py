"""Queries that replay a dataset's raw input through a streaming job and return its final table.

The input is split into ``deliveries`` chunks, and the job restarts from its checkpoint for each.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gavel.plans import common
from gavel.plans.common import RULES_AT_EXPORT
from gavel.rules import SaleRules
from gavel.runtime import create_scratch_folder
from gavel.sources import specs
from gavel.streaming import events, health, loads, views
from gavel.streaming.replay import DEFAULT_DELIVERIES, replay_files, replay_rows
from gavel.streaming.runner import (
    BatchHandlerWithId,
    BatchHandler,
    run_counting_stream,
    run_stream,
)


def stream_snapshot_files(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Stream snapshots from a landing folder and return all stored listings with sighting counts."""
    store = common.create_dataset_store(spark, data_dir)
    files_df = common.files(spark, data_dir, "snapshot_files")
    landing_dir = create_scratch_folder(spark)
    replay_files(
        files_df,
        landing_dir,
        partial(run_stream, loads.snapshot_load(store, landing_dir)),
        deliveries,
    )
    return common.read_stored_listings(store)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Ingest the feed as a stream and return all stored listings with sighting counts."""
    store = common.create_dataset_store(spark, data_dir)
    _replay_feed(spark, data_dir, loads.feed_load(store), deliveries)
    return common.read_stored_listings(store)


def stream_item_backfill(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Backfill the catalog after each micro-batch of listings and return the inserted items."""
    store = common.create_dataset_store(spark, data_dir)
    before_df = store.item_catalog.read()
    read_documents = partial(common.table, spark, data_dir, "item_documents")
    batch_handler = loads.with_backfill(
        loads.make_listing_loader(store), store, read_documents
    )
    _replay_feed(spark, data_dir, batch_handler, deliveries)
    return store.item_catalog.read().join(before_df, "item_id", "anti")


def stream_new_listings(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Emit each auction once, when it first appears in the stream."""
    store = common.create_empty_store(spark)
    _replay_feed(spark, data_dir, partial(events.emit_new_listings, store), deliveries)
    return store.table(specs.NEW_LISTINGS).read()


def stream_underpriced_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Emit one alert per auction, the first time it appears below the vendor price."""
    store = common.create_dataset_store(spark, data_dir)
    _replay_feed(
        spark, data_dir, partial(events.raise_underpriced_alerts, store), deliveries
    )
    return store.table(specs.UNDERPRICED_ALERTS).read()


def stream_live_market(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Maintain the live market table, replacing its contents when a newer poll arrives."""
    store = common.create_empty_store(spark)
    _replay_feed(spark, data_dir, partial(views.update_live_market, store), deliveries)
    return store.table(specs.LIVE_MARKET).read()


def stream_poll_competition(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Maintain the median and lowest unit price per item and poll, updating as late rows arrive."""
    store = common.create_empty_store(spark)
    _replay_feed(
        spark, data_dir, partial(views.update_poll_competition, store), deliveries
    )
    return store.table(specs.POLL_COMPETITION).read()


def stream_listing_outcomes(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Label each long-running auction in the stream as sold or unsold once it has matured."""
    store = common.create_dataset_store(spark, data_dir)
    _replay_feed_with_batch_ids(
        spark, data_dir, partial(views.update_listing_outcomes, store), deliveries
    )
    return store.table(specs.LISTING_OUTCOMES).read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Count total, invalid and late feed rows per arrival hour."""
    store = common.create_empty_store(spark)
    _replay_feed_with_batch_ids(
        spark, data_dir, partial(health.update_feed_health, store), deliveries
    )
    return store.table(specs.FEED_HEALTH).read()


def stream_quotes(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    rules: SaleRules = RULES_AT_EXPORT,
    model_folder: str | None = None,
) -> DataFrame:
    """Quote each price request as it arrives, loading the price signals and model only once."""
    store = common.create_empty_store(spark)
    appraiser = common.build_appraiser(
        spark, data_dir, rules, common.load_live_market(spark, data_dir), model_folder
    )
    requests_df = common.table(spark, data_dir, "quote_requests")
    batch_handler = partial(events.answer_requests, store, appraiser)
    replay_rows(
        requests_df, "request_id", partial(run_stream, batch_handler), deliveries
    )
    return store.table(specs.QUOTES).read()


def _replay_feed(
    spark: SparkSession, data_dir: str, step: BatchHandler, deliveries: int
) -> None:
    replay_rows(
        common.feed(spark, data_dir), "landed_at", partial(run_stream, step), deliveries
    )


def _replay_feed_with_batch_ids(
    spark: SparkSession, data_dir: str, step: BatchHandlerWithId, deliveries: int
) -> None:
    job = partial(run_counting_stream, step)
    replay_rows(common.feed(spark, data_dir), "landed_at", job, deliveries)
