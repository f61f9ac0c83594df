"""Subcommands that run a streaming job on a landing folder."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas
from gavel.cli import options
from gavel.cli.options import (
    LIVE_SOURCE_OPTIONS,
    MODEL_OPTION,
    SALE_RULE_OPTIONS,
    STORE_OPTION,
    option,
)
from gavel.jobs.pricing import Appraiser
from gavel.sources import landing
from gavel.sources.store import MarketStore
from gavel.streaming import events, health, loads, views
from gavel.streaming.runner import BatchHandler, run_counting_stream, run_stream

commands = options.CommandGroup()

STREAM_OPTIONS = (
    option("landing", "folder in which the input lands"),
    option("checkpoint", "folder in which this job saves its progress"),
    option(
        "--every",
        "run on at this interval, such as '1 hour' (default: catch up and end)",
    ),
    option("--max-files", "most files in one batch", type=int),
)
BACKFILL_OPTION = option(
    "--documents", "item documents from which to backfill after each loaded batch"
)

FEED_JOBS = {
    "new-listings": events.emit_new_listings,
    "underpriced-alerts": events.raise_underpriced_alerts,
    "live-market": views.update_live_market,
    "poll-competition": views.update_poll_competition,
}
COUNTING_FEED_JOBS = {"listing-outcomes": views.update_listing_outcomes}


@commands.declare(STORE_OPTION, *STREAM_OPTIONS, BACKFILL_OPTION)
def watch_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Load JSON snapshots into the store as they land."""
    stream_df = landing.read_file_stream(spark, args.landing, args.max_files)
    batch_handler = _build_load_step(
        partial(loads.snapshot_load, folder=args.landing), spark, args
    )
    with landing.driver_side_listing(spark, args.landing):
        _run_streaming_job(stream_df, batch_handler, args)


@commands.declare(STORE_OPTION, *STREAM_OPTIONS, BACKFILL_OPTION)
def watch_feed(spark: SparkSession, args: Namespace) -> None:
    """Load raw poll rows into the store as they land."""
    _run_streaming_job(
        _read_feed_stream(spark, args),
        _build_load_step(loads.feed_load, spark, args),
        args,
    )


@commands.declare(
    option("job", "the table to maintain", choices=FEED_JOBS | COUNTING_FEED_JOBS),
    STORE_OPTION,
    *STREAM_OPTIONS
)
def maintain(spark: SparkSession, args: Namespace) -> None:
    """Keep one derived table up to date from raw poll rows as they land."""
    batch_handler = partial(
        (FEED_JOBS | COUNTING_FEED_JOBS)[args.job], MarketStore(spark, args.store)
    )
    runner = run_counting_stream if args.job in COUNTING_FEED_JOBS else run_stream
    runner(batch_handler, _read_feed_stream(spark, args), args.checkpoint, args.every)


@commands.declare(STORE_OPTION, *STREAM_OPTIONS)
def watch_feed_health(spark: SparkSession, args: Namespace) -> None:
    """Keep hourly counts of the raw poll rows that land, and of the unusable and late ones."""
    batch_handler = partial(health.update_feed_health, MarketStore(spark, args.store))
    run_counting_stream(
        batch_handler, _read_feed_stream(spark, args), args.checkpoint, args.every
    )


@commands.declare(
    STORE_OPTION,
    MODEL_OPTION,
    *STREAM_OPTIONS,
    *LIVE_SOURCE_OPTIONS,
    *SALE_RULE_OPTIONS
)
def watch_requests(spark: SparkSession, args: Namespace) -> None:
    """Answer price requests as they land, into the store's quotes table."""
    store, rules = options.get_store_and_rules(spark, args)
    appraiser = Appraiser.load(
        args.model, store.market(), options.live_market(spark, args), rules
    )
    stream_df = landing.read_row_stream(
        spark, args.landing, schemas.QUOTE_REQUESTS, args.max_files
    )
    _run_streaming_job(
        stream_df, partial(events.answer_requests, store, appraiser), args
    )


def _build_load_step(make_load, spark: SparkSession, args: Namespace) -> BatchHandler:
    store = MarketStore(spark, args.store)
    if not args.documents:
        return make_load(store)
    read_documents = partial(options.item_documents, spark, args)
    return loads.with_backfill(make_load(store), store, read_documents)


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return landing.read_row_stream(
        spark, args.landing, schemas.AUCTION_FEED, args.max_files
    )


def _run_streaming_job(
    stream_df: DataFrame, batch_handler: BatchHandler, args: Namespace
) -> None:
    run_stream(batch_handler, stream_df, args.checkpoint, args.every)
