"""Subcommands that initialize, load and maintain the store."""

from argparse import Namespace

from pyspark.sql import SparkSession

from gavel import schemas
from gavel.cli import options
from gavel.cli.options import (
    DATABASE_OPTIONS,
    DOCUMENTS_OPTION,
    LIMIT_OPTION,
    REPORT_OPTION,
    SALE_RULE_OPTIONS,
    SNAPSHOTS_OPTION,
    STORE_OPTION,
    option,
)
from gavel.jobs import ingest, refresh
from gavel.jobs.backfill import CatalogBackfill
from gavel.jobs.hourly import HourlyLoad
from gavel.operators.history import Market
from gavel.runtime import materialize
from gavel.sources import landing
from gavel.sources.database import RELATIONAL_LAYOUT, STORE_LAYOUT
from gavel.sources.dataset import Dataset
from gavel.sources.store import MarketStore
from gavel.sources.table import Table
from gavel.streaming.views import update_live_market

commands = options.CommandGroup()

LAYOUTS = {"relational": RELATIONAL_LAYOUT, "store": STORE_LAYOUT}


@commands.declare(
    STORE_OPTION,
    option("--reset", "empty all tables first", action="store_true"),
    option("--load", "dataset whose listings, sightings and catalog are copied in"),
    option("--adopt", "dataset that a new store reads in place, without copying it"),
)
def init_store(spark: SparkSession, args: Namespace) -> None:
    """Set up the store's tables. Existing rows are kept unless --reset is given."""
    store = MarketStore(spark, args.store)
    if args.adopt:
        store.adopt(Dataset(spark, args.adopt))
    else:
        store.create(args.reset)
    if args.reset:
        _print_superseded_folders(store.tables())
    if args.load:
        store.load(Dataset(spark, args.load).market())


@commands.declare(
    STORE_OPTION,
    *DATABASE_OPTIONS,
    option("--layout", "table and column names", choices=LAYOUTS, default="relational"),
)
def import_database(spark: SparkSession, args: Namespace) -> None:
    """Copy the rows that the store lacks from a relational database."""
    market = options.build_database(spark, args).market(LAYOUTS[args.layout])
    # The load scans its input twice, so materialize it to read from the database only once.
    materialized_market = Market(*(materialize(table) for table in market))
    MarketStore(spark, args.store).create().load(materialized_market)


@commands.declare(
    STORE_OPTION,
    SNAPSHOTS_OPTION,
    option(
        "--seen-at",
        "load files of any name as one poll at this time",
        type=options.utc_time,
    ),
)
def ingest_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Load landed snapshots into listings and sightings."""
    store = MarketStore(spark, args.store)
    files_df = landing.read_files(spark, args.snapshots)
    if args.seen_at:
        ingest.ingest_poll(store, files_df, args.seen_at)
    else:
        ingest.ingest_snapshots(store, files_df)


@commands.declare(STORE_OPTION, SNAPSHOTS_OPTION, REPORT_OPTION)
def validate_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Check landed snapshots and quarantine what is bad, without loading them."""
    files_df = landing.read_files(spark, args.snapshots)
    options.output(
        ingest.validate_snapshots(MarketStore(spark, args.store), files_df), args.report
    )


@commands.declare(
    STORE_OPTION,
    option("feed", "Parquet table of raw poll rows"),
    option(
        "--repair",
        "also correct listings that these polls saw earlier",
        action="store_true",
    ),
)
def ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Load a backlog of raw poll rows into listings and sightings."""
    store = MarketStore(spark, args.store)
    feed_df = landing.read_rows(spark, args.feed, schemas.AUCTION_FEED)
    if args.repair:
        ingest.repair_first_sightings(store, feed_df)
    ingest.ingest_feed(store, feed_df)


@commands.declare(STORE_OPTION, DOCUMENTS_OPTION, LIMIT_OPTION, REPORT_OPTION)
def backfill_items(spark: SparkSession, args: Namespace) -> None:
    """Add listed but unknown items to the catalog, and report the ids that remain missing."""
    backfill = CatalogBackfill(MarketStore(spark, args.store), args.limit)
    result = backfill.run(options.item_documents(spark, args))
    print(
        f"Added {result.items_added} of {result.ids_requested} requested items. Still missing:"
    )
    options.output(result.still_missing, args.report)


@commands.declare(
    STORE_OPTION,
    SNAPSHOTS_OPTION,
    DOCUMENTS_OPTION,
    LIMIT_OPTION,
    option(
        "--poll", "the one poll to run (default: all unfinished)", type=options.utc_time
    ),
)
def hourly_load(spark: SparkSession, args: Namespace) -> None:
    """The scheduled load: per landed poll, store its snapshot and then backfill items."""
    files_df = landing.read_files(spark, args.snapshots)
    documents_df = options.item_documents(spark, args)
    job = HourlyLoad(MarketStore(spark, args.store), files_df, documents_df, args.limit)
    runs_df = job.run(args.poll) if args.poll else job.catch_up()
    options.output(runs_df.orderBy("seen_at", ascending=False))


@commands.declare(
    STORE_OPTION,
    *SALE_RULE_OPTIONS,
    option("--feed", "Parquet poll rows whose newest poll becomes the live market"),
)
def refresh_tables(spark: SparkSession, args: Namespace) -> None:
    """Bring the store's history and price tables up to date, and with --feed its live market."""
    store, rules = options.get_store_and_rules(spark, args)
    refresh.refresh_history(store, rules)
    refresh.refresh_historical_prices(store, rules)
    if args.feed:
        update_live_market(store, landing.read_latest_poll(spark, args.feed))


@commands.declare(
    STORE_OPTION, option("tables", "tables to compact (default: all)", nargs="*")
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite tables into few sorted files, and print the folders that are no longer needed."""
    tables_by_name = {
        table.spec.name: table for table in MarketStore(spark, args.store).tables()
    }
    if unknown_names := set(args.tables) - tables_by_name.keys():
        args.usage_error(f"the store has no table {', '.join(sorted(unknown_names))}")
    tables = [tables_by_name[name] for name in args.tables or tables_by_name]
    for table in tables:
        table.compact()
    _print_superseded_folders(tables)


def _print_superseded_folders(tables: list[Table]) -> None:
    for table in tables:
        for folder in table.superseded():
            print(f"No longer needed: {folder}")
