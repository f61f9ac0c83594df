"""Queries that set up the store, check raw input and load it."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gavel.jobs import ingest
from gavel.jobs.hourly import HourlyLoad
from gavel.operators import changes, polls, snapshots
from gavel.plans import common
from gavel.rules import BACKFILL_LIMIT
from gavel.runtime import run_concurrently, create_small_df
from gavel.schemas import LONG, STRING, make_schema
from gavel.sources import statements

LISTINGS_BY_CLASS_PATH = Path(__file__).with_name("listings_by_class.sql")
# 30 minutes after the dataset's last landed poll.
POST_SNAPSHOT_TIME = datetime(2024, 1, 10, 18, 30)

_SETUP_REPORT_SCHEMA = make_schema(
    table_name=STRING, rows_loaded=LONG, rows_after_rerun=LONG, rows_after_reset=LONG
)


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new store's row counts after the initial load, a setup rerun and a reset."""
    store = common.create_empty_store(spark)

    def count_rows() -> list[int]:
        return run_concurrently(spark, *(df.count for df in store.market()))

    store.load(common.market(spark, data_dir))
    loaded_counts = count_rows()
    store.create()
    rerun_counts = count_rows()
    store.create(reset=True)
    table_names = [table.spec.name for table in store.core_tables]
    return create_small_df(
        spark,
        zip(table_names, loaded_counts, rerun_counts, count_rows()),
        _SETUP_REPORT_SCHEMA,
    )


def run_store_sql(
    spark: SparkSession,
    data_dir: str,
    statement_file: str | Path = LISTINGS_BY_CLASS_PATH,
) -> DataFrame:
    """Run a SQL file against the market tables. The default query returns counts per item class."""
    return statements.run_statement_file(common.market(spark, data_dir), statement_file)


def read_snapshot_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the snapshot load: return the flattened valid entries without storing them."""
    entries_df = snapshots.valid_entries(
        snapshots.parse_snapshots(_read_snapshot_files(spark, data_dir))
    )
    return entries_df.select(
        "file_name", "position", "seen_at", *polls.listing_columns()
    )


def validate_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed snapshot's status and entry counts, and quarantine invalid input."""
    return ingest.validate_snapshots(
        common.create_empty_store(spark), _read_snapshot_files(spark, data_dir)
    )


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed snapshots and return all stored listings with their sighting counts."""
    store = common.create_dataset_store(spark, data_dir)
    ingest.ingest_snapshots(store, _read_snapshot_files(spark, data_dir))
    return common.read_stored_listings(store)


def ingest_snapshot_at_time(
    spark: SparkSession, data_dir: str, seen_at: datetime = POST_SNAPSHOT_TIME
) -> DataFrame:
    """Ingest the snapshots as one poll, regardless of file name, and return all stored listings."""
    store = common.create_dataset_store(spark, data_dir)
    entry_counts_df = ingest.ingest_poll(
        store, _read_snapshot_files(spark, data_dir), seen_at
    )
    listings_df = common.read_stored_listings(store)
    return listings_df.join(entry_counts_df, "auction_id", "left").fillna(
        0, "entries_received"
    )


def hourly_load(
    spark: SparkSession, data_dir: str, limit: int = BACKFILL_LIMIT
) -> DataFrame:
    """Load and backfill the landed polls in order, and report what each scheduled run added."""
    store = common.create_dataset_store(spark, data_dir)
    documents_df = common.table(spark, data_dir, "item_documents")
    return HourlyLoad(
        store, _read_snapshot_files(spark, data_dir), documents_df, limit
    ).catch_up()


def merge_feed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new auctions from their earliest poll and return all stored listings."""
    store = common.create_dataset_store(spark, data_dir)
    before_df = store.listings.read()
    ingest.merge_listings(store, common.feed(spark, data_dir))
    return changes.flag_new_rows(before_df, store.listings.read(), "auction_id")


def append_feed_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's rows to the sighting log and return a load summary per poll."""
    store = common.create_dataset_store(spark, data_dir)
    return ingest.append_sightings(store, common.feed(spark, data_dir))


def repair_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and return the stored listings that have an earlier sighting in a late-arriving poll."""
    store = common.create_dataset_store(spark, data_dir)
    return ingest.repair_first_sightings(store, common.feed(spark, data_dir))


def _read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.files(spark, data_dir, "snapshot_files")
