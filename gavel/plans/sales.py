"""Queries that build, export and refresh the listing history and its sold label."""

from pyspark.sql import DataFrame, SparkSession

from gavel.jobs import ingest, refresh
from gavel.operators import changes, history
from gavel.operators.selection import take_lowest
from gavel.plans import common
from gavel.plans.common import RULES_AFTER_FEED, RULES_AT_EXPORT
from gavel.rules import SaleRules
from gavel.runtime import create_scratch_folder
from gavel.sources.csv_reports import read_report, write_report


def sighting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls each auction appeared in, with its first and last seen timestamps."""
    return history.count_sightings(common.market(spark, data_dir).sightings)


def listing_history(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Return matured listings that had a buyout, with their sighting count and item attributes."""
    return history.listing_history(common.market(spark, data_dir), rules)


def history_csv_export(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    export: str | None = None,
) -> DataFrame:
    """Export the listing history to CSV and read it back."""
    history_df = listing_history(spark, data_dir, rules)
    export = export or create_scratch_folder(spark)
    write_report(history_df, export)
    return read_report(spark, export, history_df.schema)


def labelled_cohort(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Return each matured long-running listing with its unit price and sold label."""
    return common.load_cohort(spark, data_dir, rules).select(
        "auction_id",
        "item_id",
        "quantity",
        "first_seen",
        "times_seen",
        "buyout_price",
        "unit_price",
        "sold",
    )


def cohort_preview(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    rows: int = 5,
) -> DataFrame:
    """Return the first ``rows`` labelled listings by auction id, to spot-check the sold label."""
    columns = (
        "auction_id",
        "item_name",
        "quantity",
        "time_left",
        "item_class",
        "times_seen",
        "sold",
    )
    return take_lowest(
        common.load_cohort(spark, data_dir, rules).select(*columns), "auction_id", rows
    )


def refresh_history(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AFTER_FEED,
    earlier: SaleRules = RULES_AT_EXPORT,
) -> DataFrame:
    """Ingest the feed, refresh the stored history table and return the inserted or updated rows."""
    store = common.create_dataset_store(spark, data_dir)
    history_table = store.table(refresh.HISTORY)
    refresh.refresh_history(store, earlier)
    before_df = history_table.read()
    ingested = ingest.ingest_feed(store, common.feed(spark, data_dir))
    refresh.refresh_history(store, rules, ingested)
    return changes.diff_history(before_df, history_table.read())
