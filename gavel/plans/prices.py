"""Queries for historical and competitor prices."""

from pyspark.sql import DataFrame, SparkSession

from gavel.jobs import ingest, pricing, refresh
from gavel.operators import changes, hindsight, signals, snapshots
from gavel.operators.history import build_market_cohort
from gavel.plans import common
from gavel.plans.common import RULES_AFTER_FEED, RULES_AT_EXPORT
from gavel.rules import SaleRules


def historical_prices(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Compute each item's historical price: the exact median unit price of its sales."""
    return signals.historical_prices(common.load_cohort(spark, data_dir, rules))


def approx_historical_prices(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Approximate each item's historical price in a single pass."""
    return signals.approximate_historical_prices(
        common.load_cohort(spark, data_dir, rules)
    )


def historical_price_by_day(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Compute the cumulative historical price and the daily median per item and day."""
    return hindsight.compute_historical_price_by_day(
        common.load_cohort(spark, data_dir, rules)
    )


def hourly_competition(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Compute the median and lowest unit price of new listings per item and hour."""
    return signals.compute_hourly_competition(
        common.load_cohort(spark, data_dir, rules)
    )


def competition_at_listing(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Compute each cohort listing's competition when first seen, including the undercut count."""
    market = common.market(spark, data_dir)
    return hindsight.competition_at_listing(build_market_cohort(market, rules), market)


def live_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyable listings in the latest poll with their stack and unit prices."""
    return common.load_live_market(spark, data_dir)


def snapshot_live_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live market from the latest landed snapshots instead of the feed."""
    return snapshots.live_market(common.files(spark, data_dir, "snapshot_files"))


def live_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and lowest unit price of each item on the live market."""
    return signals.compute_competition(common.load_live_market(spark, data_dir))


def relative_item_prices(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Compare each item's lowest live price with its live median and historical price."""
    prices_df = historical_prices(spark, data_dir, rules)
    return signals.relative_item_prices(
        prices_df, common.load_live_market(spark, data_dir)
    )


def request_signals(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Enrich each price request with its item's historical price, live competition and attributes."""
    market = common.market(spark, data_dir)
    live_df = common.load_live_market(spark, data_dir)
    requests_df = common.table(spark, data_dir, "quote_requests").drop("requested_at")
    return signals.attach_signals(
        requests_df, pricing.compute_market_signals(market, live_df, rules)
    )


def refresh_historical_prices(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AFTER_FEED,
    earlier: SaleRules = RULES_AT_EXPORT,
) -> DataFrame:
    """Diff the stored historical price table before and after ingesting the feed."""
    store = common.create_dataset_store(spark, data_dir)
    prices_table = store.table(refresh.HISTORICAL_PRICES)
    refresh.refresh_historical_prices(store, earlier)
    before_df = prices_table.read()
    ingest.ingest_feed(store, common.feed(spark, data_dir))
    refresh.refresh_historical_prices(store, rules)
    return changes.diff_prices(before_df, prices_table.read())


def rebuild_prices_from_feed(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AFTER_FEED
) -> DataFrame:
    """Rebuild a store from the feed only and aggregate listings, sales and historical price per item."""
    store = common.create_empty_store(spark)
    ingest.ingest_feed(store, common.feed(spark, data_dir))
    market = store.market()._replace(
        item_catalog=common.market(spark, data_dir).item_catalog
    )
    sales_df = signals.aggregate_sales_by_group(
        build_market_cohort(market, rules), ["item_id"]
    )
    return sales_df.withColumnRenamed("median_sold_price", "historical_price")
