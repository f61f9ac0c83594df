"""Queries for demand reports and data profiling."""

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import demand, history, profiles
from gavel.plans import common
from gavel.plans.common import RULES_AT_EXPORT
from gavel.rules import SaleRules


def time_left_counts(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Count matured listings by their ``time_left`` value when first seen."""
    return demand.count_by_time_left(
        history.get_matured_listings(common.market(spark, data_dir), rules)
    )


def sold_share(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Compute the sold and unsold percentages of long-running listings."""
    return demand.compute_sold_share(common.load_cohort(spark, data_dir, rules))


def best_seller_report(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Rank best sellers by item name, class, subclass, quality and whether they are equippable."""
    market = common.market(spark, data_dir)
    return demand.rank_best_sellers(
        history.build_market_cohort(market, rules), market.item_catalog
    )


def listings_by_weekday(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Count listings and sales by the weekday they were first seen."""
    return demand.count_listings_by_weekday(common.load_cohort(spark, data_dir, rules))


def sell_through_by_category(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Compute the sell-through rate and sale price by item class and quality."""
    return demand.compute_sell_through_by_category(
        common.load_cohort(spark, data_dir, rules)
    )


def sold_threshold_sweep(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Sweep the sold label's sighting threshold and count sales and priceable items at each value."""
    return demand.sweep_sold_threshold(common.load_cohort(spark, data_dir, rules))


def profile_history(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Profile the listing history: its shape, and each column's data type and non-null count."""
    history_df = history.listing_history(common.market(spark, data_dir), rules)
    return profiles.profile_history(history_df, rules)


def describe_cohort(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Compute exact summary statistics of cohort bids, buyouts, quantities and sighting counts."""
    return profiles.describe_measures(common.load_cohort(spark, data_dir, rules))


def approx_cohort_quartiles(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Compute approximate quartiles of cohort bids, buyouts, quantities and sighting counts."""
    return profiles.approximate_quartiles(common.load_cohort(spark, data_dir, rules))


def approx_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of auctions and items in the feed."""
    return profiles.approximate_market_size(common.feed(spark, data_dir))
