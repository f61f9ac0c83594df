"""Build the sales history by selecting matured listings and labelling those that sold."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead

from gavel import schemas
from gavel.functions import money, times
from gavel.operators.skew import can_broadcast, skew_aware_join
from gavel.rules import SaleRules
from gavel.runtime import materialize, repartition_by_size

# Memory needed to sort a listing joined to its item and sighting counts, relative to a narrow row.
HISTORY_ROW_WEIGHT = 8


class Market(NamedTuple):
    """The three source tables that describe a market."""

    listings: DataFrame
    sightings: DataFrame
    item_catalog: DataFrame


def count_sightings(sightings: DataFrame) -> DataFrame:
    """Return each auction's sighting count and its first and last sighting times."""
    return sightings.groupBy("auction_id").agg(
        count("*").alias("times_seen"),
        F.min("seen_at").alias("first_seen_at"),
        F.max("seen_at").alias("last_seen_at"),
    )


def count_listings_by_item(listings: DataFrame) -> DataFrame:
    """Return each item's listing ``count``, which skew-aware joins use to detect hot keys."""
    return listings.groupBy("item_id").count()


def get_next_poll_times(sightings: DataFrame) -> DataFrame:
    """Return each distinct ``seen_at`` with its ``next_poll`` time, which is null for the last.

    The window over timestamps is partitioned by hour, and only the hours are sorted globally. This
    preserves parallelism even when every row has a distinct timestamp.
    """
    polls = materialize(sightings.select("seen_at").distinct())
    polls = polls.withColumn("hour", times.hour_start("seen_at"))
    first_poll_by_hour = polls.groupBy("hour").agg(F.min("seen_at").alias("opening"))
    first_in_next_hour = (
        lead("opening").over(Window.orderBy("hour")).alias("next_opening")
    )
    next_in_hour = lead("seen_at").over(Window.partitionBy("hour").orderBy("seen_at"))
    next_poll = coalesce(next_in_hour, "next_opening").alias("next_poll")
    polls = polls.join(first_poll_by_hour.select("hour", first_in_next_hour), "hour")
    return materialize(polls.select("seen_at", next_poll))


def has_matured(rules: SaleRules) -> Column:
    """Return whether a listing was first seen long enough ago for its outcome to be final."""
    return col("first_seen") < times.lit_ntz(rules.matured_before)


def is_long_running(rules: SaleRules) -> Column:
    """Return whether a listing's initial duration is the one for which a sale can be inferred."""
    return col("time_left") == rules.duration


def vanished_early(rules: SaleRules) -> Column:
    """Return whether a long-running listing disappeared before it could have expired."""
    return col("times_seen") <= rules.max_sightings


def filter_with_buyout(listings: DataFrame) -> DataFrame:
    """Filter to listings with a positive buyout, adding ``buyout_price`` in gold."""
    return listings.withColumn("buyout_price", money.to_gold("buyout")).where(
        "buyout_price > 0"
    )


def get_matured_listings(market: Market, rules: SaleRules) -> DataFrame:
    """Return matured listings with a buyout, joined to the catalog and :func:`count_sightings`.

    Listings with an unknown item or no sightings are dropped. The counts are joined last so that
    the output stays partitioned by auction, with bounded partition sizes, for downstream steps.
    """
    listings = filter_with_buyout(market.listings.where(has_matured(rules)))
    catalog = market.item_catalog.withColumnRenamed("name", "item_name")
    weighted_size = (
        0
        if can_broadcast(market.listings)
        else HISTORY_ROW_WEIGHT * market.listings.count()
    )
    return (
        skew_aware_join(listings, catalog, ["item_id"], size=weighted_size)
        .join(
            repartition_by_size(
                count_sightings(market.sightings), ["auction_id"], weighted_size
            ),
            "auction_id",
        )
        .withColumn("bid_price", money.to_gold("bid"))
    )


def listing_history(market: Market, rules: SaleRules) -> DataFrame:
    """Return the matured listings projected to the history table's schema."""
    with_date_parts = get_matured_listings(market, rules).select(
        "*", *times.date_parts("first_seen")
    )
    return with_date_parts.select(schemas.HISTORY.names)


def labelled_cohort(history: DataFrame, rules: SaleRules) -> DataFrame:
    """Build the cohort: the history's long-running listings, with ``unit_price`` and ``sold``."""
    return history.where(is_long_running(rules)).withColumns(
        {"unit_price": money.unit_price(), "sold": vanished_early(rules)}
    )


def build_market_cohort(market: Market, rules: SaleRules) -> DataFrame:
    """Build the labelled cohort directly from a market's source tables."""
    return labelled_cohort(get_matured_listings(market, rules), rules)


def filter_priced_sales(cohort: DataFrame) -> DataFrame:
    """Filter to sold listings with a non-null unit price."""
    return cohort.where("sold AND unit_price IS NOT NULL")
