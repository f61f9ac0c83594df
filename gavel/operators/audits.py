"""Data quality checks for the stored market tables and the ``sold`` label derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from gavel.functions import money, times
from gavel.operators import history
from gavel.operators.history import Market
from gavel.operators.skew import skew_aware_join
from gavel.rules import SaleRules

# Minimum number of hours a long-running listing stays active unless it is bought.
MIN_DURATION_HOURS = 12


def compute_history_funnel(market: Market, rules: SaleRules) -> DataFrame:
    """Count each day's listings by the first rule that excludes them from the sales history."""
    outcome = (
        when(~history.has_matured(rules), "not_matured")
        .when(~(money.to_gold("buyout") > 0).eqNullSafe(True), "no_buyout")
        .when(isnull("catalogued"), "unknown_item")
        .when(isnull("times_seen"), "no_sighting")
        .when(~history.is_long_running(rules).eqNullSafe(True), "other_duration")
        .when(~history.vanished_early(rules), "unsold")
        .otherwise("sold")
    )
    return (
        _join_sightings_and_catalog(market, "left")
        .groupBy(expr("date(first_seen) AS first_seen_date"), outcome.alias("outcome"))
        .agg(count("*").alias("listing_count"))
    )


def find_integrity_violations(market: Market) -> DataFrame:
    """Return one row per auction and failed integrity check across listings, sightings and items."""
    checks = {
        "no_listing": "first_seen IS NULL",
        "no_sighting": "times_seen IS NULL",
        "first_seen_mismatch": "first_seen != first_seen_at",
        "no_item": "first_seen IS NOT NULL AND item_id IS NULL",
        "unknown_item": "item_id IS NOT NULL AND catalogued IS NULL",
    }
    violations = array(
        [when(expr(condition), name) for name, condition in checks.items()]
    )
    return (
        _join_sightings_and_catalog(market, "full")
        .select("auction_id", explode(violations).alias("problem"), "times_seen")
        .where("problem IS NOT NULL")
        .fillna(0, "times_seen")
    )


def compute_poll_coverage(sightings: DataFrame) -> DataFrame:
    """Count polls, sightings and auctions first or last seen per hour, from first to last poll."""
    polls = sightings.groupBy("seen_at").agg(
        lit(1).alias("polls"), count("*").alias("sighting_count")
    )
    turnover = history.count_sightings(sightings).selectExpr(
        "stack(2, first_seen_at, 1, 0, last_seen_at, 0, 1)"
        " AS (seen_at, auctions_appeared, auctions_last_seen)"
    )
    count_cols = ("polls", "sighting_count", "auctions_appeared", "auctions_last_seen")
    return (
        polls.unionByName(turnover, allowMissingColumns=True)
        .groupBy(times.hour_start("seen_at").alias("polled"))
        .agg(*(F.sum(c).alias(c) for c in count_cols))
        # Fill the gaps between polled hours with zero-count rows.
        .selectExpr(
            "*", "lead(polled) OVER (ORDER BY polled) - INTERVAL 1 HOUR AS gap_end"
        )
        .selectExpr(
            "*",
            "explode(sequence(polled, nvl(gap_end, polled), INTERVAL 1 HOUR)) AS hour",
        )
        .selectExpr(
            "hour AS hour_start",
            *(f"IF(hour = polled, {c}, 0) AS {c}" for c in count_cols),
        )
        .fillna(0, count_cols)
    )


def find_unconfirmed_sales(
    market: Market, rules: SaleRules, min_duration_hours: int = MIN_DURATION_HOURS
) -> DataFrame:
    """Return listings labelled sold that no poll showed as gone before they could have expired."""
    next_polls = history.get_next_poll_times(market.sightings).toDF(
        "last_seen_at", "gone_at"
    )
    sales = history.build_market_cohort(market, rules).where("sold")
    hours_until_gone = col("hours_until_gone")
    return (
        skew_aware_join(sales, next_polls, ["last_seen_at"])
        .withColumn(
            "hours_until_gone", times.count_hour_boundaries("first_seen", "gone_at")
        )
        .where(hours_until_gone.isNull() | (hours_until_gone > min_duration_hours))
        .select(
            "auction_id",
            "item_id",
            "times_seen",
            "last_seen_at",
            "gone_at",
            hours_until_gone,
        )
    )


def find_silver_rounding_errors(feed: DataFrame) -> DataFrame:
    """Count auctions per buyout whose silver part a floating-point loader stores incorrectly."""
    return (
        feed.select(
            "auction_id",
            "buyout",
            money.gold_part("buyout").alias("gold"),
            money.silver_part("buyout").alias("silver"),
            money.floating_point_silver_part("buyout").alias("legacy_silver"),
        )
        .where("legacy_silver != silver")
        .groupBy("buyout", "gold", "silver", "legacy_silver")
        .agg(count_distinct("auction_id").alias("auction_count"))
    )


def _join_sightings_and_catalog(market: Market, how: str) -> DataFrame:
    """Join listings to sighting counts and the catalog; ``catalogued`` is null for unknown items."""
    catalog_items = market.item_catalog.select("item_id", lit(True).alias("catalogued"))
    sighting_counts = history.count_sightings(market.sightings)
    return skew_aware_join(market.listings, catalog_items, ["item_id"], "left").join(
        sighting_counts, "auction_id", how
    )
