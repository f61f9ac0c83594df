"""Point-in-time prices, reconstructed from the stored market tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, last, least, lit, timestamp_add

from gavel.functions import money
from gavel.operators import history, quantiles, signals
from gavel.operators.history import Market
from gavel.operators.running_median import compute_running_medians
from gavel.operators.skew import skew_aware_join
from gavel.rules import SaleRules
from gavel.runtime import materialize, repartition_by_size

# Composite key that identifies an item within one poll.
ITEM_POLL_KEYS = ["item_id", "seen_at"]


def competition_at_listing(cohort: DataFrame, market: Market) -> DataFrame:
    """Summarise the offers for each cohort listing's item in the poll where it was first seen.

    To avoid a pairwise join with competing listings, each cohort price is added with zero weight
    to the price distribution of its item and poll, where its rank is the number of cheaper offers.
    """
    price = money.exact_unit_price().alias("value")
    cohort_by_poll = cohort.withColumnRenamed("first_seen", "seen_at")
    new_listings = materialize(
        cohort_by_poll.select(
            "auction_id", *ITEM_POLL_KEYS, "sold", "unit_price", price
        )
    )
    offers = _get_offers_at_polls(new_listings, market).select(
        *ITEM_POLL_KEYS, price, lit(1).alias("offers")
    )
    cohort_prices = new_listings.select(
        *ITEM_POLL_KEYS, "value", lit(0).alias("offers")
    )
    distribution = materialize(
        quantiles.compute_distribution(
            offers.union(cohort_prices), ITEM_POLL_KEYS, "value", "offers"
        )
    )
    competition = materialize(
        signals.summarise_competition(distribution, ITEM_POLL_KEYS)
    )
    item_counts = history.count_listings_by_item(new_listings)
    # Salting by item would replicate every price of a hot item once per salt.
    ranked = skew_aware_join(
        new_listings, distribution, [*ITEM_POLL_KEYS, "value"], "left"
    )
    return skew_aware_join(
        ranked, competition, ITEM_POLL_KEYS, counts=item_counts
    ).selectExpr(
        "auction_id",
        "item_id",
        "sold",
        "unit_price",
        "listing_count AS market_listings",
        "median_competitor_price AS median_market_price",
        "lowest_competitor_price AS lowest_market_price",
        "below AS cheaper_listings",
    )


def compute_historical_price_by_day(cohort: DataFrame) -> DataFrame:
    """Compute the daily and cumulative median price for each item and day with sales."""
    sales = materialize(
        _get_sales_with_date(cohort).select("item_id", "first_seen_date", "unit_price")
    )
    keys = ["item_id", "first_seen_date"]
    daily_prices = (
        quantiles.compute_distribution(sales, keys, "unit_price")
        .groupBy(keys)
        .agg(F.sum("weight").alias("day_sold"), quantiles.median().alias("day_price"))
    )
    return daily_prices.join(_compute_cumulative_prices(sales), keys)


def point_in_time_features(market: Market, rules: SaleRules) -> DataFrame:
    """Return each priced sale with the signals available to the seller before listing it.

    Unlike the standard training rows, these have no label leakage. The historical price covers only
    the full days that had matured by then, and competitors come from the previous poll. If a
    late-arriving poll showed the listing before its ``first_seen``, that poll's time is used instead.
    """
    listing_cols = ["auction_id", "item_id", "first_seen", "quantity"]
    sales = _get_sales_with_date(history.build_market_cohort(market, rules))
    sales = sales.withColumn("appeared", least("first_seen", "first_seen_at"))
    sales = materialize(
        sales.select(*listing_cols, "first_seen_date", "appeared", "unit_price")
    )
    previous_polls = history.get_next_poll_times(market.sightings).toDF(
        "seen_at", "appeared"
    )
    maturity_cutoff = timestamp_add("HOUR", lit(1 - rules.maturity_hours), "appeared")
    sales = materialize(
        skew_aware_join(sales, previous_polls, ["appeared"], "left")
        .withColumn("last_matured_date", date_sub(maturity_cutoff, 1))
        .drop("appeared")
    )
    offers = _get_offers_at_polls(sales, market).withColumn(
        "unit_price", money.unit_price()
    )
    with_competition = skew_aware_join(
        sales,
        materialize(signals.compute_competition(offers, ITEM_POLL_KEYS)),
        ITEM_POLL_KEYS,
        "left",
    )
    prices = materialize(_lookup_prices_as_of(sales))
    item_counts = history.count_listings_by_item(sales)
    return (
        skew_aware_join(
            with_competition,
            prices,
            ["item_id", "last_matured_date"],
            counts=item_counts,
        )
        .fillna(0.0, signals.PRICE_SIGNAL_COLUMNS)
        .select(*listing_cols, *signals.PRICE_SIGNAL_COLUMNS, "unit_price")
    )


def _get_offers_at_polls(item_polls: DataFrame, market: Market) -> DataFrame:
    """Return the listings with a unit price that were active for the given (item, poll) pairs."""
    num_sightings = market.sightings.count()
    offers = (
        history.filter_with_buyout(market.listings)
        .where("quantity != 0")
        .select("auction_id", "item_id", "buyout_price", "quantity")
        .join(
            repartition_by_size(market.sightings, ["auction_id"], num_sightings),
            "auction_id",
        )
        .distinct()
    )
    distinct_keys = materialize(item_polls.select(ITEM_POLL_KEYS).distinct())
    item_counts = history.count_listings_by_item(market.listings)
    return skew_aware_join(
        offers, distinct_keys, ITEM_POLL_KEYS, counts=item_counts, size=num_sightings
    )


def _get_sales_with_date(cohort: DataFrame) -> DataFrame:
    first_seen_date = col("first_seen").cast("date")
    return history.filter_priced_sales(cohort).withColumn(
        "first_seen_date", first_seen_date
    )


def _compute_cumulative_prices(sales: DataFrame) -> DataFrame:
    medians = compute_running_medians(sales, "item_id", "first_seen_date", "unit_price")
    return medians.withColumnsRenamed(
        {"count": "sold_to_date", "median": "historical_price"}
    )


def _lookup_prices_as_of(sales: DataFrame) -> DataFrame:
    """Look up each item's historical price as of the sales' ``last_matured_date``.

    Lookup keys and prices are each reduced to one row per item and day before the forward fill.
    """
    keys = ["item_id", "last_matured_date"]
    prices = _compute_cumulative_prices(sales).withColumnRenamed(
        "first_seen_date", "last_matured_date"
    )
    as_of_window = Window.partitionBy("item_id").orderBy("last_matured_date")
    return (
        sales.select(keys)
        .distinct()
        .unionByName(prices, allowMissingColumns=True)
        .withColumn(
            "historical_price",
            last("historical_price", ignorenulls=True).over(as_of_window),
        )
        .where("sold_to_date IS NULL")
    )
