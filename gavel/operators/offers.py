"""Find listings priced below their vendor price or estimated market value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, ifnull, lit, when

from gavel.functions import money
from gavel.operators import polls, signals
from gavel.operators.history import Market, count_listings_by_item
from gavel.operators.items import with_vendor_price
from gavel.operators.skew import skew_aware_join
from gavel.rules import MIN_MARGIN
from gavel.runtime import materialize

# Prices are doubles, so floating-point error can put an exact margin just below the threshold.
MARGIN_TOLERANCE = 1e-9


def is_underpriced() -> Column:
    """Check whether the unit price is below the vendor price; false if either is null.

    The vendor price is a whole number of silver, so comparing after floor division is exact.
    """
    unit_price_silver = money.floor_divide(
        money.to_silver("buyout_price"), col("quantity")
    )
    return ifnull(unit_price_silver < money.total_silver("sell"), lit(False))


def is_worth_buying(value_column: str, min_margin: float) -> Column:
    """Check for sales history and a buyout at least ``min_margin`` gold below ``value_column``."""
    margin = col(value_column) - col("buyout_price")
    return (col("historical_price") > 0) & (margin > min_margin - MARGIN_TOLERANCE)


def find_underpriced_listings(
    listings: DataFrame, item_catalog: DataFrame
) -> DataFrame:
    """Return the listings priced below the vendor price, with item name and vendor price added."""
    return (
        skew_aware_join(listings, with_vendor_price(item_catalog), ["item_id"])
        .where(is_underpriced())
        .select(*listings.columns, "name", "sell_price")
    )


def stack_offers(
    live_listings: DataFrame, prices: DataFrame, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the live stacks that meet ``min_margin`` when valued at historical ``prices``.

    ``is_unit_offer`` is true if the value of a single unit is enough to meet the margin.
    """
    return (
        skew_aware_join(live_listings, materialize(prices), ["item_id"])
        .withColumn("stack_value", col("historical_price") * col("quantity"))
        .where(is_worth_buying("stack_value", min_margin))
        .select(
            "auction_id",
            "item_id",
            "quantity",
            "historical_price",
            "buyout_price",
            "stack_value",
            expr("stack_value - buyout_price AS price_difference"),
            is_worth_buying("historical_price", min_margin).alias("is_unit_offer"),
        )
    )


def rate_offers(
    scored_listings: DataFrame, min_margin: float = MIN_MARGIN, per_stack: bool = False
) -> DataFrame:
    """Compare live buyouts with the model's recommended price, for items with sales history.

    By default the predicted unit price is compared with the buyout of the whole stack, so only
    the safest offers qualify. With ``per_stack``, the predicted stack price is used instead.
    """
    prediction_column = "predicted_stack_price" if per_stack else "predicted_unit_price"
    price_difference = col(prediction_column) - col("buyout_price")
    return scored_listings.where("historical_price > 0").select(
        "auction_id",
        "item_id",
        "name",
        "quantity",
        *signals.PRICE_SIGNAL_COLUMNS,
        "unit_price",
        "buyout_price",
        col(prediction_column).alias("recommended_price"),
        price_difference.alias("price_difference"),
        *signals.relative_price_columns(),
        (price_difference >= min_margin).alias("is_offer"),
    )


def bargains_per_poll(
    feed: DataFrame, prices: DataFrame, market: Market, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Count each poll's listings below the vendor or historical price, and sum the vendor profit."""
    vendor_prices = market.item_catalog.select("item_id", "sell_gold", "sell_silver")
    item_prices = materialize(vendor_prices.join(prices, "item_id", "full"))
    resale_value = money.total_silver("sell").cast("decimal(20, 0)") * col("quantity")
    profit = when(
        is_underpriced(), resale_value - money.to_silver("buyout_price")
    ).cast("double")
    is_offer = is_worth_buying("historical_price", min_margin)
    listing_counts = count_listings_by_item(market.listings)
    return (
        skew_aware_join(
            polls.get_priced_rows(feed),
            item_prices,
            ["item_id"],
            "left",
            counts=listing_counts,
        )
        .select(
            "auction_id",
            "seen_at",
            profit.alias("silver_profit"),
            is_offer.alias("is_offer"),
        )
        .distinct()
        .groupBy("seen_at")
        .agg(
            count("*").alias("listing_count"),
            count("silver_profit").alias("underpriced_count"),
            (F.sum("silver_profit") / money.SILVER_PER_GOLD).alias("vendor_profit"),
            count_if("is_offer").alias("offer_count"),
        )
        .fillna(0.0, "vendor_profit")
    )
