"""Compute the three price signals: historical, median competitor and lowest competitor price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, percentile_approx, try_divide

from gavel.functions import times
from gavel.operators import quantiles
from gavel.operators.history import filter_priced_sales
from gavel.operators.items import with_vendor_price
from gavel.operators.skew import skew_aware_join
from gavel.runtime import materialize

PRICE_SIGNAL_COLUMNS = (
    "historical_price",
    "median_competitor_price",
    "lowest_competitor_price",
)
ITEM_DESCRIPTION_COLUMNS = ("name", "quality", "item_class")


def historical_prices(cohort: DataFrame) -> DataFrame:
    """Compute each item's number of priced sales and their exact median unit price."""
    prices = quantiles.medians(filter_priced_sales(cohort), ["item_id"], "unit_price")
    return prices.selectExpr(
        "item_id", "rows AS sold_listings", "median AS historical_price"
    )


def approximate_historical_prices(cohort: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate historical prices in one pass, with rank error at most ``1 / accuracy``."""
    median_price = percentile_approx("unit_price", 0.5, accuracy)
    return (
        filter_priced_sales(cohort)
        .groupBy("item_id")
        .agg(count("*").alias("sold_listings"), median_price.alias("historical_price"))
    )


def aggregate_sales_by_group(cohort: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's listing count, sold count and median unit price of sold listings."""
    # Null the price of unsold listings so they are counted without affecting the median.
    outcomes = cohort.select(
        *keys, "sold", expr("IF(sold, unit_price, NULL) AS sold_price")
    )
    return (
        quantiles.compute_distribution(outcomes, [*keys, "sold"], "sold_price")
        .groupBy(*keys)
        .agg(
            expr("sum(weight) AS listing_count"),
            expr("sum(IF(sold, weight, 0)) AS sold_listings"),
            quantiles.median().alias("median_sold_price"),
        )
    )


def summarise_competition(
    price_distribution: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate a price distribution to each group's count, median and lowest positive price."""
    return price_distribution.groupBy(*keys).agg(
        expr("sum(weight) AS listing_count"),
        quantiles.median().alias("median_competitor_price"),
        expr(
            "min(IF(weight > 0 AND value > 0, double(value), NULL)) AS lowest_competitor_price"
        ),
    )


def compute_competition(
    listings: DataFrame, keys: Sequence[str] = ("item_id",), small_groups: bool = False
) -> DataFrame:
    """Compute each group's listing count, median unit price and lowest positive unit price.

    Set ``small_groups`` to save shuffles when every group is known to fit in one task.
    """
    compute_medians = (
        quantiles.medians_of_small_groups if small_groups else quantiles.medians
    )
    return compute_medians(listings, keys, "unit_price").selectExpr(
        *keys,
        "rows AS listing_count",
        "median AS median_competitor_price",
        "lowest_positive AS lowest_competitor_price",
    )


def compute_hourly_competition(cohort: DataFrame) -> DataFrame:
    """Compute competitor prices per item and first-seen hour, including unsold listings."""
    return compute_competition(_with_hour_start(cohort), ["item_id", "hour_start"])


def training_features(
    cohort: DataFrame, attributes: Sequence[str] = (), prices: DataFrame | None = None
) -> DataFrame:
    """Build one row per priced sale with its quantity, price signals, ``attributes`` and label.

    Signals are computed on the whole cohort before filtering to sales, because unsold listings
    were competitors too. Every signal includes the listing's own price (target leakage), so errors
    measured on these rows are optimistic. The cohort is scanned three times, so pass a
    materialized one, along with its precomputed historical ``prices`` if available.
    """
    prices = historical_prices(cohort) if prices is None else prices
    signals = compute_hourly_competition(cohort).join(prices, "item_id")
    return (
        skew_aware_join(
            _with_hour_start(filter_priced_sales(cohort)),
            materialize(signals),
            ["item_id", "hour_start"],
        )
        .fillna(0.0, PRICE_SIGNAL_COLUMNS)
        .select(
            "auction_id", "quantity", *attributes, *PRICE_SIGNAL_COLUMNS, "unit_price"
        )
    )


def item_signals(
    prices: DataFrame,
    live_listings: DataFrame,
    item_catalog: DataFrame,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Build a lookup table of the items with historical prices, a live listing or a catalog entry.

    The result has one row per item and is materialized, so each dataset to be scored needs only
    one join. Any of the model's extra ``attributes`` that are item-level columns are included.
    """
    items = with_vendor_price(item_catalog)
    item_attributes = [name for name in attributes if name in items.columns]
    return materialize(
        prices.join(compute_competition(live_listings), "item_id", "full")
        .join(items, "item_id", "full")
        .select(
            *dict.fromkeys(
                [
                    "item_id",
                    *PRICE_SIGNAL_COLUMNS,
                    *ITEM_DESCRIPTION_COLUMNS,
                    *item_attributes,
                ]
            )
        )
    )


def attach_signals(df: DataFrame, signals: DataFrame) -> DataFrame:
    """Left join :func:`item_signals`; missing prices become 0 and missing descriptions stay null."""
    signal_columns = [column for column in signals.columns if column != "item_id"]
    joined = skew_aware_join(df, signals, ["item_id"], "left", spread_by=df.columns)
    return joined.select(*df.columns, *signal_columns).fillna(0.0, PRICE_SIGNAL_COLUMNS)


def relative_price_columns() -> list[Column]:
    """Divide the lowest competitor price by the median and historical prices; null on zero divisor."""
    lowest_price_column = "lowest_competitor_price"
    return [
        try_divide(lowest_price_column, "median_competitor_price").alias(
            "relative_competitor_price"
        ),
        try_divide(lowest_price_column, "historical_price").alias(
            "relative_historical_price"
        ),
    ]


def relative_item_prices(prices: DataFrame, live_listings: DataFrame) -> DataFrame:
    """Compute the price signals and relative prices of every item on the live market."""
    return (
        compute_competition(live_listings)
        .join(prices, "item_id", "left")
        .fillna(0.0, PRICE_SIGNAL_COLUMNS)
        .select("item_id", *PRICE_SIGNAL_COLUMNS, *relative_price_columns())
    )


def _with_hour_start(cohort: DataFrame) -> DataFrame:
    return cohort.withColumn("hour_start", times.hour_start("first_seen"))
