"""Demand reports: sell-through rates, best sellers and sales by weekday."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    least,
    lit,
    row_number,
    struct,
    weekday,
    when,
)

from gavel.operators import signals

# Catalog columns to rank sales by, mapped to the top-N limit of each ranking.
RANKING_LIMITS = {
    "name": 10,
    "item_class": 100,
    "item_subclass": 10,
    "quality": 10,
    "is_equippable": 2,
}


def count_by_time_left(history: DataFrame) -> DataFrame:
    """Count listings by the duration shown at first sighting."""
    by_duration = history.where("time_left IS NOT NULL").groupBy("time_left")
    return by_duration.agg(count("*").alias("listing_count"))


def compute_sold_share(cohort: DataFrame) -> DataFrame:
    """Return the count and percentage of sold and unsold listings."""
    counts = cohort.groupBy("sold").agg(count("*").alias("listing_count"))
    return counts.selectExpr(
        "*", "100 * listing_count / sum(listing_count) OVER () AS percent"
    )


def rank_best_sellers(
    cohort: DataFrame,
    item_catalog: DataFrame,
    ranking_limits: Mapping[str, int] = RANKING_LIMITS,
) -> DataFrame:
    """Rank the values of catalog columns by sold listings, breaking ties by ascending value.

    Sales are counted per item once, and all rankings are rolled up from those counts.
    """
    item_sales = (
        cohort.where("sold").groupBy("item_id").count().join(item_catalog, "item_id")
    )
    ranking_structs = [
        struct(
            lit(column).alias("ranking"),
            lit(limit).alias("places"),
            col(column).cast("string").alias("group_value"),
        )
        for column, limit in ranking_limits.items()
    ]
    rank_window = Window.partitionBy("ranking").orderBy(
        desc("sold_listings"), "group_value"
    )
    return (
        item_sales.select("count", inline(array(ranking_structs)))
        .where("group_value IS NOT NULL")
        .groupBy("ranking", "places", "group_value")
        .agg(F.sum("count").alias("sold_listings"))
        .withColumn("place", row_number().over(rank_window))
        # A literal bound lets Spark apply the window group limit before the shuffle.
        .where(col("place") <= max(ranking_limits.values()))
        .where("place <= places")
        .select("ranking", "place", "group_value", "sold_listings")
    )


def count_listings_by_weekday(cohort: DataFrame) -> DataFrame:
    """Count listings and sales by weekday first seen (Monday is 0), ranked by listing count."""
    rank_window = Window.orderBy(desc("listing_count"), "weekday")
    return (
        cohort.groupBy(weekday("first_seen").alias("weekday"))
        .agg(count("*").alias("listing_count"), count_if("sold").alias("sold_listings"))
        .withColumn("place", row_number().over(rank_window))
    )


def compute_sell_through_by_category(cohort: DataFrame) -> DataFrame:
    """Compute the sell-through rate and median sold price per item class and quality."""
    return signals.aggregate_sales_by_group(
        cohort, ["item_class", "quality"]
    ).selectExpr(
        "item_class",
        "quality",
        "listing_count",
        "sold_listings",
        "100 * sold_listings / listing_count AS sold_percent",
        "median_sold_price",
    )


def sweep_sold_threshold(cohort: DataFrame, max_threshold: int = 48) -> DataFrame:
    """Count sales and priced items for every sighting threshold from 1 to ``max_threshold``.

    A listing counts at every threshold at or above its sighting count, and an item counts once any
    of its priced listings does, so both columns are cumulative sums computed in one pass.
    """
    min_priced_sightings = F.min(when(col("priced"), col("max_sightings")))
    item_counts = (
        cohort.groupBy(
            "item_id",
            least("times_seen", lit(max_threshold + 1)).alias("max_sightings"),
        )
        .agg(count("*").alias("listings"), (count("unit_price") > 0).alias("priced"))
        .withColumn(
            "first_priced", min_priced_sightings.over(Window.partitionBy("item_id"))
        )
    )
    thresholds = cohort.sparkSession.range(1, max_threshold + 1, numPartitions=1).toDF(
        "max_sightings"
    )
    return (
        item_counts.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("max_sightings")
        .agg(
            expr("nvl(sum(listings), 0) AS listings"),
            expr("count_if(max_sightings = first_priced) AS items"),
        )
        .selectExpr(
            "max_sightings",
            "sum(listings) OVER (ORDER BY max_sightings) AS sold_listings",
            "sum(items) OVER (ORDER BY max_sightings) AS priced_items",
            "sum(listings) OVER () AS cohort_size",
        )
        .where(col("max_sightings") <= max_threshold)
        .selectExpr(
            "int(max_sightings) AS max_sightings",
            "sold_listings",
            "try_divide(100 * sold_listings, cohort_size) AS sold_percent",
            "priced_items",
        )
    )
