"""Change detection between snapshots of a table taken before and after a load or refresh."""

from pyspark.sql import DataFrame

from gavel.runtime import repartition_by_size


def diff_history(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the history rows that were inserted or whose sighting count changed."""
    # Force a sort-merge join: ids and counts compress so well that Spark would broadcast millions.
    old_counts = before.selectExpr("auction_id", "times_seen AS old_times_seen").hint(
        "merge"
    )
    return (
        repartition_by_size(after, ["auction_id"])
        .join(old_counts, "auction_id", "left")
        .where("NOT old_times_seen <=> times_seen")
        .selectExpr(
            "auction_id",
            "IF(old_times_seen IS NULL, 'insert', 'update') AS change",
            "item_id",
            "first_seen",
            "buyout_price",
            "old_times_seen",
            "times_seen",
        )
    )


def diff_prices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each item's old and new historical price; a missing side has null price and 0 sales."""
    old_prices = before.selectExpr(
        "item_id", "sold_listings AS old_sold", "historical_price AS old_price"
    )
    new_prices = after.selectExpr(
        "item_id", "sold_listings AS new_sold", "historical_price AS new_price"
    )
    return old_prices.join(new_prices, "item_id", "full").fillna(
        0, ["old_sold", "new_sold"]
    )


def flag_new_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return ``after`` with an ``is_new`` flag that is true for keys missing from ``before``."""
    existing_keys = before.selectExpr(key, "false AS is_new")
    return after.join(existing_keys, key, "left").fillna(True, "is_new")
