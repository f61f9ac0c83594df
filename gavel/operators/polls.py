"""Validate and deduplicate raw poll rows: one row per auction and poll, with amounts in copper.

Rows can be delivered more than once; rows with the same auction id and poll time are duplicates.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    when,
)

from gavel import schemas
from gavel.functions import money
from gavel.operators.selection import get_first_per_key
from gavel.runtime import materialize, repartition_by_size

REQUIRED_FIELDS = ("auction_id", "item_id", "bid", "buyout", "quantity", "time_left")
OPTIONAL_FIELDS = ("item_rand", "item_seed")

# Sort orders for selecting an auction's first row: by event (poll) time or by arrival time.
POLL_ORDER = ("seen_at",)
ARRIVAL_ORDER = ("landed_at", "seen_at")


def is_valid_row() -> Column:
    """Check that all required fields are non-null."""
    return expr(" AND ".join(f"{field} IS NOT NULL" for field in REQUIRED_FIELDS))


def rejection_reason() -> Column:
    """Build a message listing a row's null required fields, or null if the row is valid."""
    null_fields = (when(isnull(field), field) for field in REQUIRED_FIELDS)
    return when(
        ~is_valid_row(), concat(lit("no valid "), concat_ws(", ", *null_fields))
    )


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the valid rows, including duplicates."""
    return feed.where(is_valid_row())


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the invalid rows, deduplicated and with a rejection ``reason``."""
    rejected_rows = feed.where(~is_valid_row()).dropDuplicates(schemas.SIGHTINGS.names)
    return rejected_rows.withColumn("reason", rejection_reason())


def filter_by_arrival_delay(feed: DataFrame, max_delay: timedelta) -> DataFrame:
    """Return the rows that arrived within ``max_delay`` of their poll time."""
    return feed.where(col("landed_at") <= col("seen_at") + lit(max_delay))


def listing_columns() -> list[Column | str]:
    """Return the stored listing columns of a poll row, with amounts split into gold and silver."""
    return [
        "auction_id",
        "item_id",
        *money.split_money("bid", "bid"),
        *money.split_money("buyout", "buyout"),
        "quantity",
        "time_left",
        *OPTIONAL_FIELDS,
    ]


def get_first_sightings(
    usable: DataFrame, order: Sequence[str] = POLL_ORDER
) -> DataFrame:
    """Return one listing per auction, with the values of its first row by ``order``."""
    first_rows = get_first_per_key(usable, ["auction_id"], order)
    return first_rows.select(*listing_columns(), col("seen_at").alias("first_seen"))


def distinct_sightings(usable: DataFrame, logged: DataFrame | None = None) -> DataFrame:
    """Return the distinct (auction, poll) pairs that are not already in ``logged``.

    A single shuffle removes both duplicates and logged pairs. It also co-locates each auction's
    sightings, which reduces storage size and makes them cheaper to count.
    """
    key_columns = schemas.SIGHTINGS.names
    sightings = usable.selectExpr(*key_columns, "true AS is_new")
    if logged is not None:
        sightings = sightings.union(logged.selectExpr(*key_columns, "false AS is_new"))
    sightings = (
        repartition_by_size(sightings, ["auction_id"])
        .groupBy(key_columns)
        .agg(bool_and("is_new").alias("is_new"))
    )
    return sightings.where("is_new").select(key_columns)


def get_first_sighting_corrections(listings: DataFrame, usable: DataFrame) -> DataFrame:
    """Return corrected rows for listings seen in a poll earlier than their stored ``first_seen``."""
    stored_listings = listings.select(
        "auction_id", col("first_seen").alias("stored_first_seen")
    )
    candidates = get_first_sightings(usable).join(stored_listings, "auction_id")
    return candidates.where("first_seen < stored_first_seen").drop("stored_first_seen")


def get_priced_rows(feed: DataFrame) -> DataFrame:
    """Return valid rows with a buyout of at least one silver, adding prices; keeps duplicates."""
    return (
        filter_valid_rows(feed)
        .where(col("buyout") >= money.COPPER_PER_SILVER)
        .withColumn("buyout_price", money.copper_to_gold("buyout"))
        .withColumn("unit_price", money.unit_price())
    )


def get_buyable_listings(feed: DataFrame) -> DataFrame:
    """Return each poll's distinct listings with a buyout, regardless of age, duration or item.

    Applied to the latest poll, this gives the live market.
    """
    return get_priced_rows(feed).select(schemas.LIVE_MARKET.names).distinct()


def reconcile_sightings(
    feed: DataFrame, log_before: DataFrame, log_after: DataFrame
) -> DataFrame:
    """Reconcile feed row counts per poll against the sighting log before and after the load."""
    flagged_rows = feed.select("auction_id", "seen_at", is_valid_row().alias("usable"))
    poll_counts = (
        repartition_by_size(flagged_rows, ["auction_id"])
        .groupBy(flagged_rows.columns)
        .agg(count("*").alias("copies"))
        .groupBy("seen_at")
        .agg(
            expr("sum(copies) AS rows_received"),
            expr("sum(IF(usable, 0, copies)) AS rows_rejected"),
            expr("sum(IF(usable, copies - 1, 0)) AS rows_repeated"),
            expr("count_if(usable) AS offered"),
        )
    )
    for count_column, log in (
        ("sightings_before", log_before),
        ("sightings_after", log_after),
    ):
        # In one plan, Spark treats two scans of a directory as identical even if their files differ.
        log_counts = materialize(
            log.groupBy("seen_at").agg(count("*").alias(count_column))
        )
        poll_counts = poll_counts.join(log_counts, "seen_at", "left").fillna(
            0, count_column
        )
    added_count = col("sightings_after") - col("sightings_before")
    return poll_counts.select(
        "seen_at",
        "rows_received",
        "rows_rejected",
        "rows_repeated",
        (col("offered") - added_count).alias("already_stored"),
        added_count.alias("sightings_added"),
        "sightings_after",
    )
