"""Feed health monitoring: hourly counts of total, invalid and late rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from gavel.functions import times
from gavel.operators import polls
from gavel.runtime import cached
from gavel.sources.extents import merge_ranges
from gavel.sources.specs import FEED_HEALTH, FEED_HEALTH_LOG
from gavel.sources.store import MarketStore

# A row delayed by more than this arrives after the next poll.
LATE_THRESHOLD = timedelta(hours=1)


def aggregate_hourly_arrivals(feed_df: DataFrame) -> DataFrame:
    """Aggregate feed rows, including duplicates, by arrival hour."""
    delay = col("landed_at") - col("seen_at")
    return feed_df.groupBy(times.hour_start("landed_at").alias("hour_start")).agg(
        count("*").alias("row_count"),
        count_if(~polls.is_valid_row()).alias("unusable_rows"),
        count_if(delay > lit(LATE_THRESHOLD)).alias("late_rows"),
        F.max(delay).cast("long").alias("longest_delay_seconds"),
    )


def update_feed_health(store: MarketStore, batch: DataFrame, batch_id: str) -> None:
    """Merge a batch's :func:`aggregate_hourly_arrivals` metrics into the feed health table.

    Rows are counted regardless of age. Counts are logged by batch id, so that a replayed batch is
    not counted twice.
    """
    log_table = store.table(FEED_HEALTH_LOG)
    with cached(
        aggregate_hourly_arrivals(batch).withColumn("batch_id", lit(batch_id))
    ) as counts_df:
        bounds = {
            "hour_start": merge_ranges(
                (row.hour_start,) * 2 for row in counts_df.collect()
            )
        }
        log_table.insert_absent(counts_df, bounds)
    totals = (
        F.sum(name).alias(name) for name in ("row_count", "unusable_rows", "late_rows")
    )
    max_delay = F.max("longest_delay_seconds").alias("longest_delay_seconds")
    store.table(FEED_HEALTH).upsert(
        log_table.read(bounds).groupBy("hour_start").agg(*totals, max_delay)
    )
