"""Replay archived input through a streaming job, to rebuild its tables or test a change.

The archive is split into consecutive deliveries, written to a landing directory in arrival order.
The job is restarted for each delivery, as under a scheduler, and resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from gavel.functions.times import lit_ntz
from gavel.runtime import materialize, create_scratch_folder
from gavel.sources import landing
from gavel.sources.folders import Folder

# Processes all available data, given a streaming DataFrame and its checkpoint location.
StreamJob = Callable[[DataFrame, str], None]

DEFAULT_DELIVERIES = 3
# Split points are the quantiles of this many hash-sampled values. All rows are still replayed.
_NUM_SPLIT_CANDIDATES = 1000


def replay_rows(
    archive_df: DataFrame,
    order: str,
    job: StreamJob,
    deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Stream a table through ``job`` as Parquet deliveries, split on non-null column ``order``."""
    spark = archive_df.sparkSession
    staging_dir, landing_dir, checkpoint_dir = (
        Folder(spark, create_scratch_folder(spark)) for _ in range(3)
    )
    numbered_df = archive_df.withColumn(
        "delivery", _assign_delivery_number(archive_df, order, deliveries)
    )
    # One partitioned write would sort the whole archive, which costs more than a scan per delivery.
    for (delivery,) in sorted(
        numbered_df.select("delivery").dropna().distinct().collect()
    ):
        partition = f"delivery={delivery}"
        delivery_df = numbered_df.where(col("delivery") == delivery).drop("delivery")
        delivery_df.write.parquet((staging_dir / partition).path)
        (staging_dir / partition).move_to(landing_dir / partition)
        job(
            landing.read_row_stream(spark, landing_dir.path, archive_df.schema),
            checkpoint_dir.path,
        )


def replay_files(
    archive_df: DataFrame,
    landing_dir: str,
    job: StreamJob,
    deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Stream ``(file_name, body)`` rows through ``job`` as ``landing_dir`` files, in name order."""
    spark = archive_df.sparkSession
    checkpoint_dir = create_scratch_folder(spark)
    numbered_df = archive_df.withColumn(
        "delivery", _assign_delivery_number(archive_df, "file_name", deliveries)
    )
    staged_df = materialize(numbered_df, partition_by=["delivery"])
    for delivery in range(deliveries):
        landing.unpack_files(staged_df.where(col("delivery") == delivery), landing_dir)
        with landing.driver_side_listing(spark, landing_dir):
            job(landing.read_file_stream(spark, landing_dir), checkpoint_dir)


def _assign_delivery_number(df: DataFrame, order: str, num_deliveries: int) -> Column:
    """Return a bucket index below ``num_deliveries`` that is non-decreasing in ``order``."""
    candidates = (
        df.select(order).distinct().orderBy(xxhash64(order)).take(_NUM_SPLIT_CANDIDATES)
    )
    values = sorted(row[0] for row in candidates)
    splits = (
        [values[len(values) * i // num_deliveries] for i in range(1, num_deliveries)]
        if values
        else []
    )
    return sum(((col(order) >= lit_ntz(split)).cast("int") for split in splits), lit(0))
