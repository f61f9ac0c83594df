"""Skew-aware many-to-one joins, for data where a single join key may have most of the rows.

Spark's adaptive skew join optimization is only a fallback here. It does not apply if an aggregate
precedes or follows the join, or if there are so many shuffle partitions that Spark tracks only
average block sizes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from gavel.runtime import (
    ROWS_PER_TASK,
    estimate_size_bytes,
    materialize,
    get_shuffle_partitions,
    repartition_by_size,
)

# Salted slices are hashed to partitions, so many small ones are needed to balance the tasks.
SLICES_PER_TASK = 16
# Expected number of sampled rows for a key that exactly fills one task, used to detect skew.
SAMPLE_ROWS_PER_TASK = 200


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("auction_id",),
    counts: DataFrame | None = None,
    size: int = 0,
) -> DataFrame:
    """Perform an inner, left or semi join without sending all rows of a hot key to one task.

    If the estimated size of ``lookup_df`` is small enough, Spark broadcasts it; materialize an
    aggregate first so that its size is known. Otherwise both sides are salted with
    :func:`add_salt`. Detecting hot keys then takes an extra pass over ``df``, unless ``counts``
    supplies key frequencies from a cheaper source. If the ``size`` of ``df`` is given,
    ``repartition_by_size`` uses it to choose the partition count for the salted join.
    """
    keys = list(keys)
    if can_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)
    if counts is None:
        counts = materialize(df.groupBy(keys).count())
    salted_df, replicated_df = add_salt(df, lookup_df, counts, spread_by)
    return (
        repartition_by_size(salted_df, [*keys, "salt"], size)
        .join(replicated_df, [*keys, "salt"], how)
        .drop("salt")
    )


def add_salt(
    df: DataFrame, lookup_df: DataFrame, counts: DataFrame, spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both join sides, so that key and salt split ``df`` evenly.

    ``counts`` has the key columns and a ``count`` proportional to each key's frequency; it affects
    only partition balance, never the result. Rows of a hot key are salted by a hash of
    ``spread_by``, and its lookup rows are replicated once per salt. Other keys have a single salt.
    """
    keys = [name for name in counts.columns if name != "count"]
    hot_keys = broadcast(_compute_hot_key_salts(counts.dropna(subset=keys), keys))
    row_hash = xxhash64(*spread_by)
    # Null join keys never match, so those rows can go to any partition.
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, expr("nvl(salts, 1)")))
    exploded_salt = expr("explode(sequence(0L, nvl(salts, 1) - 1))")
    return (
        df.join(hot_keys, keys, "left").withColumn("salt", salt).drop("salts"),
        lookup_df.join(hot_keys, keys, "left")
        .withColumn("salt", exploded_salt)
        .drop("salts"),
    )


def estimate_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys estimated to have more than ``ROWS_PER_TASK`` rows, with a broadcast hint.

    The estimate comes from a sample, so use it only to choose an execution strategy; results must
    not depend on it.
    """
    sample_fraction = min(1.0, SAMPLE_ROWS_PER_TASK / ROWS_PER_TASK)
    counts = df.select(*keys).sample(sample_fraction, seed=0).groupBy(*keys).count()
    skewed_keys = counts.where(col("count") > sample_fraction * ROWS_PER_TASK).drop(
        "count"
    )
    return broadcast(materialize(skewed_keys))


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def _compute_hot_key_salts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys whose rows exceed one slice, with the number of ``salts`` each needs.

    There are always fewer hot keys than slices, regardless of data size.
    """
    num_slices = SLICES_PER_TASK * get_shuffle_partitions(counts.sparkSession)
    num_salts = ceil(
        try_divide("count", counts.select(F.sum("count")).scalar()) * num_slices
    )
    return counts.select(*keys, num_salts.alias("salts")).where("salts > 1")
