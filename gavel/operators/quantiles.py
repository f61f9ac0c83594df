"""Exact, skew-resistant ranks and quantiles.

Spark's ``median`` holds all of a group's distinct values in the memory of one task, which fails
when a single item makes up much of the market. Here values are pre-aggregated to counts before
any shuffle, and each group's values are split into narrow buckets (the ``band`` column) that are
ranked in parallel. Steps that need a whole group in one task read only one count per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    row_number,
    when,
)

# Buckets are log-scaled and about 0.4% wide, so all 64-bit integers fit in under 23,000 buckets.
BUCKETS_PER_LOG_UNIT = 256


def compute_distribution(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct value, including null. Null keys are dropped.

    The output has ``keys``, ``value``, ``weight`` (the row count, or the sum of the ``weight``
    column), ``below`` (the cumulative weight of the group's smaller values) and ``total`` (the
    weight of all its non-null values). Group it by ``keys`` and aggregate with :func:`quantile`.
    """
    return _add_cumulative_weights(
        *_bucket_values(rows, keys, value, weight), keys
    ).select(*keys, "value", "weight", "below", "total")


def medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each group's row count (``rows``), ``median`` and ``lowest_positive`` value.

    This is cheaper than :func:`compute_distribution` because it ranks only the one or two buckets
    that contain each group's middle values.
    """
    value_counts, buckets = _bucket_values(rows, keys, value)
    median_buckets = buckets.where(
        "below_band <= ceil((total - 1) / 2) AND below_band + in_band > floor((total - 1) / 2)"
    )
    group_stats = (F.max(name).alias(name) for name in ("rows", "lowest_positive"))
    return (
        _add_cumulative_weights(value_counts, median_buckets, keys)
        .groupBy(*keys)
        .agg(*group_stats, median().alias("median"))
    )


def medians_of_small_groups(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute :func:`medians` with a single shuffle. Each group must fit in one task."""
    ordered_window = Window.partitionBy(*keys).orderBy(asc_nulls_last("value"))
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_columns = {
        "below": row_number().over(ordered_window) - 1,
        "total": count("value").over(unbounded_window),
    }
    return (
        rows.dropna(subset=list(keys))
        .select(*keys, col(value).alias("value"), lit(1).alias("weight"))
        .withColumns(rank_columns)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS rows"),
            expr("min(IF(value > 0, double(value), NULL)) AS lowest_positive"),
            median().alias("median"),
        )
    )


def quantile(share: float) -> Column:
    """Aggregate :func:`compute_distribution` output to an exact quantile; null if it has no values.

    For ``n`` sorted values, the result is the value at zero-based position ``share * (n - 1)``,
    with linear interpolation between adjacent values.
    """
    position = (col("total") - 1) * share
    value = when(col("weight") > 0, col("value").cast("double"))
    lower = F.max(when(col("below") <= floor(position), value))
    upper = F.max(when(col("below") <= ceil(position), value))
    fraction = F.max(position) % 1
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def median() -> Column:
    """Aggregate :func:`compute_distribution` output to its median, averaging two middle values."""
    return quantile(0.5)


def _bucket_values(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return each value's weight and bucket, and each bucket's rank offset and group totals."""
    bucket_expr = f"nvl(floor(sign(value) * log1p(abs(double(value))) * {BUCKETS_PER_LOG_UNIT}), 0)"
    value_counts = (
        rows.dropna(subset=list(keys))
        .groupBy(*keys, col(value).alias("value"))
        .agg((F.sum(weight) if weight else count("*")).alias("weight"))
        .withColumn("band", expr(bucket_expr))
        # Both consumers of the counts reuse this shuffle, so the input is computed only once.
        .repartition(*keys, "band")
        .withColumn("ranked", expr("IF(value IS NULL, 0, weight)"))
    )
    ordered_window = Window.partitionBy(*keys).orderBy("band")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = (
        value_counts.groupBy(*keys, "band")
        .agg(
            expr("sum(ranked) AS in_band"),
            expr("sum(weight) AS rows"),
            expr("min(IF(value > 0, double(value), NULL)) AS lowest_positive"),
        )
        .select(
            *keys,
            "band",
            "in_band",
            _sum_preceding("in_band", ordered_window).alias("below_band"),
            F.sum("in_band").over(unbounded_window).alias("total"),
            F.sum("rows").over(unbounded_window).alias("rows"),
            F.min("lowest_positive").over(unbounded_window).alias("lowest_positive"),
        )
    )
    return value_counts, buckets


def _add_cumulative_weights(
    value_counts: DataFrame, buckets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    offset_in_bucket = _sum_preceding(
        "ranked", Window.partitionBy(*keys, "band").orderBy("value")
    )
    bucketed_counts = value_counts.join(buckets, [*keys, "band"])
    return bucketed_counts.withColumn("below", col("below_band") + offset_in_bucket)


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(cumulative_window) - col(column)
