"""Descriptive statistics of the history, the cohort and the feed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline_outer,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
)

from gavel.operators import quantiles
from gavel.operators.history import is_long_running
from gavel.rules import SaleRules

MEASURE_COLUMNS = ("bid_price", "buyout_price", "quantity", "times_seen")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def profile_history(history: DataFrame, rules: SaleRules) -> DataFrame:
    """Profile each column's type and non-null counts in the history and the cohort, in one pass."""
    column_types = dict(history.dtypes)

    def build_aggregates(column: str) -> list[Column]:
        return [
            expr(f"'{column_types[column]}' AS data_type"),
            expr("count(*) AS row_count"),
            expr(f"{len(column_types)} AS column_count"),
            expr(f"count({column}) AS non_null_count"),
            expr(f"count({column}) FILTER (WHERE in_cohort) AS cohort_non_null_count"),
        ]

    flagged_history = history.withColumn("in_cohort", is_long_running(rules))
    return _aggregate_per_column(
        flagged_history, history.columns, "column_name", build_aggregates
    )


def describe_measures(
    df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute each measure's non-null count, mean, sample stddev, min, max and exact quartiles."""

    def build_aggregates(measure: str) -> list[Column]:
        value = col(measure).cast("double")
        return [
            count(value).alias("value_count"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std_dev"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
        ]

    unpivoted = df.unpivot([], list(measures), "measure", "value")
    quartiles = (
        quantiles.compute_distribution(unpivoted, ["measure"], "value")
        .groupBy("measure")
        .agg(
            *(
                quantiles.quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
    )
    return (
        _aggregate_per_column(df, measures, "measure", build_aggregates)
        .join(quartiles, "measure", "left")
        .select(
            "measure",
            "value_count",
            "mean",
            "std_dev",
            "minimum",
            *QUARTILES,
            "maximum",
        )
    )


def approximate_quartiles(
    df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each measure's quartiles in one pass, with rank error at most ``1 / accuracy``."""

    def build_aggregates(measure: str) -> list[Column]:
        value = col(measure).cast("double")
        percentiles = percentile_approx(value, list(QUARTILES.values()), accuracy)
        quartiles = (
            percentiles[index].alias(name) for index, name in enumerate(QUARTILES)
        )
        return [count(measure).alias("value_count"), *quartiles]

    return _aggregate_per_column(df, measures, "measure", build_aggregates)


def approximate_market_size(feed: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of auctions and items.

    The feed is aggregated to two HLL sketches per day, which are unioned for the cumulative counts.
    """
    cumulative_window = Window.orderBy("seen_date")
    return (
        feed.groupBy(col("seen_at").cast("date").alias("seen_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("auction_id", SKETCH_BITS).alias("auctions"),
            hll_sketch_agg("item_id", SKETCH_BITS).alias("items"),
        )
        .select(
            "seen_date",
            "row_count",
            _estimate_distinct_count(col("auctions")).alias("auction_count"),
            _estimate_distinct_count(col("items")).alias("item_count"),
            _estimate_distinct_count(
                hll_union_agg("auctions").over(cumulative_window)
            ).alias("auctions_to_date"),
            _estimate_distinct_count(
                hll_union_agg("items").over(cumulative_window)
            ).alias("items_to_date"),
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate an HLL sketch's cardinality; the self-union makes it independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    label_column: str,
    build_aggregates: Callable[[str], list[Column]],
) -> DataFrame:
    """Return one row of aggregates per column, even if ``df`` is empty."""
    structs = [
        struct(lit(column).alias(label_column), *build_aggregates(column))
        for column in columns
    ]
    return df.agg(array(structs).alias("records")).select(inline_outer("records"))
