"""Exact running medians per period, computed with radix selection.

Replicating every row into every later period would be quadratic in the length of the history.
Instead, each group's distinct values are indexed in sorted order, and the index of each middle
value is found one base-16 digit at a time. Each pass needs only cumulative counts per digit, so it
is linear in the data, and no window holds more than three rows per period. Four passes cover
65,536 distinct values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from gavel.operators import quantiles
from gavel.runtime import materialize

RADIX = 16


def compute_running_medians(
    df: DataFrame, key: str, period: str, value: str
) -> DataFrame:
    """Compute the running ``count`` and ``median`` of non-null values per ``key`` and ``period``."""
    df = df.select(
        col(key).alias("key"), col(period).alias("period"), col(value).alias("value")
    ).dropna()
    ranked_values = quantiles.compute_distribution(
        df.select("key", "value").distinct(), ["key"], "value"
    )
    value_indexes = materialize(
        ranked_values.selectExpr("key", "value", "below AS number")
    )
    counts = df.groupBy("key", "period", "value").count()
    counts = materialize(counts.join(value_indexes, ["key", "value"]).drop("value"))

    search_state = _init_median_searches(counts)
    for place_value in _place_values(
        value_indexes.agg(F.max("number")).first()[0] or 0
    ):
        search_state = _find_next_digit(search_state, counts, place_value)

    return (
        search_state.join(
            value_indexes.withColumnRenamed("number", "prefix"), ["key", "prefix"]
        )
        .groupBy("key", "period", "total")
        .agg(avg("value"))
        .toDF(key, period, "count", "median")
    )


def _place_values(max_index: int) -> list[int]:
    """Return the powers of ``RADIX`` needed to represent ``max_index``, in descending order."""
    powers = [1]
    while powers[0] * RADIX <= max_index:
        powers.insert(0, powers[0] * RADIX)
    return powers


def _init_median_searches(counts: DataFrame) -> DataFrame:
    """Initialize a search with an empty prefix for each period's one or two middle ranks."""
    return (
        counts.groupBy("key", "period")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "key",
            "period",
            "sum(count) OVER (PARTITION BY key ORDER BY period) AS total",
        )
        .withColumn("rank", expr("explode(sequence((total - 1) DIV 2, total DIV 2))"))
        .withColumn("prefix", lit(0))
    )


def _find_next_digit(
    search_state: DataFrame, counts: DataFrame, place_value: int
) -> DataFrame:
    """Extend each search's ``prefix`` by a digit, and make ``rank`` relative to the new prefix.

    ``under_d`` is the cumulative count of values whose index has the same prefix and a next digit
    below ``d``. The selected digit is the highest one whose count does not exceed the rank.
    """
    count_columns = {digit: f"under_{digit}" for digit in range(1, RADIX)}
    digit_counts = (
        counts.selectExpr(
            "*",
            f"number DIV {place_value * RADIX} AS prefix",
            f"number DIV {place_value} % {RADIX} AS digit",
        )
        .groupBy("key", "prefix", "period")
        .agg(
            *(
                expr(f"sum(IF(digit < {d}, count, 0)) AS {name}")
                for d, name in count_columns.items()
            )
        )
    )
    window_clause = "OVER (PARTITION BY key, prefix ORDER BY period)"
    digit_expr = " + ".join(f"int({name} <= rank)" for name in count_columns.values())
    rank_offsets = ", ".join(
        f"IF({name} <= rank, {name}, 0)" for name in count_columns.values()
    )
    return (
        search_state.unionByName(digit_counts, allowMissingColumns=True)
        .withColumns(
            {
                name: expr(f"sum({name}) {window_clause}")
                for name in count_columns.values()
            }
        )
        .where("rank IS NOT NULL")
        .selectExpr(
            "key",
            "period",
            "total",
            f"prefix * {RADIX} + {digit_expr} AS prefix",
            f"rank - greatest({rank_offsets}) AS rank",
        )
    )
