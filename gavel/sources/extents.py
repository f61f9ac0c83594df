"""ID and timestamp bounds of a batch, used to prune table scans.

Bounds are lists of ranges rather than a single min/max pair, because one late-arriving row would
widen that pair to cover all the days in between.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from gavel.functions import times

Ranges = Sequence[tuple[Any, Any]]
# Maps a column name to sorted, inclusive ranges that cover all its values in a batch.
BatchBounds = Mapping[str, Ranges]

# Above this limit the closest ranges are merged, which scans more data but keeps filters small.
MAX_RANGES = 64


def compute_batch_bounds(
    df: DataFrame, id_column: str, time_column: str
) -> BatchBounds:
    """Compute a batch's time range per run of consecutive hours and its ID range per day.

    With one range per hour, the filter for a long batch would cost far more than the scan itself.
    """
    min_max_exprs = (
        struct(F.min(name), F.max(name)) for name in (id_column, time_column)
    )
    hourly_bounds = (
        df.groupBy(times.hour_start(time_column)).agg(*min_max_exprs).collect()
    )
    ids_by_day = defaultdict(list)
    time_ranges_by_end_hour = {}
    for hour, id_range, time_range in sorted(hourly_bounds):
        ids_by_day[hour.date()] += id_range
        start, _ = time_ranges_by_end_hour.pop(hour - timedelta(hours=1), time_range)
        time_ranges_by_end_hour[hour] = start, time_range[1]
    return {
        id_column: merge_ranges((min(ids), max(ids)) for ids in ids_by_day.values()),
        time_column: merge_ranges(time_ranges_by_end_hour.values()),
    }


def merge_ranges(ranges: Iterable[tuple[Any, Any]]) -> Ranges:
    """Merge ranges into at most ``MAX_RANGES`` sorted, disjoint ranges that cover the input."""
    merged: list[tuple[Any, Any]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(high, merged[-1][1])
        else:
            merged.append((low, high))
    if len(merged) <= MAX_RANGES:
        return merged
    indices_by_gap = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: MAX_RANGES - 1])]
    return [
        (merged[start][0], merged[end - 1][1])
        for start, end in zip(starts, [*starts[1:], len(merged)])
    ]


def in_ranges(column: str, ranges: Ranges) -> Column:
    """Build a predicate that checks whether an ID or timestamp column is in any of the ranges."""

    def to_sql_literal(value: int | datetime) -> str:
        return (
            f"TIMESTAMP_NTZ '{value}'" if isinstance(value, datetime) else f"{value}L"
        )

    predicates = (
        f"{column} >= {to_sql_literal(low)} AND {column} <= {to_sql_literal(high)}"
        for low, high in ranges
    )
    return expr(" OR ".join(predicates) or "FALSE")


def get_days_in_ranges(time_ranges: Ranges) -> list[date]:
    """Return the sorted, distinct dates that overlap the time ranges."""
    ordinals = {
        day
        for low, high in time_ranges
        for day in range(low.toordinal(), high.toordinal() + 1)
    }
    return [date.fromordinal(day) for day in sorted(ordinals)]
