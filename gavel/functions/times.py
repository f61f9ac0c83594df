"""Date and time expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_diff,
    dayofmonth,
    hour,
    lit,
    month,
    timestamp_add,
    year,
)


def lit_ntz(value: object) -> Column:
    """Like ``lit``, but convert a datetime to ``timestamp_ntz`` instead of assuming local time."""
    if isinstance(value, datetime):
        return lit(value.isoformat()).cast("timestamp_ntz")
    return lit(value)


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(timestamp_col), midnight)


def count_hour_boundaries(start_col: str, end_col: str) -> Column:
    """Count the hour boundaries crossed between two timestamps, e.g. 1 from 12:59 to 13:01."""
    return (
        date_diff(end_col, start_col).cast("long") * 24
        + hour(end_col)
        - hour(start_col)
    )


def date_parts(timestamp_col: str) -> list[Column]:
    """Extract year, month, day and hour as columns named ``<timestamp_col>_<part>``."""
    extractors = {"year": year, "month": month, "day": dayofmonth, "hour": hour}
    return [
        extract(timestamp_col).alias(f"{timestamp_col}_{name}")
        for name, extract in extractors.items()
    ]
