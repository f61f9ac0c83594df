"""First-per-key and top-N row selection, with ties always broken for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, percentile_approx, struct

SKETCH_ACCURACY = 10_000


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, as sorted by ``order``.

    Partial aggregation means each task shuffles one row per key, however often the key occurs.
    """
    value_columns = [column for column in df.columns if column not in keys]
    first_row = min_by(struct(*value_columns), struct(*order))
    return df.groupBy(*keys).agg(first_row.alias("first")).select(*keys, "first.*")


def take_lowest(df: DataFrame, unique_column: str, limit: int | None) -> DataFrame:
    """Return the ``limit`` lowest rows by ``unique_column``, or all rows if ``limit`` is None."""
    return df if limit is None else df.orderBy(unique_column).limit(limit)


def take_lowest_with_sketch(df: DataFrame, unique_column: str, limit: int) -> DataFrame:
    """Like :func:`take_lowest`, but for a large ``limit`` and an input that is cheap to rescan.

    A plain sort and limit sends up to ``limit`` rows from every partition to a single task. To
    avoid that, pre-filter on an upper bound from a quantile sketch. The sketch's rank error is
    bounded, so the filter never drops a row that belongs in the result.
    """
    row_count = df.count()
    if row_count <= limit:
        return df
    fraction = min(1.0, (limit + 1) / row_count + 2 / SKETCH_ACCURACY)
    value = col(unique_column).cast("double")
    upper_bound = df.select(
        percentile_approx(value, fraction, SKETCH_ACCURACY)
    ).scalar()
    return take_lowest(df.where(value <= upper_bound), unique_column, limit)
