"""Add each group's minimum and maximum value to its rows, handling skewed groups of any size.

Small groups use a window. Skewed groups are salted into slices and get their min and max from a
broadcast join. There are fewer skewed groups than slices, which scale with task count, not data size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, coalesce, count, lit, pmod, xxhash64

from gavel.operators.skew import SLICES_PER_TASK
from gavel.runtime import get_shuffle_partitions

MIN_SLICE_ROWS = 64


@dataclass(frozen=True)
class Grouping:
    """Aggregates the ``value`` column by ``key`` in a table of at most ``n_rows`` rows."""

    key: str
    value: str
    n_rows: int

    def tally(self, df: DataFrame) -> DataFrame:
        """Return each group's ``lowest`` and ``highest`` value and its number of ``slices``."""
        total_slices = SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        rows_per_slice = max(MIN_SLICE_ROWS, self.n_rows / total_slices)
        return df.groupBy(self.key).agg(
            F.min(self.value).alias("lowest"),
            F.max(self.value).alias("highest"),
            ceil(count("*") / rows_per_slice).alias("slices"),
        )

    def with_range(
        self, df: DataFrame, skewed_groups: DataFrame | None = None
    ) -> DataFrame:
        """Add ``lowest`` and ``highest``, reusing the ``tally`` rows in ``skewed_groups`` if given.

        Where those two values are null in ``skewed_groups``, a row gets its own slice's min and max.
        """
        skewed_groups = (
            self.tally(df).where("slices > 1")
            if skewed_groups is None
            else skewed_groups
        )
        salt = pmod(xxhash64(self.value), coalesce("slices", lit(1)))
        slice_window = Window.partitionBy(self.key, "slice")
        return (
            df.join(broadcast(skewed_groups), self.key, "left")
            .withColumn("slice", salt)
            .select(
                *df.columns,
                coalesce("lowest", F.min(self.value).over(slice_window)).alias(
                    "lowest"
                ),
                coalesce("highest", F.max(self.value).over(slice_window)).alias(
                    "highest"
                ),
            )
        )
