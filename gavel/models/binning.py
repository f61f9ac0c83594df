"""Feature binning for tree models.

Trees split only on bin edges, so rows with the same bin for every feature (a *cell*) reach the same
leaf in any tree. With squared error loss, all splits and leaf values can be computed from per-cell
row counts and label sums, so training does not need to rescan the rows at each tree level.
"""

import math

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, nanvl

# Up to this row count, job scheduling overhead dominates training time.
FEW_ROWS = 50_000
# Above this feature count, few rows share a cell, so aggregation gains little.
MAX_CELL_FEATURES = 64
CELLS_PER_TASK = 50_000


class FeatureBins(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a ``bins`` vector with each feature's bin index: the number of edges below its value."""

    edges = Param(Params._dummy(), "edges", "each feature's ascending edges")

    @property
    def columns(self) -> list[str]:
        """Names of the bin columns added by :meth:`with_cells`."""
        return [f"bin_{index}" for index in range(len(self.getOrDefault(self.edges)))]

    def with_cells(self, rows: DataFrame) -> DataFrame:
        """Add one bin index column per feature. Missing values go in the highest bin."""
        feature_values = col("feature_values")
        value_cols = {
            f"{name}_value": nanvl(feature_values[index], lit(math.inf))
            for index, name in enumerate(self.columns)
        }
        # Bucketizer's lower bounds are inclusive, but a value on an edge belongs to the lower bin.
        splits = [
            [-math.inf, *(math.nextafter(edge, math.inf) for edge in edges), math.inf]
            for edges in self.getOrDefault(self.edges)
        ]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(value_cols), outputCols=self.columns
        )
        unpacked_df = rows.withColumn(
            "feature_values", vector_to_array(col("features"))
        )
        bin_cols = (col(name).cast("int") for name in self.columns)
        return bucketizer.transform(unpacked_df.withColumns(value_cols)).select(
            *rows.columns, *bin_cols
        )

    def vector(self) -> Column:
        """Assemble the bin columns into a single vector column."""
        return array_to_vector(array(self.columns).cast("array<double>"))

    def _transform(self, rows: DataFrame) -> DataFrame:
        return (
            self.with_cells(rows).withColumn("bins", self.vector()).drop(*self.columns)
        )


def should_aggregate_cells(size: int, features: int) -> bool:
    """Return whether training on aggregated cells is worthwhile for this row and feature count."""
    return size > FEW_ROWS and features <= MAX_CELL_FEATURES


def fit_bins(rows: DataFrame, size: int, bins: int, seed: int) -> FeatureBins:
    """Fit at most ``bins`` roughly equal-frequency bins per feature, given the row count ``size``.

    As in MLlib's trees, the edges are estimated from a sample of about ``bins`` squared rows.
    """
    sample_df = rows.select("features").sample(
        min(1.0, max(bins**2, 10_000) / size), seed
    )
    feature_matrix = np.array([row.features.toArray() for row in sample_df.collect()])
    binner = FeatureBins()
    binner.set(
        binner.edges, [_compute_bin_edges(values, bins) for values in feature_matrix.T]
    )
    return binner


def get_num_tasks(n_cells: int) -> int:
    """Return the number of tasks to use for a pass over ``n_cells`` cells."""
    return max(2, math.ceil(n_cells / CELLS_PER_TASK))


def _compute_bin_edges(values: np.ndarray, bins: int) -> list[float]:
    distinct_values, counts = np.unique(values, return_counts=True)
    midpoints = ((distinct_values[:-1] + distinct_values[1:]) / 2).tolist()
    if len(distinct_values) <= bins:
        return midpoints or distinct_values.tolist()
    edges = []
    cumulative_counts = np.cumsum(counts).tolist()
    for midpoint, rank, next_rank in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_rank = (len(edges) + 1) * len(values) / bins
        if abs(rank - target_rank) < abs(next_rank - target_rank):
            edges.append(midpoint)
    return edges
