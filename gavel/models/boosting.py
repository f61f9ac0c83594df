"""Gradient boosting on pre-aggregated cells, which avoids hundreds of passes over the raw rows."""

import math

from pyspark.ml import Model, PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from gavel.models import binning
from gavel.runtime import checkpoint, materialize


class BoostedTrees(GBTRegressor):
    """A ``GBTRegressor`` that aggregates large inputs to one weighted row per cell (see ``binning``).

    All rows in a cell get the same prediction in every iteration, so their mean residual equals the
    residual of their mean label. The trees match those trained on the raw rows with the same bins.
    """

    def _fit(self, dataset: DataFrame) -> Model:
        n_rows = dataset.count()
        n_features = len(dataset.first().features) if n_rows else 0
        if not (
            self._needs_only_sums()
            and binning.should_aggregate_cells(n_rows, n_features)
        ):
            return super()._fit(dataset)
        binner = binning.fit_bins(dataset, n_rows, self.getMaxBins(), self.getSeed())
        label_col = self.getLabelCol()
        agg_exprs = count("*").alias("weight"), avg(label_col).alias(label_col)
        cells_df = materialize(
            binner.with_cells(dataset).groupBy(binner.columns).agg(*agg_exprs)
        )
        n_cells = cells_df.count()
        cells_df = cells_df.repartition(binning.get_num_tasks(n_cells), *binner.columns)
        cells_df = cells_df.sortWithinPartitions(binner.columns).withColumn(
            "bins", binner.vector()
        )
        # MLlib samples maxBins squared rows to find splits, so raise maxBins to avoid missing a bin.
        max_bins = max(self.getMaxBins(), math.isqrt(n_cells) + 1)
        estimator = (
            self.copy()
            .setFeaturesCol("bins")
            .setWeightCol("weight")
            .setMaxBins(max_bins)
        )
        return PipelineModel(
            [binner, GBTRegressor._fit(estimator, checkpoint(cells_df))]
        )

    def _needs_only_sums(self) -> bool:
        """Return whether the loss is squared error and every row contributes to it equally."""
        return (
            self.getLossType() == "squared"
            and self.getSubsamplingRate() == 1
            and not self.isSet(self.weightCol)
            and not self.isSet(self.validationIndicatorCol)
        )
