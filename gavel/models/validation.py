"""K-fold cross-validation using mean absolute error (MAE), in gold per unit.

A row's fold is its auction id modulo the number of folds, so fold assignment needs no shuffle and
never depends on row order. The fits for all folds are submitted to the cluster concurrently.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    broadcast,
    col,
    explode,
    expr,
    lit,
    when,
)

from gavel.models.encoding import LABEL_COLUMN, TrainingSet
from gavel.operators import quantiles
from gavel.runtime import run_concurrently


class FoldError(NamedTuple):
    """Training and test MAE with one fold held out; both are None if the other folds are empty."""

    fold: int
    training_rows: int
    test_rows: int
    train_mae: float | None
    test_mae: float | None


def mean_error(errors: Iterable[float | None]) -> float | None:
    """Return the unweighted mean of the per-fold errors, ignoring None values."""
    valid_errors = [error for error in errors if error is not None]
    return fmean(valid_errors) if valid_errors else None


class Folds:
    """A training set split into ``count`` folds. Empty folds are ignored."""

    def __init__(self, training: TrainingSet, count: int):
        self.spark = training.rows.sparkSession
        self.total = training.size
        self.rows = training.rows.withColumn(
            "fold", expr(f"int(pmod(auction_id, {count}))")
        )
        self.sizes = dict(sorted(self.rows.groupBy("fold").count().collect()))
        self.testable = [fold for fold, size in self.sizes.items() if size < self.total]

    def errors(self, regressors: Sequence[Estimator]) -> list[list[FoldError]]:
        """Return each regressor's per-fold errors, evaluating all of a fold's models in one pass."""
        jobs = (
            partial(self._measure, *fold_models)
            for fold_models in self._fit(regressors).items()
        )
        errors_by_fold = dict(zip(self.testable, run_concurrently(self.spark, *jobs)))
        null_errors = [(None, None)] * len(regressors)
        return [
            [
                FoldError(
                    fold,
                    self.total - size,
                    size,
                    *errors_by_fold.get(fold, null_errors)[index],
                )
                for fold, size in self.sizes.items()
            ]
            for index in range(len(regressors))
        ]

    def mean_test_error(self, regressor: Estimator) -> float | None:
        """Return the cross-validated MAE of one regressor."""
        return mean_error(fold.test_mae for fold in self.errors([regressor])[0])

    def baseline_error(self) -> float | None:
        """Return the cross-validated MAE of always predicting the training folds' median label."""
        if not self.testable:
            return None
        other_folds = array_remove(lit(self.testable), col("fold"))
        labels = self.rows.select(explode(other_folds).alias("fold"), LABEL_COLUMN)
        medians = (
            quantiles.compute_distribution(labels, ["fold"], LABEL_COLUMN)
            .groupBy("fold")
            .agg(quantiles.median().alias("prediction"))
        )
        # Safe to broadcast: there is only one median per fold, regardless of input size.
        by_fold = self.rows.join(broadcast(medians), "fold").groupBy("fold")
        errors = by_fold.agg(avg(_absolute_error("prediction")).alias("mae"))
        return mean_error(row.mae for row in errors.collect())

    def held_out_predictions(self, regressor: Estimator) -> DataFrame:
        """Return every row with its out-of-fold prediction in ``held_out_prediction``."""
        output_col = "held_out_prediction"
        predictions = self.rows.where(~col("fold").isin(self.testable))
        predictions = predictions.withColumn(output_col, lit(None).cast("double"))
        for fold, (model,) in self._fit([regressor]).items():
            test_df = self.rows.where(col("fold") == fold)
            predictions = predictions.unionByName(
                _with_prediction(test_df, model, output_col)
            )
        return predictions

    def _fit(self, regressors: Sequence[Estimator]) -> dict[int, list[Model]]:
        jobs = [
            partial(regressor.copy().fit, self.rows.where(col("fold") != fold))
            for fold in self.testable
            for regressor in regressors
        ]
        models = iter(run_concurrently(self.spark, *jobs))
        return {fold: [next(models) for _ in regressors] for fold in self.testable}

    def _measure(self, fold: int, models: list[Model]) -> list[tuple[float, float]]:
        df, mae_exprs = self.rows, []
        is_test = col("fold") == fold
        for index, model in enumerate(models):
            df = _with_prediction(df, model, f"prediction_{index}")
            error = _absolute_error(f"prediction_{index}")
            mae_exprs.append(
                array(avg(when(~is_test, error)), avg(when(is_test, error)))
            )
        return [tuple(pair) for pair in df.select(mae_exprs).first()]


def _with_prediction(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    return model.transform(df).selectExpr(*df.columns, f"prediction AS {output_col}")


def _absolute_error(prediction_col: str) -> Column:
    return F.abs(col(prediction_col) - col(LABEL_COLUMN))
