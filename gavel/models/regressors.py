"""Regressors for predicting unit price, with their default hyperparameters."""

from typing import NamedTuple

from pyspark.ml.regression import LinearRegression, RandomForestRegressor

from gavel.models.boosting import BoostedTrees
from gavel.models.encoding import LABEL_COLUMN

DEFAULT_SEED = 7
FOREST_DEPTH = 8
# Prices span many orders of magnitude, so MLlib's default of 32 bins per feature is too coarse.
TREE_BINS = 128


class ForestSettings(NamedTuple):
    """Random forest hyperparameters. ``features_per_split`` is capped at the number of features."""

    bootstrap: bool
    trees: int
    features_per_split: int | None = None


FULL_FOREST = ForestSettings(bootstrap=True, trees=100)
# Nearly as accurate as the full forest, and much cheaper to fit, load and apply.
QUOTING_FOREST = ForestSettings(bootstrap=True, trees=20)


def build_linear_regression() -> LinearRegression:
    """Build an ordinary least squares regressor with an intercept, solved in a single pass.

    The tolerance matters only for linearly dependent features, where the solver has to iterate.
    """
    return LinearRegression(
        labelCol=LABEL_COLUMN, solver="normal", regParam=0.0, tol=1e-14, maxIter=1000
    )


def random_forest(
    settings: ForestSettings = FULL_FOREST,
    seed: int = DEFAULT_SEED,
    max_depth: int = FOREST_DEPTH,
) -> RandomForestRegressor:
    """Build a random forest regressor with the given settings."""
    return RandomForestRegressor(
        labelCol=LABEL_COLUMN,
        bootstrap=settings.bootstrap,
        numTrees=settings.trees,
        featureSubsetStrategy=str(settings.features_per_split or "all"),
        maxDepth=max_depth,
        maxBins=TREE_BINS,
        seed=seed,
    )


def boosted_trees(seed: int = DEFAULT_SEED, trees: int = 100) -> BoostedTrees:
    """Build a gradient-boosted tree regressor with squared loss, depth 6 and learning rate 0.3."""
    return BoostedTrees(
        labelCol=LABEL_COLUMN,
        lossType="squared",
        maxIter=trees,
        maxDepth=6,
        stepSize=0.3,
        maxBins=TREE_BINS,
        seed=seed,
    )
