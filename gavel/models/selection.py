"""Model selection: compare model families and feature sets, and tune forest hyperparameters."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.ml import Estimator

from gavel.models import binning, forests, regressors
from gavel.models.encoding import FeatureSpec, TrainingSet, prepare_training
from gavel.models.regressors import DEFAULT_SEED, ForestSettings
from gavel.models.validation import Folds, mean_error
from gavel.operators.selection import take_lowest_with_sketch
from gavel.runtime import cached, run_concurrently

NUM_FOLDS = 5
NUM_LINEAR_FOLDS = 3
COMPARISON_SAMPLE_SIZE = 50_000

# Hyperparameter grid over bootstrap, number of trees and features per split.
FOREST_GRID = tuple(
    ForestSettings(*params)
    for params in (
        *product([True], [3, 10, 30], [2, 4, 6, 8]),
        *product([False], [3, 10], [2, 3, 4]),
    )
)


class ModelFamily(NamedTuple):
    """A model family to evaluate on the sample and, if ``on_all_rows``, on the full training set."""

    name: str
    regressor: Estimator
    folds: int
    on_all_rows: bool = False


class FamilyComparison(NamedTuple):
    """A family's cross-validated MAE and that of a baseline that always predicts the median."""

    model: str
    scope: str
    row_count: int
    folds: int
    mae: float | None
    baseline_mae: float | None


class ForestCandidate(NamedTuple):
    """A forest's settings with its test and training MAE, averaged over folds."""

    settings: ForestSettings
    test_mae: float
    train_mae: float


def get_default_families(seed: int = DEFAULT_SEED) -> list[ModelFamily]:
    """Return the linear regression, full random forest and boosted tree families."""
    return [
        ModelFamily("linear", regressors.build_linear_regression(), NUM_LINEAR_FOLDS),
        ModelFamily("random_forest", regressors.random_forest(seed=seed), NUM_FOLDS),
        ModelFamily(
            "boosted_trees", regressors.boosted_trees(seed), NUM_FOLDS, on_all_rows=True
        ),
    ]


def compare_families(
    training: TrainingSet,
    families: Sequence[ModelFamily],
    sample_size: int = COMPARISON_SAMPLE_SIZE,
) -> list[FamilyComparison]:
    """Cross-validate each family on the lowest auction ids, and on all rows if ``on_all_rows``."""
    sample_df = take_lowest_with_sketch(
        training.rows.drop("features"), "auction_id", sample_size
    )
    sample = prepare_training(sample_df, training.encoder.inputs)
    trials = [(family, "sample", sample) for family in families]
    trials += [(family, "all", training) for family in families if family.on_all_rows]
    with cached(sample.rows), cached(training.rows):
        jobs = (
            partial(_cross_validate_family, family, dataset)
            for family, _, dataset in trials
        )
        errors = run_concurrently(training.rows.sparkSession, *jobs)
    return [
        FamilyComparison(family.name, scope, dataset.size, family.folds, *trial_errors)
        for (family, scope, dataset), trial_errors in zip(trials, errors)
    ]


def compare_features(
    training: TrainingSet, feature_sets: Mapping[str, FeatureSpec]
) -> dict[str, float | None]:
    """Return the cross-validated MAE of linear regression for each feature set."""

    def cross_validate(features: FeatureSpec) -> float | None:
        folds = Folds(training.encoded_as(features), NUM_LINEAR_FOLDS)
        return folds.mean_test_error(regressors.build_linear_regression())

    with cached(training.rows):
        jobs = (partial(cross_validate, features) for features in feature_sets.values())
        return dict(
            zip(feature_sets, run_concurrently(training.rows.sparkSession, *jobs))
        )


def search_forests(
    training: TrainingSet,
    grid: Sequence[ForestSettings] = FOREST_GRID,
    seed: int = DEFAULT_SEED,
) -> list[ForestCandidate]:
    """Run a grid search and return candidates by ascending test MAE, with ties in grid order."""
    folds = Folds(training, NUM_FOLDS)
    if not folds.testable:
        raise ValueError("Searching forests needs priced sales in at least two folds.")
    # Without caching, every fit would read the checkpoint from shared storage several times.
    with cached(training.rows):
        if binning.should_aggregate_cells(
            training.size, len(training.encoder.feature_names)
        ):
            errors = forests.cross_validate_forests(folds, grid, seed)
        else:
            errors = folds.errors(
                [regressors.random_forest(settings, seed) for settings in grid]
            )
    candidates = [
        ForestCandidate(
            settings,
            mean_error(fold.test_mae for fold in fold_errors),
            mean_error(fold.train_mae for fold in fold_errors),
        )
        for settings, fold_errors in zip(grid, errors)
    ]
    return sorted(candidates, key=lambda candidate: candidate.test_mae)


def _cross_validate_family(
    family: ModelFamily, training: TrainingSet
) -> list[float | None]:
    folds = Folds(training, family.folds)
    cross_validate = partial(folds.mean_test_error, family.regressor)
    return run_concurrently(folds.spark, cross_validate, folds.baseline_error)
