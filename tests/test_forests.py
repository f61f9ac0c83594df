"""Tests that batch-trained forests are as accurate as individual fits, with far fewer scans."""

import numpy as np
import pytest

from gavel.jobs.training import train_tuned_forest
from gavel.models import binning, forests, regressors, selection
from gavel.models.price_model import load_model, rank_feature_importances, get_regressor
from gavel.models.regressors import ForestSettings
from gavel.models.validation import Folds
from tests.many_sales import make_sales_training_set
from tests.stage_metrics import stages_run


@pytest.fixture(scope="module")
def training(spark):
    return make_sales_training_set(spark, 8000)


@pytest.fixture(autouse=True)
def thousands_are_many(monkeypatch):
    monkeypatch.setattr(binning, "FEW_ROWS", 1000)
    monkeypatch.setattr(binning, "CELLS_PER_TASK", 800)


def test_batched_errors_match_individually_fitted_forests(training):
    folds = Folds(training, 2)
    grid = [
        ForestSettings(False, 1),
        ForestSettings(True, 12, 2),
        ForestSettings(True, 12, 6),
    ]
    batched_errors = np.array(forests.cross_validate_forests(folds, grid, seed=7))
    individual_errors = np.array(
        folds.errors([regressors.random_forest(settings) for settings in grid])
    )
    # Only the first forest uses no random sampling.
    assert batched_errors[0, :, :4] == pytest.approx(
        individual_errors[0, :, :4], rel=1e-9
    )
    assert batched_errors == pytest.approx(individual_errors, rel=0.05)


def test_grid_candidates_share_scans_within_each_fold(spark, training, monkeypatch):
    original_add_level = forests._add_level
    tree_counts = []

    def add_level_spy(trees, *args):
        tree_counts.append(len(trees))
        return original_add_level(trees, *args)

    monkeypatch.setattr(forests, "_add_level", add_level_spy)
    with stages_run(spark) as stages:
        results = {
            result.settings: result for result in selection.search_forests(training)
        }
    assert len(stages) < 200
    assert (
        tree_counts
        == [sum(settings.trees for settings in selection.FOREST_GRID)]
        * 5
        * regressors.FOREST_DEPTH
    )
    assert sorted(results) == sorted(selection.FOREST_GRID)
    assert all(0 < result.train_mae < result.test_mae for result in results.values())
    assert (
        results[True, 30, 4][1:] == results[True, 30, 8][1:] != results[True, 30, 2][1:]
    )


def test_bootstrap_weights_are_independent_poisson_samples():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    weights = forests.compute_bootstrap_weights(hashes, 5, seed=-1)
    assert weights.mean(axis=0) == pytest.approx(np.ones(5), abs=0.02)
    assert (weights == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)
    assert np.cov(weights.T) == pytest.approx(np.eye(5), abs=0.03)
    assert (weights != forests.compute_bootstrap_weights(hashes, 5, seed=2)).any()


def test_batched_search_saves_best_model_with_feature_importances(
    spark, training, tmp_path
):
    grid = [
        ForestSettings(True, trees, features)
        for trees in (1, 2, 4)
        for features in (1, 4)
    ]
    with stages_run(spark) as stages:
        best, *others = train_tuned_forest(training, str(tmp_path), grid=grid)
    assert len(stages) < 250 and all(best.test_mae < other.test_mae for other in others)
    model = load_model(spark, str(tmp_path))
    assert get_regressor(model).getNumTrees == best.settings.trees
    importances = dict(rank_feature_importances(model, training))
    assert (
        sum(importances.values()) == pytest.approx(1) and importances["quantity"] < 0.5
    )
