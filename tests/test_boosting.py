"""Tests that binned boosting matches row-level boosting without a full scan per tree level."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from gavel.models import binning, regressors, selection
from gavel.models.price_model import (
    fit_model,
    load_model,
    rank_feature_importances,
    save_model,
    score,
)
from gavel.models.validation import Folds
from tests.builders import collect_column, collect_tuples
from tests.many_sales import make_sales_training_set
from tests.stage_metrics import stages_run


@pytest.fixture(scope="module")
def training(spark):
    return make_sales_training_set(spark, 8000)


def collect_predictions(training, model):
    return np.array(
        collect_tuples(
            score(training.rows, model), "auction_id", "predicted_unit_price"
        )
    )


def test_binned_fit_matches_row_level_fit_with_few_scans(
    spark, training, monkeypatch, tmp_path
):
    row_model = fit_model(training, regressors.boosted_trees(trees=4))
    monkeypatch.setattr(binning, "FEW_ROWS", 1000)
    with stages_run(spark) as stages:
        binned_model = fit_model(training, regressors.boosted_trees(trees=4))
    assert sum(stage.inputRecords() >= training.size for stage in stages) <= 3

    save_model(spark, binned_model, str(tmp_path))
    for model in (binned_model, load_model(spark, str(tmp_path))):
        assert collect_predictions(training, model) == pytest.approx(
            collect_predictions(training, row_model), 1e-9
        )
    importances = [
        dict(rank_feature_importances(model, training))
        for model in (binned_model, row_model)
    ]
    assert importances[0] == pytest.approx(importances[1], abs=1e-3)


def test_binned_cross_validation_errors_match_row_level_errors(training, monkeypatch):
    folds = Folds(training, 2)
    regressor = regressors.boosted_trees(trees=2)
    row_errors = np.array(folds.errors([regressor])[0])
    monkeypatch.setattr(binning, "FEW_ROWS", 1000)
    binned_errors = np.array(folds.errors([regressor])[0])
    assert binned_errors[:, :4] == pytest.approx(row_errors[:, :4], rel=1e-9)
    # Splits that are equivalent on the training rows can route a held-out row differently.
    assert binned_errors[:, 4] == pytest.approx(row_errors[:, 4], rel=0.01)
    held_out_df = folds.held_out_predictions(regressor)
    mae = held_out_df.selectExpr("avg(abs(held_out_prediction - unit_price))").first()[
        0
    ]
    assert mae == pytest.approx(binned_errors[:, 4].mean(), rel=0.01)


def test_boundary_value_goes_to_lower_bin_and_nan_to_highest_bin(spark):
    def make_features_df(*values):
        return spark.createDataFrame(
            [(Vectors.dense(value, 7),) for value in values], ["features"]
        )

    bins = binning.fit_bins(make_features_df(1041, 1042, 1043), 3, bins=128, seed=1)
    binned_df = bins.with_cells(make_features_df(-5, 1041.5, 1041.51, 1e9, np.nan))
    assert (
        collect_column(binned_df, "bin_0") == [0, 0, 1, 2, 2]
        and collect_column(binned_df, "bin_1") == [0] * 5
    )


def test_full_data_model_comparison_limits_scans_per_fold(spark, training, monkeypatch):
    monkeypatch.setattr(binning, "FEW_ROWS", 1000)
    family = selection.ModelFamily(
        "boosted", regressors.boosted_trees(trees=3), 2, on_all_rows=True
    )
    with stages_run(spark) as stages:
        _, full_result = selection.compare_families(training, [family], sample_size=100)
    assert (
        full_result.row_count == 8000 and full_result.mae < full_result.baseline_mae / 3
    )
    assert sum(stage.inputRecords() >= 4000 for stage in stages) < 18
