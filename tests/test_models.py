"""Tests for encoding, fitting, validation and tuning, using small synthetic data and NumPy references."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from gavel.jobs.training import (
    SEARCH_REPORT_SCHEMA,
    train_on_best_features,
    train_tuned_forest,
)
from gavel.models import regressors, selection
from gavel.models.encoding import (
    NUMERIC_FEATURES,
    FEATURES_WITH_CATEGORIES,
    FeatureSpec,
    fit_encoder,
    prepare_training,
)
from gavel.models.price_model import (
    fit_model,
    load_features,
    load_model,
    rank_feature_importances,
    get_regressor,
    save_model,
    score,
)
from gavel.models.regressors import ForestSettings
from gavel.models.validation import Folds
from gavel.rules import SaleRules
from gavel.schemas import DOUBLE, INT, LONG, STRING, make_schema
from gavel.sources.csv_reports import read_report
from tests.builders import (
    collect_column,
    make_df,
    at_hour,
    item,
    make_listing,
    market,
    collect_tuples,
)
from tests.least_squares import (
    baseline_error,
    build_design_matrix,
    compute_fold_errors,
    fit_least_squares,
)

ROW_SCHEMA = make_schema(
    auction_id=LONG,
    quantity=INT,
    historical_price=DOUBLE,
    median_competitor_price=DOUBLE,
    lowest_competitor_price=DOUBLE,
    quality=STRING,
    item_class=STRING,
    unit_price=DOUBLE,
)
SMALL_FOREST = ForestSettings(bootstrap=True, trees=5)


def sale(auction_id, price, **fields):
    signals = dict.fromkeys(NUMERIC_FEATURES, price) | {"quantity": 1}
    return {"auction_id": auction_id, "unit_price": price} | signals | fields


@pytest.fixture(scope="module")
def sales():
    """Generate sales whose price depends mostly on the historical price. Some IDs are negative."""
    rng = np.random.default_rng(1)
    return [
        sale(
            auction_id,
            historical_price,
            quantity=int(rng.integers(1, 20)),
            median_competitor_price=competitor_price,
            lowest_competitor_price=competitor_price * rng.random(),
            unit_price=1
            + 2 * historical_price
            + 0.3 * competitor_price
            + rng.normal(0, 0.5),
        )
        for auction_id, (historical_price, competitor_price) in enumerate(
            rng.uniform(1, 30, (300, 2)).tolist(), -40
        )
    ]


@pytest.fixture(scope="module")
def training(spark, sales):
    return prepare_training(make_df(spark, ROW_SCHEMA, sales))


def test_categories_are_one_hot_encoded_in_code_point_order_before_numeric_features(
    spark,
):
    qualities = ["", "B", "a=b", "￮", "\U0001f600"]
    training_rows = [
        sale(0, 1.0, quality=quality, item_class="B")
        for quality in [*qualities[::-1], None]
    ]
    encoder = fit_encoder(
        make_df(spark, ROW_SCHEMA, training_rows), FEATURES_WITH_CATEGORIES
    )
    expected_names = (
        *(f"quality={quality}" for quality in qualities),
        "item_class=B",
        *NUMERIC_FEATURES,
    )
    assert encoder.feature_names == expected_names

    input_rows = [sale(1, 2.0, quality="", item_class="B"), sale(2, 0.0, quality="b")]
    encoded_rows = (
        encoder.pipeline.transform(make_df(spark, ROW_SCHEMA, input_rows))
        .orderBy("auction_id")
        .collect()
    )
    assert [row.features.toArray().tolist() for row in encoded_rows] == [
        [1, 0, 0, 0, 0, 1, 1, 2, 2, 2],
        [0, 0, 0, 0, 0, 0, 1, 0, 0, 0],
    ]


def test_encoder_skips_all_null_columns_and_rejects_high_cardinality(spark):
    df = make_df(
        spark, ROW_SCHEMA, [sale(key, 1.0, quality=str(key)) for key in range(3)]
    )
    assert (
        fit_encoder(df, FeatureSpec(categorical=["item_class"])).feature_names
        == NUMERIC_FEATURES
    )
    assert (
        len(
            fit_encoder(
                df, FeatureSpec((), ["quality"], max_categories=3)
            ).feature_names
        )
        == 3
    )
    with pytest.raises(ValueError, match="quality"):
        fit_encoder(df, FeatureSpec((), ["quality"], max_categories=2))


def test_linear_regression_matches_numpy(training, sales):
    model = regressors.build_linear_regression().fit(training.rows)
    assert [model.intercept, *model.coefficients] == pytest.approx(
        fit_least_squares(sales), rel=1e-8
    )


@pytest.mark.parametrize(
    "prices", [[3.0], [1.0, 5.0], [1.0, 2.0, 2.5, 40.0, 700.0, 0.01]]
)
def test_linear_regression_converges_with_collinear_features(spark, prices):
    rows = [
        sale(key, price, unit_price=price + key % 2) for key, price in enumerate(prices)
    ]
    model = regressors.build_linear_regression().fit(
        prepare_training(make_df(spark, ROW_SCHEMA, rows)).rows
    )
    predicted = build_design_matrix(rows) @ [model.intercept, *model.coefficients]
    assert predicted == pytest.approx(
        build_design_matrix(rows) @ fit_least_squares(rows), rel=1e-6
    )


def test_fold_errors_and_baseline_match_numpy(training, sales):
    folds = Folds(training, 3)
    (errors,) = folds.errors([regressors.build_linear_regression()])
    assert [error[:3] for error in errors] == [(fold, 200, 100) for fold in range(3)]
    assert np.array([error[3:] for error in errors]) == pytest.approx(
        compute_fold_errors(sales, 3)
    )
    assert folds.baseline_error() == pytest.approx(baseline_error(sales, 3))


def test_single_populated_fold_yields_null_errors_and_predictions(spark):
    folds = Folds(
        prepare_training(make_df(spark, ROW_SCHEMA, [sale(1, 1.0), sale(4, 2.0)])), 3
    )
    assert folds.errors([regressors.build_linear_regression()]) == [
        [(1, 0, 2, None, None)]
    ]
    assert folds.baseline_error() is None
    predictions_df = folds.held_out_predictions(regressors.build_linear_regression())
    assert collect_column(predictions_df, "held_out_prediction") == [None, None]


def test_held_out_predictions_exclude_own_fold_from_training(spark):
    rows = [sale(key, 1.0, unit_price=100.0 * (key % 2)) for key in range(6)]
    folds = Folds(prepare_training(make_df(spark, ROW_SCHEMA, rows)), 2)
    predictions_df = folds.held_out_predictions(regressors.boosted_trees(trees=2))
    actual = collect_tuples(predictions_df, "unit_price", "held_out_prediction")
    assert actual == [(0, 100)] * 3 + [(100, 0)] * 3


def test_boosted_trees_fit_prices_in_a_narrow_range(spark):
    prices = np.linspace(1041, 1071, 300)
    training = prepare_training(
        make_df(spark, ROW_SCHEMA, map(sale, range(300), prices.tolist()))
    )
    scored_df = score(
        training.rows, fit_model(training, regressors.boosted_trees(trees=3))
    )
    mae = scored_df.selectExpr("avg(abs(predicted_unit_price - unit_price))").first()[0]
    assert mae < np.abs(prices - np.median(prices)).mean() / 20


def test_feature_selection_saves_model_requiring_only_selected_features(
    spark, tmp_path
):
    items = [item(key, required_level=key or None) for key in range(4)]
    sold_listings = [
        make_listing(key, key % 4, silver=100 + 200 * (key % 4)) for key in range(24)
    ]
    feature_lists = {
        "b": ["required_level"],
        "a": ["required_level"],
        "flat": ["quantity", "times_seen"],
    }

    def run_feature_selection(listings, model_dir):
        tables = market(spark, listings, items)
        report_df = train_on_best_features(
            tables, SaleRules(at_hour(99)), feature_lists, str(model_dir)
        )
        return collect_tuples(report_df, "feature_list", "is_best", "mae")

    a, b, flat = run_feature_selection(sold_listings, tmp_path)
    assert [a[1], b[1], flat[1]] == [True, False, False] and a[2] == b[2] < 1e-9 < flat[
        2
    ]
    assert load_features(spark, str(tmp_path)).numeric == ["required_level"]
    input_df = make_df(
        spark, make_schema(required_level=INT), [{}, {"required_level": 10}]
    )
    predicted = collect_column(
        score(input_df, load_model(spark, str(tmp_path))), "predicted_unit_price"
    )
    assert predicted == pytest.approx([1, 21])

    assert {
        row[1:]
        for row in run_feature_selection(sold_listings[::3], tmp_path / "one fold")
    } == {(False, None)}
    assert not (tmp_path / "one fold").exists()


def test_label_is_rejected_as_feature(spark, tmp_path):
    with pytest.raises(ValueError, match="unit_price: not one of"):
        feature_lists = {"leak": ["unit_price"]}
        train_on_best_features(
            market(spark, []), SaleRules(at_hour(99)), feature_lists, str(tmp_path)
        )


def test_grid_search_fits_all_eighteen_candidates_on_all_five_folds(
    training, monkeypatch
):
    stub_model = regressors.build_linear_regression().fit(training.rows)
    fit_calls = []

    def fake_fit(forest, _):
        settings = (
            forest.getBootstrap(),
            forest.getNumTrees(),
            forest.getFeatureSubsetStrategy(),
        )
        fit_calls.append(settings)
        return stub_model.copy()

    monkeypatch.setattr(RandomForestRegressor, "_fit", fake_fit)
    selection.search_forests(training)
    assert (len(fit_calls), len(set(fit_calls))) == (90, 18)


def test_empty_training_set_raises(spark):
    empty_training = prepare_training(make_df(spark, ROW_SCHEMA, []))
    with pytest.raises(ValueError, match="no priced sales"):
        fit_model(empty_training, regressors.random_forest())
    with pytest.raises(ValueError, match="two folds"):
        selection.search_forests(empty_training)


def test_seeded_forest_is_deterministic_regardless_of_input_order(
    spark, training, sales
):
    shuffled = prepare_training(make_df(spark, ROW_SCHEMA, sales[::-1]).repartition(5))

    def fit_and_predict(training_set, seed):
        model = fit_model(training_set, regressors.random_forest(SMALL_FOREST, seed))
        return collect_tuples(
            score(training.rows, model), "auction_id", "predicted_unit_price"
        )

    assert (
        fit_and_predict(training, 1)
        == fit_and_predict(shuffled, 1)
        != fit_and_predict(training, 2)
    )


def test_feature_importances_are_named_ranked_and_sum_to_one(training):
    model = fit_model(training, regressors.random_forest(SMALL_FOREST))
    ranked = rank_feature_importances(model, training)
    assert [name for name, _ in ranked[:2]] == [
        "historical_price",
        "median_competitor_price",
    ]
    assert sum(importance for _, importance in ranked) == pytest.approx(1)


def test_latest_saved_model_reproduces_predictions_on_unencoded_rows(
    spark, training, tmp_path
):
    rows = [
        sale(key, 1.0, quality="ab"[key % 2], unit_price=key % 2 * 9.0)
        for key in range(40)
    ]
    categorical_training = prepare_training(
        make_df(spark, ROW_SCHEMA, rows), FEATURES_WITH_CATEGORIES
    )
    model = fit_model(categorical_training, regressors.random_forest(SMALL_FOREST))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    save_model(
        spark, fit_model(training, regressors.build_linear_regression()), str(tmp_path)
    )
    save_model(spark, model, str(tmp_path))

    qualities = enumerate(["a", "b", "unseen", None])
    input_df = make_df(
        spark,
        ROW_SCHEMA,
        (sale(key, 1.0, quality=quality) for key, quality in qualities),
    )
    before, after = (
        collect_tuples(
            score(input_df, fitted_model), "auction_id", "predicted_unit_price"
        )
        for fitted_model in (model, load_model(spark, str(tmp_path)))
    )
    assert (
        after == before and after[:2] == [(0, 0), (1, 9)] and after[2][1] == after[3][1]
    )


def test_model_families_are_compared_on_lowest_ids_and_beat_median_baseline(
    training, sales
):
    families = [
        selection.ModelFamily(
            "linear", regressors.build_linear_regression(), 3, on_all_rows=True
        ),
        selection.ModelFamily("forest", regressors.random_forest(SMALL_FOREST), 2),
        selection.ModelFamily("boosted", regressors.boosted_trees(trees=3), 2),
    ]
    results = selection.compare_families(training, families, sample_size=120)
    assert [result[:4] for result in results] == [
        ("linear", "sample", 120, 3),
        ("forest", "sample", 120, 2),
        ("boosted", "sample", 120, 2),
        ("linear", "all", 300, 3),
    ]
    assert results[0].mae == pytest.approx(
        compute_fold_errors(sales[:120], 3)[:, 1].mean()
    )
    assert results[3].mae == pytest.approx(compute_fold_errors(sales, 3)[:, 1].mean())
    assert all(result.mae < result.baseline_mae / 3 for result in results)


def test_grid_search_saves_candidate_with_lowest_test_error(spark, training, tmp_path):
    grid = [
        ForestSettings(True, 2, 1),
        ForestSettings(True, 6, 8),
        ForestSettings(True, 6, 4),
    ]
    best, tied, worst = train_tuned_forest(training, str(tmp_path), grid=grid)
    assert [best.settings, tied.settings, worst.settings] == [grid[1], grid[2], grid[0]]
    assert best.train_mae < best.test_mae == tied.test_mae < worst.test_mae
    assert get_regressor(load_model(spark, str(tmp_path))).getNumTrees == 6
    report_df = read_report(spark, str(tmp_path / "search"), SEARCH_REPORT_SCHEMA)
    assert collect_tuples(report_df, "features_per_split", "is_best") == [
        (1, False),
        (4, False),
        (8, True),
    ]
