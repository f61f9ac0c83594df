"""Tests for the named queries that fit or apply a model, run with their full settings.

Results that do not depend on a tree model are compared with a SQL or NumPy reference. Tree models
are checked for accuracy and general forest invariants. Most queries also run on the edge-case
dataset (``awkward_dir``).
"""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import product
from statistics import fmean, median

import numpy as np
import pytest

from gavel.models.encoding import (
    ITEM_CATEGORIES,
    NUMERIC_FEATURES,
    STANDARD_FEATURES,
    FEATURES_WITH_CATEGORIES,
)
from gavel.models.price_model import score
from gavel.operators.signals import PRICE_SIGNAL_COLUMNS, training_features
from gavel.plans import common, learning, sql
from tests.builders import collect_tuples
from tests.least_squares import (
    baseline_error,
    build_design_matrix,
    compute_fold_errors,
    extract_labels,
    mean_absolute_error,
    fit_least_squares,
)
from tests.query_results import QueryResultCache, selected_cases
from tests.sql_checks import assert_same_table, run_sql


def of(*names, datasets=("small_dir",)):
    """Parametrize a test so that ``result`` covers each combination of named query and dataset."""
    return pytest.mark.parametrize(("name", "dataset"), list(product(names, datasets)))


def parametrize_on_both_datasets(*names):
    return of(*names, datasets=("small_dir", "awkward_dir"))


@pytest.fixture(scope="module")
def results(spark, request):
    with QueryResultCache() as cache:
        for case in selected_cases(request):
            cache.start(case["name"], spark, request.getfixturevalue(case["dataset"]))
        yield cache


@pytest.fixture
def data_dir(request, dataset):
    return request.getfixturevalue(dataset)


@pytest.fixture
def result_of(results, spark, data_dir):
    return lambda name: results.table(name, spark, data_dir)


@pytest.fixture
def result(result_of, name):
    return result_of(name).to_pylist()


@pytest.fixture
def exact(data_dir):
    return lambda name: run_sql(data_dir, sql.build_statement(name)).to_pylist()


@pytest.fixture
def sales(exact):
    return exact("training_features")


@pytest.fixture
def live_with_signals(exact):
    signals_by_item = {row["item_id"]: row for row in exact("relative_item_prices")}
    return {
        row["auction_id"]: row | signals_by_item[row["item_id"]]
        for row in exact("live_market")
    }


def median_baseline_error(sales):
    return mean_absolute_error(sales, median(extract_labels(sales)))


def assert_beats_median_baseline(rows, prediction_col, sales):
    assert Counter((r["auction_id"], r["unit_price"]) for r in rows) == Counter(
        (r["auction_id"], r["unit_price"]) for r in sales
    )
    assert (
        fmean(abs(row[prediction_col] - row["unit_price"]) for row in rows)
        < median_baseline_error(sales) / 2
    )


def assert_valid_forest_predictions(
    rows, prediction_col, sales, feature_cols=NUMERIC_FEATURES
):
    """Assert that predictions vary, stay within the label range and depend only on the features."""
    feature_prediction_pairs = {
        (tuple(row[name] for name in feature_cols), row[prediction_col]) for row in rows
    }
    assert len(feature_prediction_pairs) == len(dict(feature_prediction_pairs))
    predictions = dict(feature_prediction_pairs).values()
    assert (
        extract_labels(sales).min()
        <= min(predictions)
        < max(predictions)
        <= extract_labels(sales).max()
    )


def assert_common_columns_match(rows, expected_by_id):
    """Assert that the rows have exactly the expected auction IDs and match on all shared columns."""
    assert sorted(row["auction_id"] for row in rows) == sorted(expected_by_id)
    for row in rows:
        expected_row = expected_by_id[row["auction_id"]]
        assert row | expected_row == expected_row | row


@of("compare_models")
def test_tree_families_beat_median_baseline_in_cross_validation(result, sales):
    assert [(row["model"], row["scope"], row["folds"]) for row in result] == [
        ("linear", "sample", 3),
        ("random_forest", "sample", 5),
        ("boosted_trees", "sample", 5),
        ("boosted_trees", "all", 5),
    ]
    assert result[0]["mae"] == pytest.approx(
        compute_fold_errors(sales, 3)[:, 1].mean(), rel=1e-4
    )
    for row in result:
        assert row["row_count"] == len(sales)
        assert row["baseline_mae"] == pytest.approx(baseline_error(sales, row["folds"]))
        assert 0 < row["mae"] < row["baseline_mae"]


@of("fit_boosted_trees")
def test_boosted_trees_are_accurate_on_training_and_held_out_rows(result, sales):
    assert all(row["fold"] == row["auction_id"] % 5 for row in result)
    assert_beats_median_baseline(result, "predicted_unit_price", sales)
    assert_beats_median_baseline(result, "held_out_prediction", sales)


@of("feature_importances")
def test_price_features_have_higher_total_importance_than_quantity(result):
    for model in ("boosted_trees", "tuned_forest"):
        ranked = [row for row in result if row["model"] == model]
        importances = {row["feature"]: row["importance"] for row in ranked}
        assert [row["place"] for row in ranked] == [1, 2, 3, 4]
        assert list(importances.values()) == sorted(importances.values(), reverse=True)
        assert (
            sum(importances.values()) == pytest.approx(1)
            and importances["quantity"] < 0.5
        )


@of("fit_random_forest", "train_price_model")
def test_forests_are_accurate_on_training_rows(result, sales):
    assert_beats_median_baseline(result, "predicted_unit_price", sales)
    features_by_id = {row["auction_id"]: row for row in sales}
    scored = [row | features_by_id[row["auction_id"]] for row in result]
    assert_valid_forest_predictions(scored, "predicted_unit_price", sales)


@of("tune_forest")
def test_grid_search_saves_best_of_eighteen_forests(result, result_of, sales):
    def get_hyperparameters(rows):
        return {
            (row["bootstrap"], row["trees"], row["features_per_split"]) for row in rows
        }

    (best,) = (row for row in result if row["is_best"])
    assert len(result) == len(get_hyperparameters(result)) == 18
    assert (
        best["test_mae"]
        == min(row["test_mae"] for row in result)
        < median_baseline_error(sales)
    )
    assert get_hyperparameters(
        result_of("train_price_model").to_pylist()
    ) == get_hyperparameters([best])


@of("fit_linear")
def test_linear_fit_matches_numpy(result, sales, spark, empty_dir):
    residuals = build_design_matrix(sales) @ fit_least_squares(sales) - extract_labels(
        sales
    )
    errors = np.abs(residuals).mean(), np.sqrt(np.square(residuals).mean())
    assert list(result[0].values()) == pytest.approx(
        [len(sales), *fit_least_squares(sales), *errors], rel=1e-4
    )
    assert collect_tuples(learning.fit_linear(spark, empty_dir)) == [(0, *[None] * 7)]


@parametrize_on_both_datasets("cross_validate_linear")
def test_linear_fold_errors_match_numpy(result, sales, spark, empty_dir):
    errors = compute_fold_errors(sales, 3)[:, 1]
    assert [row["mae"] for row in result] == pytest.approx(errors, rel=1e-4)
    assert [row["mean_mae"] for row in result] == pytest.approx(
        [errors.mean()] * 3, rel=1e-4
    )
    assert {row["training_rows"] + row["test_rows"] for row in result} == {len(sales)}
    assert learning.cross_validate_linear(spark, empty_dir).isEmpty()


@parametrize_on_both_datasets("choose_price_features")
def test_feature_list_ranking_matches_numpy(result, exact, sales):
    items_by_id = {row["item_id"]: row for row in exact("item_vendor_prices")}
    item_by_auction = {
        row["auction_id"]: items_by_id[row["item_id"]]
        for row in exact("labelled_cohort")
    }
    rows = [row | item_by_auction[row["auction_id"]] for row in sales]
    feature_lists = learning.FEATURE_LISTS
    errors = {
        name: compute_fold_errors(rows, 3, feature_lists[name])[:, 1].mean()
        for name in feature_lists
    }
    best = min(errors, key=errors.get)
    assert [tuple(row.values()) for row in result] == [
        (
            name,
            len(feature_lists[name]),
            len(rows),
            pytest.approx(errors[name], rel=1e-4),
            name == best,
        )
        for name in feature_lists
    ]


@of("fit_random_forest", "fit_boosted_trees", datasets=["awkward_dir"])
def test_tree_models_beat_median_baseline_on_edge_case_prices(result, sales):
    errors = [abs(row["predicted_unit_price"] - row["unit_price"]) for row in result]
    assert len(errors) == len(sales) and fmean(errors) < median_baseline_error(sales)


@of("fit_linear", datasets=["awkward_dir"])
def test_linear_fit_minimises_rmse_on_edge_case_prices(result, sales):
    residuals = build_design_matrix(sales) @ fit_least_squares(sales) - extract_labels(
        sales
    )
    assert result[0]["rmse"] == pytest.approx(
        np.sqrt(np.square(residuals).mean()), rel=1e-4
    )


@of("score_live_market")
def test_saved_linear_model_live_market_predictions_match_numpy(
    result, sales, live_with_signals
):
    assert_common_columns_match(result, live_with_signals)
    unit_prices = build_design_matrix(result) @ fit_least_squares(sales)
    assert [row["predicted_unit_price"] for row in result] == pytest.approx(
        unit_prices, rel=1e-4
    )
    for row in result:
        assert (
            row["predicted_stack_price"]
            == row["predicted_unit_price"] * row["quantity"]
        )


@parametrize_on_both_datasets("category_price_model")
def test_category_model_scores_unknown_items(result, sales, live_with_signals):
    assert_common_columns_match(result, live_with_signals)
    assert any(row["quality"] is None for row in result)
    scored = [live_with_signals[row["auction_id"]] | row for row in result]
    assert_valid_forest_predictions(
        scored, "predicted_unit_price", sales, NUMERIC_FEATURES + ITEM_CATEGORIES
    )


@parametrize_on_both_datasets("best_offers")
def test_offers_are_at_least_one_gold_below_recommended_price(
    result, sales, live_with_signals
):
    live_listings = live_with_signals.items()
    assert_common_columns_match(
        result, {key: row for key, row in live_listings if row["historical_price"] > 0}
    )
    assert_valid_forest_predictions(result, "recommended_price", sales)
    for row in result:
        assert row["price_difference"] == row["recommended_price"] - row["buyout_price"]
        assert row["is_offer"] == (row["price_difference"] >= 1)


@parametrize_on_both_datasets("best_stack_offers")
def test_stack_offers_multiply_recommended_price_by_quantity(result, result_of):
    stack_margins = {
        row["auction_id"]: row["recommended_price"] * row["quantity"]
        - row["buyout_price"]
        for row in result_of("best_offers").to_pylist()
    }
    expected = {key: margin for key, margin in stack_margins.items() if margin >= 1}
    assert (
        {row["auction_id"]: row["price_difference"] for row in result} == expected != {}
    )


@of("backtest_price_model")
def test_backtest_evaluates_last_matured_day(result, exact):
    test_start = datetime(2024, 1, 7, 13)
    test_rows = [
        row
        for row in exact("point_in_time_features")
        if row["first_seen"] >= test_start
    ]
    errors = {row["predictor"]: row["mae"] for row in result}
    assert {row["test_rows"] for row in result} == {len(test_rows)}
    for signal in PRICE_SIGNAL_COLUMNS:
        assert errors.pop(signal) == pytest.approx(
            mean_absolute_error(test_rows, [r[signal] for r in test_rows])
        )
    assert errors.keys() == {"standard_model", "point_in_time_model"}


@parametrize_on_both_datasets(
    "quote_prices", "quote_from_stored_signals", "stream_quotes"
)
def test_every_request_is_quoted_from_its_signals(
    result, result_of, name, data_dir, sales
):
    expected_signals = run_sql(data_dir, sql.build_statement("request_signals"))
    assert_same_table(
        result_of(name).select(expected_signals.schema.names), expected_signals
    )
    priced_rows = [row for row in result if row["quantity"] is not None]
    assert priced_rows == [
        row for row in result if row["recommended_unit_price"] is not None
    ]
    assert_valid_forest_predictions(priced_rows, "recommended_unit_price", sales)
    for row in priced_rows:
        assert (
            row["recommended_price"] == row["recommended_unit_price"] * row["quantity"]
        )


@parametrize_on_both_datasets("quote_from_stored_signals")
def test_stored_signals_produce_identical_quotes(result_of, name):
    assert_same_table(result_of(name), result_of("quote_prices"))


@parametrize_on_both_datasets("quote_prices", "category_price_model")
def test_quote_models_beat_median_baseline_on_training_rows(
    spark, name, data_dir, sales
):
    features = STANDARD_FEATURES if name == "quote_prices" else FEATURES_WITH_CATEGORIES
    live_df = common.load_live_market(spark, data_dir)
    model = common.build_appraiser(
        spark, data_dir, common.RULES_AT_EXPORT, live_df, features=features
    ).model
    training_df = training_features(
        common.load_cohort(spark, data_dir, common.RULES_AT_EXPORT), features.attributes
    )
    mae_df = score(training_df, model).selectExpr(
        "avg(abs(predicted_unit_price - unit_price))"
    )
    assert mae_df.first()[0] < median_baseline_error(sales)


@parametrize_on_both_datasets("quote_csv_batch")
def test_every_valid_csv_line_is_quoted(result, exact, sales):
    def count_requests(rows):
        return Counter(
            (row["file_name"], row["item_id"], row["quantity"]) for row in rows
        )

    assert count_requests(result) == count_requests(
        row for row in exact("read_quote_requests") if row["is_valid"]
    )
    signals_by_item = defaultdict(dict)
    for row in (*exact("historical_prices"), *exact("live_competition")):
        signals_by_item[row["item_id"]] |= row
    for row in result:
        assert all(
            row[name] == (signals_by_item[row["item_id"]].get(name) or 0)
            for name in PRICE_SIGNAL_COLUMNS
        )
    assert_valid_forest_predictions(result, "recommended_unit_price", sales)
