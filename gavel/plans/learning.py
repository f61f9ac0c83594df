"""Queries that prepare training data, and fit, validate and tune price models."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gavel.jobs.backtest import backtest
from gavel.jobs.training import (
    build_search_report,
    materialize_cohort,
    train_on_best_features,
    train_tuned_forest,
    build_training_set,
)
from gavel.models import regressors, selection
from gavel.models.encoding import (
    LABEL_COLUMN,
    NUMERIC_FEATURES,
    FEATURES_WITH_CATEGORIES,
    TrainingSet,
    fit_encoder,
)
from gavel.models.price_model import (
    fit_model,
    load_model,
    rank_feature_importances,
    score,
)
from gavel.models.regressors import DEFAULT_SEED
from gavel.models.selection import COMPARISON_SAMPLE_SIZE
from gavel.models.validation import Folds, mean_error
from gavel.operators import hindsight, signals
from gavel.operators.history import filter_priced_sales
from gavel.operators.selection import take_lowest_with_sketch
from gavel.plans import common
from gavel.plans.common import RULES_AT_EXPORT
from gavel.rules import SaleRules
from gavel.runtime import (
    cached,
    materialize,
    run_concurrently,
    create_scratch_folder,
    create_small_df,
)
from gavel.schemas import DOUBLE, INT, LONG, STRING, make_schema

_ITEM_FEATURES = ("level", "required_level", "sell_price")
FEATURE_LISTS = {
    "history": ("quantity", "historical_price"),
    "competition": ("quantity", "median_competitor_price", "lowest_competitor_price"),
    "standard": NUMERIC_FEATURES,
    "item": ("quantity", *_ITEM_FEATURES),
    "all": (*NUMERIC_FEATURES, *_ITEM_FEATURES),
}

_LINEAR_FIT_SCHEMA = make_schema(
    training_rows=LONG,
    intercept=DOUBLE,
    quantity_weight=DOUBLE,
    historical_weight=DOUBLE,
    median_competitor_weight=DOUBLE,
    lowest_competitor_weight=DOUBLE,
    mae=DOUBLE,
    rmse=DOUBLE,
)
_FOLD_ERRORS_SCHEMA = make_schema(
    fold=INT, training_rows=LONG, test_rows=LONG, mae=DOUBLE, mean_mae=DOUBLE
)
_FOREST_SCORES_SCHEMA = make_schema(
    auction_id=LONG, unit_price=DOUBLE, predicted_unit_price=DOUBLE
)
_BOOSTED_SCORES_SCHEMA = make_schema(
    auction_id=LONG,
    fold=INT,
    unit_price=DOUBLE,
    predicted_unit_price=DOUBLE,
    held_out_prediction=DOUBLE,
)
_COMPARISON_SCHEMA = make_schema(
    model=STRING,
    scope=STRING,
    row_count=LONG,
    folds=INT,
    mae=DOUBLE,
    baseline_mae=DOUBLE,
)
_IMPORTANCES_SCHEMA = make_schema(
    model=STRING, feature=STRING, importance=DOUBLE, place=INT
)


def training_features(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Build the training table: one row per sale with quantity, three price signals and unit price."""
    return signals.training_features(
        materialize_cohort(common.market(spark, data_dir), rules)
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Build features for each sale using only price signals available before it was listed."""
    return hindsight.point_in_time_features(common.market(spark, data_dir), rules)


def training_sample(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    size: int = COMPARISON_SAMPLE_SIZE,
) -> DataFrame:
    """Return the deterministic sample of training rows used to compare model families."""
    return take_lowest_with_sketch(
        materialize(training_features(spark, data_dir, rules)), "auction_id", size
    )


def encode_features(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Encode price requests as feature vectors, with one-hot encoding fitted on the training rows.

    Feature names are stored in the metadata of the ``features`` column.
    """
    market = common.market(spark, data_dir)
    live_df = common.load_live_market(spark, data_dir)
    cohort_df = materialize_cohort(market, rules, FEATURES_WITH_CATEGORIES)
    encoder = fit_encoder(filter_priced_sales(cohort_df), FEATURES_WITH_CATEGORIES)
    item_signals_df = signals.item_signals(
        signals.historical_prices(cohort_df), live_df, market.item_catalog
    )
    requests_df = common.table(spark, data_dir, "quote_requests").where(
        "quantity IS NOT NULL"
    )
    requests_df = signals.attach_signals(requests_df, item_signals_df)
    metadata = {"feature_names": list(encoder.feature_names)}
    features = vector_to_array(col("features")).alias("features", metadata=metadata)
    return encoder.pipeline.transform(requests_df).select("request_id", features)


def fit_linear(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Fit the linear regression price model and return its coefficients and training error."""
    training_set = _load_training_set(spark, data_dir, rules)
    fit_stats = [None] * (len(_LINEAR_FIT_SCHEMA) - 1)
    if training_set.size:
        model = regressors.build_linear_regression().fit(training_set.rows)
        errors = model.summary.meanAbsoluteError, model.summary.rootMeanSquaredError
        fit_stats = [model.intercept, *model.coefficients.toArray(), *errors]
    return create_small_df(spark, [(training_set.size, *fit_stats)], _LINEAR_FIT_SCHEMA)


def cross_validate_linear(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Cross-validate the linear regression price model and return the test MAE for each fold."""
    folds = Folds(
        _load_training_set(spark, data_dir, rules), selection.NUM_LINEAR_FOLDS
    )
    (fold_errors,) = folds.errors([regressors.build_linear_regression()])
    mean_mae = mean_error(fold.test_mae for fold in fold_errors)
    rows = (
        (fold.fold, fold.training_rows, fold.test_rows, fold.test_mae, mean_mae)
        for fold in fold_errors
    )
    return create_small_df(spark, rows, _FOLD_ERRORS_SCHEMA)


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a 100-tree random forest and return its in-sample predictions."""
    training_set = _load_training_set(spark, data_dir, rules)
    if not training_set.size:
        return create_small_df(spark, [], _FOREST_SCORES_SCHEMA)
    model = fit_model(training_set, regressors.random_forest(seed=seed))
    return score(training_set.rows, model).select(_FOREST_SCORES_SCHEMA.names)


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit boosted trees and return in-sample and out-of-fold predictions for each training row."""
    training_set = _load_training_set(spark, data_dir, rules)
    if not training_set.size:
        return create_small_df(spark, [], _BOOSTED_SCORES_SCHEMA)
    folds = Folds(training_set, selection.NUM_FOLDS)
    with cached(training_set.rows):
        model, held_out_df = run_concurrently(
            spark,
            lambda: fit_model(training_set, regressors.boosted_trees(seed)),
            lambda: folds.held_out_predictions(regressors.boosted_trees(seed)),
        )
    return score(held_out_df, model).select(_BOOSTED_SCORES_SCHEMA.names)


def compare_models(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate three model families on a sample, and boosted trees on all rows."""
    training_set = _load_training_set(spark, data_dir, rules)
    results = selection.compare_families(
        training_set, selection.get_default_families(seed)
    )
    return create_small_df(spark, results, _COMPARISON_SCHEMA)


def choose_price_features(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    feature_lists: Mapping[str, Sequence[str]] = FEATURE_LISTS,
    model_folder: str | None = None,
) -> DataFrame:
    """Return the cross-validated linear regression error per feature list and save the best model."""
    output_folder = model_folder or create_scratch_folder(spark)
    return train_on_best_features(
        common.market(spark, data_dir), rules, feature_lists, output_folder
    )


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return test and training errors for 18 random forest configurations, flagging the best."""
    candidates = selection.search_forests(
        _load_training_set(spark, data_dir, rules), seed=seed
    )
    return build_search_report(spark, candidates)


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank feature importances for the boosted trees and the tuned random forest."""
    training_set = _load_training_set(spark, data_dir, rules)

    def fit_tuned_forest():
        best_candidate = selection.search_forests(training_set, seed=seed)[0]
        return fit_model(
            training_set, regressors.random_forest(best_candidate.settings, seed)
        )

    models = run_concurrently(
        spark,
        lambda: fit_model(training_set, regressors.boosted_trees(seed)),
        fit_tuned_forest,
    )
    rows = (
        (name, feature, importance, rank)
        for name, model in zip(("boosted_trees", "tuned_forest"), models)
        for rank, (feature, importance) in enumerate(
            rank_feature_importances(model, training_set), 1
        )
    )
    return create_small_df(spark, rows, _IMPORTANCES_SCHEMA)


def train_price_model(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    seed: int = DEFAULT_SEED,
    model_folder: str | None = None,
) -> DataFrame:
    """Tune a random forest, save and reload the best model, and score the training rows with it."""
    training_set = _load_training_set(spark, data_dir, rules)
    model_folder = model_folder or create_scratch_folder(spark)
    best_params = train_tuned_forest(training_set, model_folder, seed)[0].settings
    return score(training_set.rows, load_model(spark, model_folder)).select(
        "auction_id",
        LABEL_COLUMN,
        "predicted_unit_price",
        lit(best_params.trees).alias("trees"),
        lit(best_params.features_per_split).alias("features_per_split"),
        lit(best_params.bootstrap).alias("bootstrap"),
    )


def backtest_price_model(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest the random forest used for quotes, and each single-signal baseline, on recent sales."""
    forest = regressors.random_forest(regressors.QUOTING_FOREST, seed)
    return backtest(common.market(spark, data_dir), rules, forest)


def _load_training_set(
    spark: SparkSession, data_dir: str, rules: SaleRules
) -> TrainingSet:
    return build_training_set(materialize_cohort(common.market(spark, data_dir), rules))
