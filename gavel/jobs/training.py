"""Train price models from a market's tables and save them for scoring."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from gavel.functions import times
from gavel.models import regressors, selection
from gavel.models.encoding import (
    STANDARD_FEATURES,
    FeatureSpec,
    TrainingSet,
    prepare_training,
)
from gavel.models.price_model import fit_model, save_model
from gavel.models.regressors import DEFAULT_SEED, ForestSettings
from gavel.models.selection import FOREST_GRID, ForestCandidate
from gavel.operators import signals
from gavel.operators.history import Market, build_market_cohort
from gavel.operators.items import with_vendor_price
from gavel.rules import SaleRules
from gavel.runtime import materialize, create_small_df
from gavel.schemas import BOOLEAN, DOUBLE, HISTORY, INT, LONG, STRING, make_schema
from gavel.sources.csv_reports import write_report

SEARCH_REPORT_SCHEMA = make_schema(
    bootstrap=BOOLEAN,
    trees=INT,
    features_per_split=INT,
    test_mae=DOUBLE,
    train_mae=DOUBLE,
    is_best=BOOLEAN,
)
FEATURE_REPORT_SCHEMA = make_schema(
    feature_list=STRING,
    feature_count=INT,
    training_rows=LONG,
    mae=DOUBLE,
    is_best=BOOLEAN,
)
NUMERIC_FEATURE_CANDIDATES = (
    *(
        f.name
        for f in HISTORY
        if isinstance(f.dataType, NumericType) and f.name != "auction_id"
    ),
    "sell_price",
    *signals.PRICE_SIGNAL_COLUMNS,
)


def materialize_cohort(
    market: Market, rules: SaleRules, features: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Materialize the cohort's prices and features so the sightings table is scanned only once."""
    if unknown := [
        name for name in features.numeric if name not in NUMERIC_FEATURE_CANDIDATES
    ]:
        raise ValueError(
            f"{', '.join(unknown)}: not one of {', '.join(NUMERIC_FEATURE_CANDIDATES)}."
        )
    required_columns = (
        "auction_id",
        "item_id",
        "first_seen",
        "quantity",
        "sold",
        "unit_price",
    )
    cohort = with_vendor_price(build_market_cohort(market, rules))
    cohort = cohort.select("*", *times.date_parts("first_seen"))
    return materialize(
        cohort.select(*dict.fromkeys([*required_columns, *features.attributes]))
    )


def build_training_set(
    cohort: DataFrame,
    features: FeatureSpec = STANDARD_FEATURES,
    prices: DataFrame | None = None,
) -> TrainingSet:
    """Encode a materialized cohort's priced sales. Pass its historical ``prices`` to reuse them."""
    features_df = signals.training_features(cohort, features.attributes, prices)
    return prepare_training(features_df, features)


def train_model(
    training_set: TrainingSet, regressor: Estimator, model_dir: str
) -> None:
    """Fit a regressor on the full training set, and save it with its encoder and feature names."""
    model = fit_model(training_set, regressor)
    save_model(
        training_set.rows.sparkSession, model, model_dir, training_set.encoder.inputs
    )


def train_on_best_features(
    market: Market,
    rules: SaleRules,
    feature_lists: Mapping[str, Sequence[str]],
    model_dir: str,
) -> DataFrame:
    """Report the linear regression MAE for each named feature list, and save the best model.

    Ties go to the name that sorts first. If the sales span fewer than two folds, the errors are
    null and no model is saved.
    """
    feature_specs = {
        name: FeatureSpec(tuple(columns)) for name, columns in feature_lists.items()
    }
    all_features = FeatureSpec(
        sorted({name for columns in feature_lists.values() for name in columns})
    )
    training_set = build_training_set(
        materialize_cohort(market, rules, all_features), all_features
    )
    mae_by_name = selection.compare_features(training_set, feature_specs)
    scores = [(mae, name) for name, mae in mae_by_name.items() if mae is not None]
    _, best_name = min(scores, default=(None, None))
    if best_name is not None:
        train_model(
            training_set.encoded_as(feature_specs[best_name]),
            regressors.build_linear_regression(),
            model_dir,
        )
    rows = (
        (name, len(columns), training_set.size, mae_by_name[name], name == best_name)
        for name, columns in feature_lists.items()
    )
    return create_small_df(training_set.rows.sparkSession, rows, FEATURE_REPORT_SCHEMA)


def train_tuned_forest(
    training_set: TrainingSet,
    model_dir: str,
    seed: int = DEFAULT_SEED,
    grid: Sequence[ForestSettings] = FOREST_GRID,
) -> list[ForestCandidate]:
    """Grid-search random forest hyperparameters, then refit and save the best model.

    Returns the candidates, best first, and writes their errors as CSV to ``<model_dir>/search``.
    """
    candidates = selection.search_forests(training_set, grid, seed)
    write_report(
        build_search_report(training_set.rows.sparkSession, candidates),
        f"{model_dir}/search",
    )
    train_model(
        training_set, regressors.random_forest(candidates[0].settings, seed), model_dir
    )
    return candidates


def build_search_report(
    spark: SparkSession, candidates: Sequence[ForestCandidate]
) -> DataFrame:
    """Convert ranked candidates to a DataFrame, flagging the first as the best."""
    rows = (
        (*candidate.settings, candidate.test_mae, candidate.train_mae, rank == 0)
        for rank, candidate in enumerate(candidates)
    )
    return create_small_df(spark, rows, SEARCH_REPORT_SCHEMA)
