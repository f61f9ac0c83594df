"""Point-in-time backtesting of price predictions.

Cross-validation overestimates a price model's accuracy because of target leakage: every training
signal includes the listing's own price. A backtest trains on earlier sales and evaluates on later
ones, using only the signals that were available before they were listed.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from gavel.functions import times
from gavel.jobs.training import materialize_cohort, build_training_set
from gavel.models.encoding import LABEL_COLUMN, prepare_training
from gavel.models.price_model import fit_model, score
from gavel.operators.hindsight import point_in_time_features
from gavel.operators.history import Market, has_matured
from gavel.operators.signals import PRICE_SIGNAL_COLUMNS
from gavel.rules import SaleRules
from gavel.runtime import materialize, run_concurrently

TEST_PERIOD = timedelta(days=1)


def backtest(
    market: Market,
    rules: SaleRules,
    regressor: Estimator,
    test_period: timedelta = TEST_PERIOD,
) -> DataFrame:
    """Compute the mean absolute error of five predictors over the last matured ``test_period``.

    ``standard_model`` is fitted on the standard training set, and ``point_in_time_model`` on
    point-in-time features like those of the test set. Both use only sales that had matured by the
    start of the period. The other three predictors are baselines that each use one price signal.
    """
    cutoff_rules = replace(rules, as_of=rules.matured_before - test_period)
    sales_df = materialize(point_in_time_features(market, rules))
    train_df = sales_df.where(has_matured(cutoff_rules))
    cohort = materialize_cohort(market, cutoff_rules)
    fit_tasks = {
        "standard_model": lambda: fit_model(build_training_set(cohort), regressor),
        "point_in_time_model": lambda: fit_model(prepare_training(train_df), regressor),
    }
    test_df = sales_df.where(col("first_seen") >= times.lit_ntz(cutoff_rules.as_of))
    for name, model in zip(
        fit_tasks, run_concurrently(sales_df.sparkSession, *fit_tasks.values())
    ):
        test_df = score(test_df, model).selectExpr(
            *test_df.columns, f"predicted_unit_price AS {name}"
        )
    return (
        test_df.unpivot(
            LABEL_COLUMN, [*fit_tasks, *PRICE_SIGNAL_COLUMNS], "predictor", "quote"
        )
        .groupBy("predictor")
        .agg(
            count("*").alias("test_rows"),
            expr(f"avg(abs(quote - {LABEL_COLUMN})) AS mae"),
        )
    )
