"""Queries for sellers and buyers: price quotes and bargains on the live market.

Queries that need a model load it from ``model_folder``. If none is given, they first train a model
on the dataset and save it to a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from gavel.jobs import advice, pricing, refresh, training
from gavel.models import regressors
from gavel.models.encoding import ITEM_CATEGORIES, FEATURES_WITH_CATEGORIES
from gavel.operators import offers
from gavel.operators.signals import PRICE_SIGNAL_COLUMNS
from gavel.plans import common, prices
from gavel.plans.common import RULES_AFTER_FEED, RULES_AT_EXPORT
from gavel.rules import MIN_MARGIN, SaleRules
from gavel.runtime import run_concurrently, create_scratch_folder
from gavel.sources.dataset import Dataset
from gavel.streaming.views import update_live_market


def read_quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded request files into typed rows, flagging malformed lines."""
    files_df = common.files(spark, data_dir, "request_files")
    requests_df = pricing.read_requests(common.create_empty_store(spark), files_df)
    return requests_df.select("file_name", "item_id", "quantity", "is_valid")


def quote_prices(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    model_folder: str | None = None,
) -> DataFrame:
    """Return a recommended unit and stack price for each request."""
    requests_df = common.table(spark, data_dir, "quote_requests").drop("requested_at")
    live_df = common.load_live_market(spark, data_dir)
    return common.build_appraiser(spark, data_dir, rules, live_df, model_folder).quote(
        requests_df
    )


def quote_from_stored_signals(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    model_folder: str | None = None,
) -> DataFrame:
    """Populate a store's price and live-market tables, then quote each request from them."""
    store = common.create_dataset_store(spark, data_dir)
    model_path = model_folder or create_scratch_folder(spark)

    def prepare_prices_and_model() -> None:
        cohort = training.materialize_cohort(store.market(), rules)
        prices_df = refresh.store_historical_prices(store, cohort)
        if not model_folder:
            forest = regressors.random_forest(regressors.QUOTING_FOREST)
            training.train_model(
                training.build_training_set(cohort, prices=prices_df),
                forest,
                model_path,
            )

    run_concurrently(
        spark,
        prepare_prices_and_model,
        lambda: update_live_market(store, common.newest_poll(spark, data_dir)),
    )
    requests_df = common.table(spark, data_dir, "quote_requests").drop("requested_at")
    return pricing.Appraiser.from_store(model_path, store).quote(requests_df)


def quote_csv_batch(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    model_folder: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Return a recommended unit price for each valid uploaded line and write a CSV report."""
    return pricing.report_file_quotes(
        common.build_appraiser(
            spark,
            data_dir,
            rules,
            common.load_live_market(spark, data_dir),
            model_folder,
        ),
        common.create_empty_store(spark),
        common.files(spark, data_dir, "request_files"),
        report or create_scratch_folder(spark),
    )


def score_live_market(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Predict prices for every live listing with a saved linear regression model."""
    live_df = common.load_live_market(spark, data_dir)
    appraiser = common.build_appraiser(
        spark, data_dir, rules, live_df, regressor=regressors.build_linear_regression()
    )
    return appraiser.appraise(live_df).select(
        "auction_id",
        "item_id",
        "quantity",
        *PRICE_SIGNAL_COLUMNS,
        "predicted_unit_price",
        "predicted_stack_price",
    )


def category_price_model(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Score live listings with a saved random forest whose features include quality and class."""
    live_df = common.load_live_market(spark, data_dir)
    appraiser = common.build_appraiser(
        spark, data_dir, rules, live_df, features=FEATURES_WITH_CATEGORIES
    )
    return appraiser.appraise(live_df).select(
        "auction_id", "item_id", "quantity", *ITEM_CATEGORIES, "predicted_unit_price"
    )


def best_offers(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    min_margin: float = MIN_MARGIN,
    model_folder: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Compare live listings with their predicted price and report those ``min_margin`` below it."""
    live_df = common.load_live_market(spark, data_dir)
    appraiser = common.build_appraiser(spark, data_dir, rules, live_df, model_folder)
    return pricing.report_best_offers(
        appraiser, live_df, report or create_scratch_folder(spark), min_margin
    )


def best_stack_offers(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    min_margin: float = MIN_MARGIN,
    model_folder: str | None = None,
) -> DataFrame:
    """Return the live stacks that cost ``min_margin`` less than their predicted stack price."""
    live_df = common.load_live_market(spark, data_dir)
    appraiser = common.build_appraiser(spark, data_dir, rules, live_df, model_folder)
    scored_df = appraiser.appraise(live_df)
    return (
        offers.rate_offers(scored_df, min_margin, per_stack=True)
        .where("is_offer")
        .drop("is_offer")
    )


def stack_offers(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Find live stacks that cost less than the historical price of their units, without a model."""
    prices_df = prices.historical_prices(spark, data_dir, rules)
    return offers.stack_offers(
        common.load_live_market(spark, data_dir), prices_df, min_margin
    )


def underpriced_listings(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Return live listings that cost less per unit than a vendor pays and write a CSV report."""
    item_catalog_df = common.market(spark, data_dir).item_catalog
    live_df = common.load_live_market(spark, data_dir)
    return pricing.report_underpriced(
        live_df, item_catalog_df, report or create_scratch_folder(spark)
    )


def bargains_per_poll(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AT_EXPORT,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Summarise the results of both bargain searches for every poll in the feed."""
    return offers.bargains_per_poll(
        common.feed(spark, data_dir),
        prices.historical_prices(spark, data_dir, rules),
        common.market(spark, data_dir),
        min_margin,
    )


def load_retrain_and_report(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules = RULES_AFTER_FEED,
    reports: str | None = None,
) -> DataFrame:
    """Load all pending input, retrain the model and return advice for each live listing."""
    return advice.refresh_advice(
        common.create_dataset_store(spark, data_dir),
        advice.PendingInput.of(Dataset(spark, data_dir)),
        rules,
        create_scratch_folder(spark),
        reports or create_scratch_folder(spark),
    )
