"""Batch inference with a saved model: price quotes and reports of underpriced live listings."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gavel import schemas
from gavel.jobs import training
from gavel.models import regressors
from gavel.models.encoding import STANDARD_FEATURES, FeatureSpec
from gavel.models.price_model import load_features, load_model, score
from gavel.operators import offers, requests, signals
from gavel.operators.history import Market, build_market_cohort
from gavel.rules import MIN_MARGIN, SaleRules
from gavel.runtime import materialize, run_concurrently, create_small_df
from gavel.sources.csv_reports import write_report
from gavel.sources.specs import HISTORICAL_PRICES, LIVE_MARKET, REJECTED_REQUESTS
from gavel.sources.store import MarketStore
from gavel.sources.table import Table

_QUOTE_COLUMN_RENAMES = {
    "predicted_unit_price": "recommended_unit_price",
    "predicted_stack_price": "recommended_price",
}


def compute_market_signals(
    market: Market, live_listings: DataFrame, rules: SaleRules
) -> DataFrame:
    """Return each item's attributes and price signals, given a market and its live listings."""
    prices = signals.historical_prices(build_market_cohort(market, rules))
    return signals.item_signals(prices, live_listings, market.item_catalog)


@dataclass(frozen=True)
class Appraiser:
    """Scores rows with a price model and item signals that are prepared once and reused."""

    item_signals: DataFrame
    model: Transformer

    @classmethod
    def load(
        cls, model_dir: str, market: Market, live_listings: DataFrame, rules: SaleRules
    ) -> Self:
        """Load a saved model and compute item signals from ``market`` and ``live_listings``."""
        prices = signals.historical_prices(build_market_cohort(market, rules))
        return cls._with_saved_model(
            model_dir, prices, live_listings, market.item_catalog
        )

    @classmethod
    def from_store(
        cls, model_dir: str, store: MarketStore, item_id: int | None = None
    ) -> Self:
        """Load a saved model and the stored price and live-market tables, optionally for one item.

        Listings and sightings are not read, so results are only as fresh as those two tables.
        """
        tables = [
            Table(store.folder, spec) for spec in (HISTORICAL_PRICES, LIVE_MARKET)
        ]
        if missing := [table.spec.name for table in tables if not table.exists()]:
            raise FileNotFoundError(
                f"The store lacks {' and '.join(missing)}; refresh its tables."
            )
        inputs = [table.read() for table in (*tables, store.item_catalog)]
        if item_id is not None:
            inputs = [df.where(col("item_id") == item_id) for df in inputs]
        return cls._with_saved_model(model_dir, *inputs)

    @classmethod
    def train(
        cls,
        model_dir: str,
        market: Market,
        live_listings: DataFrame,
        rules: SaleRules,
        regressor: Estimator | None = None,
        features: FeatureSpec = STANDARD_FEATURES,
    ) -> Self:
        """Fit, save and reload a model, by default a random forest.

        The training set and the item signals share the same historical prices.
        """
        cohort = training.materialize_cohort(market, rules, features)
        prices = materialize(signals.historical_prices(cohort))

        def train_and_load_model() -> Transformer:
            estimator = regressor or regressors.random_forest(regressors.QUOTING_FOREST)
            training_set = training.build_training_set(cohort, features, prices)
            training.train_model(training_set, estimator, model_dir)
            return load_model(live_listings.sparkSession, model_dir)

        def compute_item_signals() -> DataFrame:
            return signals.item_signals(
                prices, live_listings, market.item_catalog, features.attributes
            )

        return cls(
            *run_concurrently(
                live_listings.sparkSession, compute_item_signals, train_and_load_model
            )
        )

    @classmethod
    def _with_saved_model(
        cls,
        model_dir: str,
        prices: DataFrame,
        live_listings: DataFrame,
        item_catalog: DataFrame,
    ) -> Self:
        spark = live_listings.sparkSession
        attributes = load_features(spark, model_dir).attributes
        signals_and_model = run_concurrently(
            spark,
            lambda: signals.item_signals(
                prices, live_listings, item_catalog, attributes
            ),
            lambda: load_model(spark, model_dir),
        )
        return cls(*signals_and_model)

    def appraise(self, df: DataFrame) -> DataFrame:
        """Add signals and predicted prices to rows that have an ``item_id`` and a ``quantity``."""
        return score(signals.attach_signals(df, self.item_signals), self.model)

    def quote(self, price_requests: DataFrame) -> DataFrame:
        """Recommend a unit and a stack price per request. Unknown items' signals default to 0."""
        return self.appraise(price_requests).withColumnsRenamed(_QUOTE_COLUMN_RENAMES)

    def quote_one(self, item_id: int, quantity: int) -> DataFrame:
        """Return the quote for a single item and quantity."""
        spark = self.item_signals.sparkSession
        return self.quote(
            create_small_df(spark, [(item_id, quantity)], schemas.REQUEST_LINE)
        )


def read_requests(store: MarketStore, files: DataFrame) -> DataFrame:
    """Parse uploaded request files and quarantine the raw text of invalid lines."""
    lines = materialize(requests.parse_request_files(files))
    store.table(REJECTED_REQUESTS).insert_absent(requests.get_rejected_lines(lines))
    return lines


def report_file_quotes(
    appraiser: Appraiser, store: MarketStore, files: DataFrame, report_dir: str
) -> DataFrame:
    """Quote a unit price for each valid line of uploaded files, and overwrite the CSV report."""
    quotes = appraiser.quote(requests.get_valid_requests(read_requests(store, files)))
    return _publish_report(quotes.drop("recommended_price"), report_dir)


def report_best_offers(
    appraiser: Appraiser,
    live_listings: DataFrame,
    report_dir: str,
    min_margin: float = MIN_MARGIN,
    per_stack: bool = False,
) -> DataFrame:
    """Rate the live listings of items with sales history, writing only offers to the CSV report."""
    rated = materialize(
        offers.rate_offers(appraiser.appraise(live_listings), min_margin, per_stack)
    )
    write_report(rated.where("is_offer"), report_dir)
    return rated


def report_underpriced(
    live_listings: DataFrame, item_catalog: DataFrame, report_dir: str
) -> DataFrame:
    """Find live listings priced below the vendor price, and overwrite the CSV report with them."""
    underpriced = offers.find_underpriced_listings(
        live_listings, item_catalog
    ).selectExpr(
        "auction_id", "name", "unit_price", "sell_price", "true AS underpriced"
    )
    return _publish_report(underpriced, report_dir)


def _publish_report(df: DataFrame, report_dir: str) -> DataFrame:
    df = materialize(df)
    write_report(df, report_dir)
    return df
