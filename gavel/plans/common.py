"""Default as-of times and shared inputs for the named queries."""

from datetime import datetime

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from gavel.jobs.pricing import Appraiser
from gavel.models.encoding import STANDARD_FEATURES, FeatureSpec
from gavel.operators import polls
from gavel.operators.history import Market, build_market_cohort, count_sightings
from gavel.rules import SaleRules
from gavel.runtime import create_scratch_folder
from gavel.sources import landing
from gavel.sources.dataset import Dataset
from gavel.sources.store import MarketStore

# Queries never use the system clock. The as-of time defaults to when the market tables were
# exported or, for queries that load the feed first, to the end of the week the feed covers.
RULES_AT_EXPORT = SaleRules(as_of=datetime(2024, 1, 10, 12, 10))
RULES_AFTER_FEED = SaleRules(as_of=datetime(2024, 1, 17, 12, 10))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table by name."""
    return Dataset(spark, data_dir).read(name)


def files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named archive of landed files from the dataset."""
    return landing.read_files(spark, Dataset(spark, data_dir).path(name))


def market(spark: SparkSession, data_dir: str) -> Market:
    """Read the listings, sightings and item catalog from the store or dataset at ``data_dir``."""
    store = MarketStore(spark, data_dir)
    return store.market() if store.exists() else Dataset(spark, data_dir).market()


def load_cohort(spark: SparkSession, data_dir: str, rules: SaleRules) -> DataFrame:
    """Build the dataset's labelled cohort."""
    return build_market_cohort(market(spark, data_dir), rules)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's raw poll rows."""
    return table(spark, data_dir, "auction_feed")


def newest_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the feed's latest poll."""
    return landing.read_latest_poll(
        spark, Dataset(spark, data_dir).path("auction_feed")
    )


def load_live_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyable listings from the feed's latest poll."""
    return polls.get_buyable_listings(newest_poll(spark, data_dir))


def create_empty_store(spark: SparkSession) -> MarketStore:
    """Create an empty store in a scratch folder."""
    return MarketStore(spark, create_scratch_folder(spark)).create()


def create_dataset_store(spark: SparkSession, data_dir: str) -> MarketStore:
    """Create a store in a scratch folder, seeded with the dataset's market tables."""
    return MarketStore(spark, create_scratch_folder(spark)).adopt(
        Dataset(spark, data_dir)
    )


def read_stored_listings(store: MarketStore) -> DataFrame:
    """Read all listings in a store with their sighting counts."""
    counts_df = count_sightings(store.sightings.read()).select(
        "auction_id", "times_seen"
    )
    return (
        store.listings.read()
        .join(counts_df, "auction_id", "left")
        .fillna(0, "times_seen")
    )


def build_appraiser(
    spark: SparkSession,
    data_dir: str,
    rules: SaleRules,
    live_listings_df: DataFrame,
    model_folder: str | None = None,
    regressor: Estimator | None = None,
    features: FeatureSpec = STANDARD_FEATURES,
) -> Appraiser:
    """Build an appraiser from the dataset's price signals and a model.

    Loads the model from ``model_folder`` if given; otherwise trains and saves a new one.
    """
    market_tables = market(spark, data_dir)
    if model_folder:
        return Appraiser.load(model_folder, market_tables, live_listings_df, rules)
    return Appraiser.train(
        create_scratch_folder(spark),
        market_tables,
        live_listings_df,
        rules,
        regressor,
        features,
    )
