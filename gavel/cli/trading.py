"""Subcommands that train a price model, quote prices and search for bargains."""

from argparse import ArgumentTypeError, Namespace

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas
from gavel.cli import options
from gavel.cli.options import (
    LIVE_SOURCE_OPTIONS,
    MODEL_OPTION,
    REPORT_OPTION,
    SALE_RULE_OPTIONS,
    STORE_OPTION,
    option,
)
from gavel.jobs import advice, pricing, training
from gavel.jobs.pricing import Appraiser
from gavel.models import regressors
from gavel.models.encoding import (
    ITEM_CATEGORIES,
    MAX_CATEGORIES,
    NUMERIC_FEATURES,
    FeatureSpec,
)
from gavel.operators import requests
from gavel.rules import MIN_MARGIN
from gavel.sources import landing
from gavel.sources.dataset import Dataset
from gavel.sources.store import MarketStore

commands = options.CommandGroup()

REPORT_FOLDER_OPTION = option("report", "folder of the CSV report to replace")

UNTUNED_MODELS = {
    "forest": lambda seed: regressors.random_forest(seed=seed),
    "boosted": regressors.boosted_trees,
    "linear": lambda seed: regressors.build_linear_regression(),
}


def feature_names(text: str) -> list[str]:
    """Parse and validate a comma-separated list of numeric feature names."""
    names = text.split(",")
    if not set(names) <= set(training.NUMERIC_FEATURE_CANDIDATES):
        raise ArgumentTypeError(
            f"choose among {', '.join(training.NUMERIC_FEATURE_CANDIDATES)}"
        )
    return names


def named_features(text: str) -> tuple[str, list[str]]:
    """Parse a named feature set of the form ``name=feature,feature``."""
    name, _, features = text.partition("=")
    return name, feature_names(features)


@commands.declare(
    STORE_OPTION,
    MODEL_OPTION,
    *SALE_RULE_OPTIONS,
    option("--seed", "random seed", type=int, default=regressors.DEFAULT_SEED),
    option(
        "--untuned",
        "fit this model instead of searching forests",
        choices=UNTUNED_MODELS,
    ),
    option(
        "--categories", "also learn from item quality and class", action="store_true"
    ),
    option(
        "--max-categories",
        "most values that those may have",
        type=int,
        default=MAX_CATEGORIES,
    ),
    option("--features", "numeric features, with commas", type=feature_names),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Search forest settings on the store's sales, and save the best model."""
    store, rules = options.get_store_and_rules(spark, args)
    categorical_features = ITEM_CATEGORIES if args.categories else ()
    feature_spec = FeatureSpec(
        args.features or NUMERIC_FEATURES, categorical_features, args.max_categories
    )
    training_set = training.build_training_set(
        training.materialize_cohort(store.market(), rules, feature_spec), feature_spec
    )
    if args.untuned:
        training.train_model(
            training_set, UNTUNED_MODELS[args.untuned](args.seed), args.model
        )
    else:
        candidates = training.train_tuned_forest(training_set, args.model, args.seed)
        options.output(training.build_search_report(spark, candidates))


@commands.declare(
    STORE_OPTION,
    MODEL_OPTION,
    option(
        "lists",
        "lists of the form name=feature,feature",
        type=named_features,
        nargs="+",
    ),
    *SALE_RULE_OPTIONS,
    REPORT_OPTION,
)
def choose_features(spark: SparkSession, args: Namespace) -> None:
    """Compare lists of numeric features, and save a least-squares model on the best."""
    store, rules = options.get_store_and_rules(spark, args)
    metrics_df = training.train_on_best_features(
        store.market(), rules, dict(args.lists), args.model
    )
    options.output(metrics_df, args.report)


@commands.declare(
    STORE_OPTION,
    MODEL_OPTION,
    option("--item", "id of the one item to price", type=int),
    option("--quantity", "units of that item", type=int, default=1),
    option("--requests", "Parquet table of requests to price"),
    option("--request-files", "folder of uploaded CSV files of requests to price"),
    *LIVE_SOURCE_OPTIONS,
    *SALE_RULE_OPTIONS,
    REPORT_OPTION,
)
def quote(spark: SparkSession, args: Namespace) -> None:
    """Recommend prices, from the stored tables unless --feed or --snapshots gives a live market."""
    options.require_exactly_one(args, "item", "requests", "request_files")
    if args.feed or args.snapshots:
        appraiser = _load_appraiser(spark, args, options.live_market(spark, args))
    else:
        appraiser = Appraiser.from_store(
            args.model, MarketStore(spark, args.store), args.item
        )
    if args.requests:
        quotes_df = appraiser.quote(
            landing.read_rows(spark, args.requests, schemas.QUOTE_REQUESTS)
        )
    elif args.request_files:
        files_df = landing.read_files(spark, args.request_files)
        request_lines_df = pricing.read_requests(
            MarketStore(spark, args.store), files_df
        )
        quotes_df = appraiser.quote(requests.get_valid_requests(request_lines_df))
    else:
        quotes_df = appraiser.quote_one(args.item, args.quantity)
    options.output(quotes_df, args.report)


@commands.declare(
    STORE_OPTION,
    MODEL_OPTION,
    REPORT_FOLDER_OPTION,
    option("--margin", "gold that an offer must save", type=float, default=MIN_MARGIN),
    option(
        "--per-stack", "value the whole stack rather than one unit", action="store_true"
    ),
    *LIVE_SOURCE_OPTIONS,
    *SALE_RULE_OPTIONS,
)
def best_offers(spark: SparkSession, args: Namespace) -> None:
    """Report the live listings that are priced below the model's recommendation."""
    live_df = options.live_market(spark, args)
    appraiser = _load_appraiser(spark, args, live_df)
    scored_df = pricing.report_best_offers(
        appraiser, live_df, args.report, args.margin, args.per_stack
    )
    options.output(
        scored_df.where("is_offer").orderBy("price_difference", ascending=False)
    )


@commands.declare(STORE_OPTION, REPORT_FOLDER_OPTION, *LIVE_SOURCE_OPTIONS)
def underpriced(spark: SparkSession, args: Namespace) -> None:
    """Report the live listings that cost less than a vendor pays."""
    live_df = options.live_market(spark, args)
    catalog_df = MarketStore(spark, args.store).item_catalog.read()
    options.output(pricing.report_underpriced(live_df, catalog_df, args.report))


@commands.declare(
    STORE_OPTION,
    MODEL_OPTION,
    option(
        "inputs",
        "dataset with the waiting feed, item documents, snapshots and request files",
    ),
    option("reports", "folder of the three CSV reports to replace"),
    option("--snapshots", "folder of JSON snapshots to take instead of the dataset's"),
    option(
        "--request-files",
        "folder of CSV request files to take instead of the dataset's",
    ),
    *SALE_RULE_OPTIONS,
)
def advise(spark: SparkSession, args: Namespace) -> None:
    """Load all waiting input, retrain as of the newest poll, and write the three reports."""
    dataset = Dataset(spark, args.inputs)
    pending_input = advice.PendingInput.of(dataset, args.snapshots, args.request_files)
    max_seen_at_df = pending_input.newest_poll.selectExpr("max(seen_at)")
    rules = options.build_sale_rules(args, lambda: max_seen_at_df.first()[0])
    store = MarketStore(spark, args.store)
    recommendations_df = advice.refresh_advice(
        store, pending_input, rules, args.model, args.reports
    )
    options.output(recommendations_df.where("is_offer OR underpriced"))


def _load_appraiser(spark: SparkSession, args: Namespace, live: DataFrame) -> Appraiser:
    store, rules = options.get_store_and_rules(spark, args)
    return Appraiser.load(args.model, store.market(), live, rules)
