"""Subcommands for querying and reporting on market data."""

import inspect
from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from gavel.cli import options
from gavel.cli.options import (
    DATABASE_OPTIONS,
    REPORT_OPTION,
    SALE_RULE_OPTIONS,
    STORE_OPTION,
    option,
)
from gavel.operators.history import listing_history
from gavel.plans.index import get_named_queries
from gavel.sources.statements import run_statement_file
from gavel.sources.store import MarketStore

commands = options.CommandGroup()


@commands.declare(STORE_OPTION, *SALE_RULE_OPTIONS, REPORT_OPTION)
def history(spark: SparkSession, args: Namespace) -> None:
    """Show or export the history of matured listings."""
    store, rules = options.get_store_and_rules(spark, args)
    options.output(listing_history(store.market(), rules), args.report)


@commands.declare(
    STORE_OPTION,
    option("file", "text file with one Spark SQL statement"),
    REPORT_OPTION,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL file against the tables listings, sightings and item_catalog."""
    market = MarketStore(spark, args.store).market()
    options.output(run_statement_file(market, args.file), args.report)


@commands.declare(
    *DATABASE_OPTIONS,
    option("file", "text file with one SELECT in the database's own dialect"),
    option(
        "--split-by", "integer column of the result by which to read it in parallel"
    ),
    REPORT_OPTION,
)
def database_sql(spark: SparkSession, args: Namespace) -> None:
    """Have a relational database run a SQL file, and read its result into the cluster."""
    statement = Path(args.file).read_text(encoding="utf-8-sig")
    options.output(
        options.build_database(spark, args).read_query(statement, args.split_by),
        args.report,
    )


@commands.declare(
    option("name", "one of: %(choices)s", choices=get_named_queries(), metavar="name"),
    option(
        "data",
        "a dataset, or a store if the query reads only the market's three tables",
    ),
    *SALE_RULE_OPTIONS,
    REPORT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries. On a dataset, --as-of defaults to the query's own time."""
    query_fn = get_named_queries()[args.name]
    query_kwargs = {}
    if rules_param := inspect.signature(query_fn).parameters.get("rules"):
        store = MarketStore(spark, args.data)
        get_default_as_of = (
            store.newest_listing_time
            if store.exists()
            else lambda: rules_param.default.as_of
        )
        query_kwargs["rules"] = options.build_sale_rules(args, get_default_as_of)
    options.output(query_fn(spark, args.data, **query_kwargs), args.report)
