"""Subcommand registration helpers and shared CLI options."""

import json
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas
from gavel.operators import polls, snapshots
from gavel.rules import BACKFILL_LIMIT, SaleRules
from gavel.runtime import materialize
from gavel.sources import landing
from gavel.sources.csv_reports import write_report
from gavel.sources.database import Database
from gavel.sources.store import MarketStore

Option = tuple[str, dict]
Handler = Callable[[SparkSession, Namespace], None]

MAX_DISPLAY_ROWS = 50


def option(name: str, description: str, **kwargs) -> Option:
    """Define an argparse argument as a ``(name, kwargs)`` pair."""
    return name, {"help": description, **kwargs}


class CommandGroup:
    """A group of subcommands, each named after its handler and using its docstring as help text."""

    def __init__(self):
        self._declared: list[tuple[Handler, tuple[Option, ...]]] = []

    def declare(self, *options: Option) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a function as a subcommand with ``options``."""

        def register(handler: Handler) -> Handler:
            self._declared.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        """Add a subparser for each registered subcommand."""
        for handler, options in self._declared:
            name = handler.__name__.replace("_", "-")
            summary = handler.__doc__
            parser = subparsers.add_parser(name, help=summary, description=summary)
            parser.set_defaults(run=handler, usage_error=parser.error)
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp, or ``now``, into a naive UTC datetime."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def count_or_all(text: str) -> int | None:
    """Parse an integer, or return None for ``all``."""
    return None if text == "all" else int(text)


STORE_OPTION = option("store", "location of the market store")
MODEL_OPTION = option("model", "folder of the saved model")
SNAPSHOTS_OPTION = option(
    "snapshots", "folder of landed JSON snapshots, or a .parquet archive of them"
)
DOCUMENTS_OPTION = option("documents", "Parquet table of item documents")
LIMIT_OPTION = option(
    "--limit", "item ids per run, or 'all'", type=count_or_all, default=BACKFILL_LIMIT
)
REPORT_OPTION = option(
    "--report", "folder of a CSV report to replace; otherwise some rows are printed"
)
SALE_RULE_OPTIONS = (
    option(
        "--as-of",
        "ISO time or 'now' (default: that of the newest listing)",
        type=utc_time,
    ),
    option(
        "--maturity-hours",
        "hour boundaries after which a listing's outcome is settled",
        type=int,
        default=SaleRules.maturity_hours,
    ),
    option(
        "--max-sightings",
        "most sightings of a listing that counts as sold",
        type=int,
        default=SaleRules.max_sightings,
    ),
)
DATABASE_OPTIONS = (
    option("url", "JDBC URL of the database"),
    option(
        "--jdbc-options", "JSON file of further JDBC options, such as user and password"
    ),
    option(
        "--connections", "connections per table", type=int, default=Database.connections
    ),
)
LIVE_SOURCE_OPTIONS = (
    option("--feed", "Parquet poll rows whose newest poll is the live market"),
    option("--snapshots", "landed snapshots whose newest poll is the live market"),
)


def build_sale_rules(
    args: Namespace, get_default_as_of: Callable[[], datetime | None]
) -> SaleRules:
    """Build the sale rules from ``SALE_RULE_OPTIONS``.

    Wall-clock time is only the last fallback for ``as_of``: once polling has stopped, listings from
    the final polls would appear to have disappeared early and be misclassified as sold.
    """
    as_of = args.as_of or get_default_as_of() or utc_time("now")
    return SaleRules(as_of, args.maturity_hours, max_sightings=args.max_sightings)


def get_store_and_rules(
    spark: SparkSession, args: Namespace
) -> tuple[MarketStore, SaleRules]:
    """Return the store specified by the ``store`` option and the sale rules to apply to it."""
    store = MarketStore(spark, args.store)
    return store, build_sale_rules(args, store.newest_listing_time)


def require_exactly_one(args: Namespace, *names: str) -> None:
    """Exit with a usage error unless exactly one of the named options is set."""
    if sum(getattr(args, name) is not None for name in names) != 1:
        args.usage_error(
            "give exactly one of --" + ", --".join(names).replace("_", "-")
        )


def live_market(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the live market specified by ``LIVE_SOURCE_OPTIONS`` without writing it to the store."""
    require_exactly_one(args, "feed", "snapshots")
    if args.feed:
        live_df = polls.get_buyable_listings(landing.read_latest_poll(spark, args.feed))
    else:
        live_df = snapshots.live_market(landing.read_files(spark, args.snapshots))
    return materialize(live_df)


def build_database(spark: SparkSession, args: Namespace) -> Database:
    """Build the JDBC source from ``DATABASE_OPTIONS``."""
    jdbc_options = (
        json.loads(Path(args.jdbc_options).read_bytes()) if args.jdbc_options else {}
    )
    return Database(spark, args.url, jdbc_options, args.connections)


def item_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the item documents table specified by the ``documents`` option."""
    return landing.read_rows(spark, args.documents, schemas.ITEM_DOCUMENTS)


def output(df: DataFrame, report_dir: str | None = None) -> None:
    """Write a CSV report and print its path, or show the first rows if no directory is given."""
    if report_dir:
        print(write_report(df, report_dir))
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
