"""Ad hoc SQL over a market's tables."""

from pathlib import Path

from pyspark.sql import DataFrame

from gavel.operators.history import Market


def run_statement(market: Market, statement: str) -> DataFrame:
    """Run Spark SQL against the ``listings``, ``sightings`` and ``item_catalog`` temp views."""
    for view_name, df in market._asdict().items():
        df.createOrReplaceTempView(view_name)
    return market.listings.sparkSession.sql(statement)


def run_statement_file(market: Market, path: str | Path) -> DataFrame:
    """Run a single SQL statement read from a local text file."""
    return run_statement(market, Path(path).read_text(encoding="utf-8-sig"))
