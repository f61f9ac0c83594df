"""The market store: a folder containing the three core tables and the tables derived from them."""

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from gavel.operators.history import Market
from gavel.runtime import run_concurrently
from gavel.sources import specs
from gavel.sources.dataset import Dataset
from gavel.sources.folders import Folder
from gavel.sources.table import Table, TableSpec


class MarketStore:
    """A handle to the store at a location. The constructor does no I/O; see :meth:`create`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.listings = Table(self.folder, specs.LISTINGS)
        self.sightings = Table(self.folder, specs.SIGHTINGS)
        self.item_catalog = Table(self.folder, specs.ITEM_CATALOG)
        self.core_tables = (self.listings, self.sightings, self.item_catalog)

    def exists(self) -> bool:
        """Return whether a store has been initialized at this location."""
        return self.listings.exists()

    def create(self, reset: bool = False) -> "MarketStore":
        """Create any missing core tables.

        ``reset`` also truncates all existing tables, including derived ones, which would be stale.
        """
        if reset:
            for table in reversed(self.tables()):
                table.reset()
        for table in self.core_tables:
            table.create()
        return self

    def load(self, market: Market) -> None:
        """Copy a market's rows into the core tables, unchanged, except for keys stored already."""
        table_df_pairs = zip(self.core_tables, market)
        run_concurrently(
            self.spark,
            *(partial(table.insert_absent, df) for table, df in table_df_pairs),
        )

    def adopt(self, dataset: Dataset) -> "MarketStore":
        """Initialize a new store that references a dataset's exported tables without copying them."""
        if self.exists():
            raise FileExistsError(f"There is a store at {self.folder.path} already.")
        # Register the listings table last, because its existence marks the store as initialized.
        for table in reversed(self.core_tables):
            table.adopt(dataset.path(table.spec.name))
        return self

    def table(self, spec: TableSpec) -> Table:
        """Return a quarantine or derived table, creating it on first use."""
        return Table(self.folder, spec).create()

    def tables(self) -> list[Table]:
        """Return all existing tables, core tables first."""
        return [
            table
            for spec in specs.ALL_SPECS
            if (table := Table(self.folder, spec)).exists()
        ]

    def newest_listing_time(self) -> datetime | None:
        """Return the latest ``first_seen`` of any listing, or None if the store is empty."""
        return self.listings.read().selectExpr("max(first_seen)").first()[0]

    def market(self) -> Market:
        """Read the current snapshot of the core tables."""
        return Market(*(table.read() for table in self.core_tables))
