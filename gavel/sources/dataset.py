"""A read-only dataset containing exported market tables and raw input pending ingestion."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas
from gavel.operators.history import Market

TABLE_SCHEMAS = {
    "listings": schemas.EXPORTED_LISTINGS,
    "sightings": schemas.SIGHTINGS,
    "item_catalog": schemas.EXPORTED_ITEM_CATALOG,
    "auction_feed": schemas.AUCTION_FEED,
    "snapshot_files": schemas.LANDED_FILES,
    "item_documents": schemas.ITEM_DOCUMENTS,
    "quote_requests": schemas.QUOTE_REQUESTS,
    "request_files": schemas.LANDED_FILES,
}


@dataclass(frozen=True)
class Dataset:
    """A folder with one Parquet file or folder per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def market(self) -> Market:
        """Read the exported listings, sightings and item catalog."""
        return Market(*(self.read(table_name) for table_name in Market._fields))
