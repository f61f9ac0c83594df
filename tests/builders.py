"""Builders for small test inputs. All rows, documents and files are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gavel import schemas
from gavel.operators.history import Market
from gavel.sources.dataset import TABLE_SCHEMAS

START_TIME = datetime(2024, 1, 1)


class InjectedFailure(Exception):
    """A failure that a test injects into a job."""


def at_hour(hours):
    return START_TIME + timedelta(hours=hours)


def make_df(spark, schema, rows):
    """Create a DataFrame from dictionaries; missing keys become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    tuples = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df, name):
    return [value for (value,) in collect_tuples(df, name)]


def make_listing(auction_id, item_id=10, silver=100, **fields):
    defaults = {"bid_gold": 0, "bid_silver": 1, "quantity": 1, "time_left": "VERY_LONG"}
    buyout = {"buyout_gold": silver // 100, "buyout_silver": silver % 100}
    base_fields = {
        "auction_id": auction_id,
        "item_id": item_id,
        "first_seen": START_TIME,
    }
    return base_fields | defaults | buyout | fields


def item(item_id, **fields):
    return {
        "item_id": item_id,
        "name": f"Item {item_id}",
        "quality": "Plain",
        "level": 1,
    } | fields


def build_hourly_sightings(listings):
    """Build ``times_seen`` sightings per listing (one by default), an hour apart."""
    return [
        {
            "auction_id": row["auction_id"],
            "seen_at": row["first_seen"] + timedelta(hours=index),
        }
        for row in listings
        for index in range(row.get("times_seen", 1))
    ]


def market(spark, listings, items=(), sightings=None):
    return Market(
        make_df(spark, schemas.LISTINGS, listings),
        make_df(
            spark, schemas.SIGHTINGS, sightings or build_hourly_sightings(listings)
        ),
        make_df(spark, schemas.ITEM_CATALOG, items),
    )


def make_feed_row(auction_id, at, late=0, **fields):
    """Build a feed row that is polled at hour ``at`` and arrives ``late`` hours later."""
    base_fields = {
        "auction_id": auction_id,
        "seen_at": at_hour(at),
        "landed_at": at_hour(at + late),
    }
    defaults = {
        "item_id": 10,
        "bid": 100,
        "buyout": 10_000,
        "quantity": 1,
        "time_left": "VERY_LONG",
    }
    return base_fields | defaults | fields


def feed(spark, *rows):
    return make_df(spark, schemas.AUCTION_FEED, rows)


def make_auction_entry(auction_id, item_id=10, **fields):
    defaults = {"bid": 100, "buyout": 10_000, "quantity": 1, "time_left": "VERY_LONG"}
    return {"id": auction_id, "item": {"id": item_id}} | defaults | fields


def make_snapshot_file(at, *entries, part=0):
    name = f"snapshot_{at_hour(at):%Y%m%dT%H%M%S}_{part}.json"
    return {
        "file_name": name,
        "body": json.dumps({"auctions": entries}, indent=part or None),
    }


def files(spark, *rows):
    return make_df(spark, schemas.LANDED_FILES, rows)


def make_item_document(fetch_id, item_id, at=0, **fields):
    body = {
        "name": f"Item {item_id}",
        "quality": {"name": "Plain"},
        "level": 1,
    } | fields
    request = {"fetch_id": fetch_id, "item_id": item_id, "fetched_at": at_hour(at)}
    return request | {"body": json.dumps(body)}


def documents(spark, *rows):
    return make_df(spark, schemas.ITEM_DOCUMENTS, rows)


def write_dataset(folder, **tables):
    """Write a dataset and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def write_landing_files(folder, *rows):
    """Write each ``(file_name, body)`` row to a file in ``folder``."""
    folder.mkdir(exist_ok=True)
    for row in rows:
        (folder / row["file_name"]).write_bytes(row["body"].encode())
    return str(folder)
