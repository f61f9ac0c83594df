"""Parse item documents into the item catalog and find the items missing from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from gavel import schemas
from gavel.functions import money, strict_json
from gavel.functions.strict_json import JSON_VARIANT
from gavel.operators.selection import get_first_per_key, take_lowest
from gavel.operators.skew import skew_aware_join
from gavel.rules import BACKFILL_LIMIT
from gavel.runtime import materialize
from gavel.schemas import BOOLEAN, INT, LONG, make_schema

DOCUMENT_SCHEMA = make_schema(
    name=JSON_VARIANT,
    quality=make_schema(name=JSON_VARIANT),
    level=INT,
    required_level=INT,
    item_class=make_schema(name=JSON_VARIANT),
    item_subclass=make_schema(name=JSON_VARIANT),
    purchase_price=LONG,
    sell_price=LONG,
    max_count=INT,
    is_equippable=BOOLEAN,
    is_stackable=BOOLEAN,
)

ATTRIBUTE_COLUMNS = [name for name in schemas.ITEM_CATALOG.names if name != "item_id"]


def filter_documents_by_item(documents: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Filter responses to the given ``item_ids`` to avoid parsing the rest."""
    return skew_aware_join(
        documents,
        item_ids.select("item_id"),
        ["item_id"],
        "semi",
        spread_by=["fetch_id"],
    )


def parse_item_documents(documents: DataFrame) -> DataFrame:
    """Parse item responses, adding a ``status`` and the catalog columns.

    A response is ``unreadable`` if it is not a single JSON object, and ``incomplete`` if it lacks
    a name, quality or level. Catalog attributes are null unless the status is ``valid``.
    ``item_id`` is always the requested id, regardless of the id in the response body.
    """
    flattened = documents.select(
        "*", strict_json.parse_to_columns("body", DOCUMENT_SCHEMA)
    ).select(
        *documents.columns,
        strict_json.string_value("name").alias("name"),
        *(
            strict_json.string_value(f"{category}.name").alias(category)
            for category in ("quality", "item_class", "item_subclass")
        ),
        *money.split_money("purchase_price", "purchase"),
        *money.split_money("sell_price", "sell"),
        "level",
        "required_level",
        "max_count",
        "is_equippable",
        "is_stackable",
    )
    status = (
        when(~strict_json.is_valid_json_object("body"), "unreadable")
        .when(expr("name IS NULL OR quality IS NULL OR level IS NULL"), "incomplete")
        .otherwise("valid")
    )
    return flattened.withColumn("status", status).selectExpr(
        *documents.columns,
        "status",
        *(
            f"IF(status = 'valid', {column}, NULL) AS {column}"
            for column in ATTRIBUTE_COLUMNS
        ),
    )


def build_catalog_rows(parsed_documents: DataFrame) -> DataFrame:
    """Build one catalog row per item from its earliest valid response."""
    valid_documents = parsed_documents.where("status = 'valid'").drop("body", "status")
    earliest_documents = get_first_per_key(
        valid_documents, ["item_id"], ["fetched_at", "fetch_id"]
    )
    return earliest_documents.select(schemas.ITEM_CATALOG.names)


def get_rejected_documents(parsed_documents: DataFrame) -> DataFrame:
    """Return the invalid responses with their rejection reason and raw text."""
    return parsed_documents.where("status != 'valid'").selectExpr(
        "fetch_id", "item_id", "status AS reason", "body AS raw_text"
    )


def with_vendor_price(item_catalog: DataFrame) -> DataFrame:
    """Add ``sell_price``, the price in gold that a vendor pays per unit."""
    return item_catalog.withColumn("sell_price", money.to_gold("sell"))


def find_missing_items(listings: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Return the listed items that are missing from the catalog, with their listing counts."""
    listings_by_item = listings.where("item_id IS NOT NULL").groupBy("item_id")
    return listings_by_item.agg(count("*").alias("listing_count")).join(
        item_catalog, "item_id", "anti"
    )


def build_backfill_queue(
    missing_items: DataFrame, limit: int = BACKFILL_LIMIT
) -> DataFrame:
    """Flag the ``limit`` lowest missing item ids as the next backfill batch."""
    max_batch_id = (
        take_lowest(missing_items, "item_id", limit).select(F.max("item_id")).scalar()
    )
    return missing_items.withColumn(
        "in_next_batch", (col("item_id") <= max_batch_id).eqNullSafe(True)
    )


def simulate_backfill(
    missing_items: DataFrame, documents: DataFrame, limit: int = BACKFILL_LIMIT
) -> DataFrame:
    """Compute each missing item's outcome if the backfill is rerun until it makes no progress.

    An id without a valid document is retried in every run. Once ``limit`` such ids fill the batch,
    all higher ids are blocked. That cutoff id determines the outcome, so no iteration is needed.
    """
    missing_items = materialize(missing_items)
    parsed_documents = parse_item_documents(
        filter_documents_by_item(documents, missing_items)
    )
    availability = parsed_documents.groupBy("item_id").agg(
        expr("bool_or(status = 'valid') AS available")
    )
    items = missing_items.join(availability, "item_id", "left").fillna(
        False, "available"
    )
    outcome = (
        when(
            col("item_id") > _nth_lowest_id(items.where("NOT available"), limit),
            "blocked",
        )
        .when(col("available"), "added")
        .otherwise("failed")
    )
    return items.select("item_id", outcome.alias("outcome"), "listing_count")


def _nth_lowest_id(items: DataFrame, n: int) -> Column:
    """Return the ``n``-th lowest item id as a scalar subquery, or null if there are too few items."""
    return (
        take_lowest(items, "item_id", n)
        .select(when(count("*") == n, F.max("item_id")))
        .scalar()
    )
