"""Explicit schemas for the inputs and stored tables. Timestamps are timezone-naive UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()


def make_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns from ``base``, adding or overriding ``columns``."""
    column_types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LISTINGS = make_schema(
    auction_id=LONG,
    item_id=LONG,
    bid_gold=LONG,
    bid_silver=INT,
    buyout_gold=LONG,
    buyout_silver=INT,
    quantity=INT,
    time_left=STRING,
    item_rand=LONG,
    item_seed=LONG,
    first_seen=TIME,
)

SIGHTINGS = make_schema(auction_id=LONG, seen_at=TIME)

ITEM_CATALOG = make_schema(
    item_id=LONG,
    name=STRING,
    quality=STRING,
    level=INT,
    required_level=INT,
    item_class=STRING,
    item_subclass=STRING,
    purchase_gold=LONG,
    purchase_silver=INT,
    sell_gold=LONG,
    sell_silver=INT,
    max_count=INT,
    is_equippable=BOOLEAN,
    is_stackable=BOOLEAN,
)

# Database exports use 32-bit gold columns; the store uses 64 bits so polled amounts don't overflow.
EXPORTED_LISTINGS = make_schema(LISTINGS, bid_gold=INT, buyout_gold=INT)
EXPORTED_ITEM_CATALOG = make_schema(ITEM_CATALOG, purchase_gold=INT, sell_gold=INT)

POLL_ROWS = make_schema(
    auction_id=LONG,
    seen_at=TIME,
    item_id=LONG,
    bid=LONG,
    buyout=LONG,
    quantity=INT,
    time_left=STRING,
    item_rand=LONG,
    item_seed=LONG,
)

AUCTION_FEED = make_schema(POLL_ROWS, landed_at=TIME)

LANDED_FILES = make_schema(file_name=STRING, body=STRING)

ITEM_DOCUMENTS = make_schema(fetch_id=LONG, item_id=LONG, fetched_at=TIME, body=STRING)

QUOTE_REQUESTS = make_schema(
    request_id=LONG, item_id=LONG, quantity=INT, requested_at=TIME
)

REQUEST_LINE = make_schema(item_id=LONG, quantity=INT)

HISTORY = make_schema(
    auction_id=LONG,
    item_id=LONG,
    bid_price=DOUBLE,
    buyout_price=DOUBLE,
    quantity=INT,
    time_left=STRING,
    item_rand=LONG,
    item_seed=LONG,
    first_seen_year=INT,
    first_seen_month=INT,
    first_seen_day=INT,
    first_seen_hour=INT,
    times_seen=LONG,
    item_name=STRING,
    quality=STRING,
    level=INT,
    required_level=INT,
    item_class=STRING,
    item_subclass=STRING,
    purchase_gold=LONG,
    purchase_silver=INT,
    sell_gold=LONG,
    sell_silver=INT,
    max_count=INT,
    is_equippable=BOOLEAN,
    is_stackable=BOOLEAN,
    first_seen=TIME,
)

LIVE_MARKET = make_schema(
    auction_id=LONG,
    seen_at=TIME,
    item_id=LONG,
    quantity=INT,
    time_left=STRING,
    buyout_price=DOUBLE,
    unit_price=DOUBLE,
)
