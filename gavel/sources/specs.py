"""Specifications for all tables in the market store."""

from gavel import schemas
from gavel.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, TIME, make_schema
from gavel.sources.table import TableSpec

_AUCTION_KEY = ("auction_id",)
_SIGHTING_KEY = ("auction_id", "seen_at")
_ITEM_KEY = ("item_id",)

# Core tables.
LISTINGS = TableSpec("listings", schemas.LISTINGS, _AUCTION_KEY, day_of="first_seen")
SIGHTINGS = TableSpec("sightings", schemas.SIGHTINGS, _SIGHTING_KEY, day_of="seen_at")
ITEM_CATALOG = TableSpec("item_catalog", schemas.ITEM_CATALOG, _ITEM_KEY)

# Quarantine tables: records that failed to load, deduplicated across redeliveries.
REJECTED_SNAPSHOTS = TableSpec(
    "rejected_snapshots",
    make_schema(file_name=STRING, position=INT, reason=STRING, raw_text=STRING),
    ("file_name", "position"),
)
REJECTED_FEED_ROWS = TableSpec(
    "rejected_feed_rows",
    make_schema(schemas.AUCTION_FEED, reason=STRING),
    _SIGHTING_KEY,
)
REJECTED_ITEM_DOCUMENTS = TableSpec(
    "rejected_item_documents",
    make_schema(fetch_id=LONG, item_id=LONG, reason=STRING, raw_text=STRING),
    ("fetch_id",),
)
REJECTED_REQUESTS = TableSpec(
    "rejected_requests",
    make_schema(file_name=STRING, line_number=INT, raw_text=STRING),
    ("file_name", "line_number"),
)

# Tables maintained by batch jobs.
LOAD_RUNS = TableSpec(
    "load_runs",
    make_schema(
        seen_at=TIME,
        listings_added=LONG,
        sightings_added=LONG,
        ids_requested=LONG,
        items_added=LONG,
        ids_still_missing=LONG,
    ),
    ("seen_at",),
)
LOADED_FILES = TableSpec("loaded_files", make_schema(file_name=STRING), ("file_name",))
WANTED_ITEMS = TableSpec("wanted_items", make_schema(item_id=LONG), _ITEM_KEY)
HISTORY = TableSpec("history", schemas.HISTORY, _AUCTION_KEY, day_of="first_seen")
HISTORICAL_PRICES = TableSpec(
    "historical_prices",
    make_schema(item_id=LONG, sold_listings=LONG, historical_price=DOUBLE),
    _ITEM_KEY,
)

# Tables maintained by streaming jobs.
NEW_LISTINGS = TableSpec(
    "new_listings", schemas.LISTINGS, _AUCTION_KEY, day_of="first_seen"
)
UNDERPRICED_ALERTS = TableSpec(
    "underpriced_alerts",
    make_schema(
        auction_id=LONG,
        seen_at=TIME,
        item_id=LONG,
        name=STRING,
        quantity=INT,
        unit_price=DOUBLE,
        sell_price=DOUBLE,
    ),
    _AUCTION_KEY,
    day_of="seen_at",
)
QUOTES = TableSpec(
    "quotes",
    make_schema(
        request_id=LONG,
        requested_at=TIME,
        item_id=LONG,
        quantity=INT,
        historical_price=DOUBLE,
        median_competitor_price=DOUBLE,
        lowest_competitor_price=DOUBLE,
        name=STRING,
        quality=STRING,
        item_class=STRING,
        recommended_unit_price=DOUBLE,
        recommended_price=DOUBLE,
    ),
    ("request_id",),
    day_of="requested_at",
)
LIVE_MARKET = TableSpec("live_market", schemas.LIVE_MARKET, _AUCTION_KEY)
POLL_COMPETITION = TableSpec(
    "poll_competition",
    make_schema(
        item_id=LONG,
        seen_at=TIME,
        listing_count=LONG,
        median_competitor_price=DOUBLE,
        lowest_competitor_price=DOUBLE,
    ),
    ("item_id", "seen_at"),
    day_of="seen_at",
)
LISTING_OUTCOMES = TableSpec(
    "listing_outcomes",
    make_schema(
        auction_id=LONG,
        item_id=LONG,
        first_seen=TIME,
        times_seen=LONG,
        unit_price=DOUBLE,
        sold=BOOLEAN,
    ),
    _AUCTION_KEY,
    day_of="first_seen",
)
FEED_HEALTH = TableSpec(
    "feed_health",
    make_schema(
        hour_start=TIME,
        row_count=LONG,
        unusable_rows=LONG,
        late_rows=LONG,
        longest_delay_seconds=LONG,
    ),
    ("hour_start",),
)

# Streaming state tables, used to deduplicate rows and handle late-arriving data.
POLL_COMPETITION_LOG = TableSpec(
    "poll_competition_log",
    make_schema(schemas.SIGHTINGS, item_id=LONG, unit_price=DOUBLE),
    _SIGHTING_KEY,
    day_of="seen_at",
)
COUNTED_SIGHTINGS = TableSpec(
    "counted_sightings", schemas.SIGHTINGS, _SIGHTING_KEY, day_of="seen_at"
)
AUCTION_STATES = TableSpec(
    "auction_states",
    make_schema(schemas.LISTINGS, times_seen=LONG, batch_id=STRING),
    _AUCTION_KEY,
    day_of="first_seen",
)
FEED_HEALTH_LOG = TableSpec(
    "feed_health_log",
    make_schema(FEED_HEALTH.schema, batch_id=STRING),
    ("hour_start", "batch_id"),
    day_of="hour_start",
)

ALL_SPECS = (
    LISTINGS,
    SIGHTINGS,
    ITEM_CATALOG,
    REJECTED_SNAPSHOTS,
    REJECTED_FEED_ROWS,
    REJECTED_ITEM_DOCUMENTS,
    REJECTED_REQUESTS,
    LOAD_RUNS,
    LOADED_FILES,
    WANTED_ITEMS,
    HISTORY,
    HISTORICAL_PRICES,
    NEW_LISTINGS,
    UNDERPRICED_ALERTS,
    QUOTES,
    LIVE_MARKET,
    POLL_COMPETITION,
    LISTING_OUTCOMES,
    FEED_HEALTH,
    POLL_COMPETITION_LOG,
    COUNTED_SIGHTINGS,
    AUCTION_STATES,
    FEED_HEALTH_LOG,
)
