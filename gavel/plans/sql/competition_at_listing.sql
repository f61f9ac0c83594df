WITH offers AS (
    SELECT item_id, seen_at AS first_seen, unit_price AS ask
    FROM priced_listings JOIN (SELECT DISTINCT * FROM sightings) USING (auction_id)
    WHERE buyout_price > 0 AND unit_price IS NOT NULL
), markets AS (
    SELECT item_id, first_seen, count(*) AS offer_count, median(ask) AS median_market_price,
        min(ask) FILTER (ask > 0) AS lowest_market_price
    FROM offers
    GROUP BY item_id, first_seen
), ladder AS (
    SELECT DISTINCT item_id AS item, first_seen AS poll, ask,
        count(*) OVER (PARTITION BY item_id, first_seen ORDER BY ask) AS at_or_below
    FROM offers
)
SELECT auction_id, item_id, sold, unit_price, coalesce(offer_count, 0) AS market_listings,
    median_market_price, lowest_market_price,
    CASE WHEN unit_price IS NOT NULL THEN coalesce(at_or_below, 0) END AS cheaper_listings
FROM cohort
LEFT JOIN markets USING (item_id, first_seen)
ASOF LEFT JOIN ladder ON item_id = item AND first_seen = poll AND unit_price > ask
