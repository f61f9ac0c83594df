WITH rivals AS (
    SELECT item_id, seen_at, median(unit_price) AS middle,
        min(unit_price) FILTER (unit_price > 0) AS lowest
    FROM priced_listings JOIN (SELECT DISTINCT * FROM sightings) USING (auction_id)
    WHERE buyout_price > 0
    GROUP BY item_id, seen_at
), known_prices AS (
    SELECT DISTINCT item_id, first_seen::DATE + INTERVAL (23 + 48) HOUR AS known_from,
        median(unit_price) OVER (PARTITION BY item_id ORDER BY first_seen::DATE) AS usual
    FROM sales
)
SELECT auction_id, sales.item_id, first_seen, quantity, coalesce(usual, 0) AS historical_price,
    coalesce(middle, 0) AS median_competitor_price, coalesce(lowest, 0) AS lowest_competitor_price,
    unit_price
FROM (SELECT *, least(first_seen, first_seen_at) AS appeared FROM sales) sales
ASOF LEFT JOIN (SELECT DISTINCT seen_at FROM sightings) ON appeared > seen_at
LEFT JOIN rivals USING (item_id, seen_at)
ASOF LEFT JOIN known_prices ON sales.item_id = known_prices.item_id AND appeared >= known_from
