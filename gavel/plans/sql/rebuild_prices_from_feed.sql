SELECT item_id, count(*) AS listing_count, count(*) FILTER (sold) AS sold_listings,
    median(unit_price) FILTER (sold) AS historical_price
FROM feed_cohort
WHERE seen_at < TIMESTAMP '2024-01-15 13:00:00'
GROUP BY item_id
