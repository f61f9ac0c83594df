SELECT first_seen::DATE AS first_seen_date,
    CASE
        WHEN first_seen >= TIMESTAMP '2024-01-08 13:00:00' THEN 'not_matured'
        WHEN coalesce(buyout_price, 0) <= 0 THEN 'no_buyout'
        WHEN item_catalog.item_id IS NULL THEN 'unknown_item'
        WHEN times_seen IS NULL THEN 'no_sighting'
        WHEN time_left IS DISTINCT FROM 'VERY_LONG' THEN 'other_duration'
        WHEN times_seen > 12 THEN 'unsold'
        ELSE 'sold'
    END AS outcome,
    count(*) AS listing_count
FROM priced_listings
LEFT JOIN item_catalog USING (item_id)
LEFT JOIN auction_sightings USING (auction_id)
GROUP BY ALL
