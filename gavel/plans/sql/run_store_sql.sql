SELECT item_class, count(DISTINCT auction_id) AS listing_count,
    count(DISTINCT item_id) AS item_count, count(seen_at) AS sighting_count
FROM listings LEFT JOIN item_catalog USING (item_id) LEFT JOIN sightings USING (auction_id)
GROUP BY item_class
