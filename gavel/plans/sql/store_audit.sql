SELECT auction_id, problem, coalesce(times_seen, 0) AS times_seen
FROM (
    SELECT auction_id, 'no_listing' AS problem FROM auction_sightings ANTI JOIN listings USING (auction_id)
    UNION ALL
    SELECT auction_id, 'no_sighting' FROM listings ANTI JOIN sightings USING (auction_id)
    UNION ALL
    SELECT auction_id, 'first_seen_mismatch'
    FROM listings JOIN auction_sightings USING (auction_id)
    WHERE first_seen != first_seen_at
    UNION ALL
    SELECT auction_id, CASE WHEN item_id IS NULL THEN 'no_item' ELSE 'unknown_item' END
    FROM listings ANTI JOIN item_catalog USING (item_id)
) LEFT JOIN auction_sightings USING (auction_id)
