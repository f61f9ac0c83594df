-- Listings, listed items and sightings per item class. Listings without a class share a null row.
-- Items are summed up before they meet the catalog, so that a popular one is a single row there.
WITH sighting_counts AS (
    SELECT auction_id, count(*) AS times_seen
    FROM sightings
    GROUP BY auction_id
),
listed_items AS (
    SELECT item_id, count(*) AS listing_count, sum(times_seen) AS sighting_count
    FROM listings
    LEFT JOIN sighting_counts USING (auction_id)
    GROUP BY item_id
)
SELECT
    item_class,
    sum(listing_count) AS listing_count,
    count(item_id) AS item_count,
    coalesce(sum(sighting_count), 0) AS sighting_count
FROM listed_items
LEFT JOIN item_catalog USING (item_id)
GROUP BY item_class;
