SELECT max_sightings, count(auction_id) AS sold_listings,
    100 * count(auction_id) / (SELECT nullif(count(*), 0) FROM cohort) AS sold_percent,
    count(DISTINCT item_id) FILTER (quantity != 0) AS priced_items
FROM (SELECT unnest(generate_series(1, 48))::INT AS max_sightings)
LEFT JOIN cohort ON times_seen <= max_sightings
GROUP BY max_sightings
