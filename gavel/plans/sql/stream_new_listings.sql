SELECT DISTINCT ON (auction_id) * EXCLUDE (landed_at)
FROM feed_listings
WHERE landed_at <= first_seen + INTERVAL 50 HOUR
ORDER BY landed_at, first_seen
