SELECT auction_id, item_id, seen_at AS first_seen, times_seen, unit_price, sold
FROM feed_cohort
WHERE date_diff('hour', seen_at, (SELECT max(seen_at) FROM auction_feed)) >= 48
