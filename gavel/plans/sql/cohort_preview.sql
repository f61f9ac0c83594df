SELECT auction_id, name AS item_name, quantity, time_left, item_class, times_seen, sold
FROM cohort
ORDER BY auction_id
LIMIT 5
