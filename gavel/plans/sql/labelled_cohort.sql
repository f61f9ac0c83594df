SELECT auction_id, item_id, quantity, first_seen, times_seen, buyout_price, unit_price, sold
FROM cohort
