SELECT auction_id, item_id, bid_price, buyout_price, quantity, time_left, item_rand, item_seed,
    year(first_seen)::INT AS first_seen_year, month(first_seen)::INT AS first_seen_month,
    day(first_seen)::INT AS first_seen_day, hour(first_seen)::INT AS first_seen_hour,
    times_seen, name AS item_name, quality, level, required_level, item_class, item_subclass,
    purchase_gold, purchase_silver, sell_gold, sell_silver, max_count, is_equippable,
    is_stackable, first_seen
FROM history
