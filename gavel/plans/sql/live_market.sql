SELECT auction_id, seen_at, item_id, quantity, time_left, buyout_price, unit_price FROM live
