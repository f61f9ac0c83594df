SELECT item_id, listing_count, in_next_batch FROM missing_items
