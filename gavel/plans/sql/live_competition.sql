SELECT item_id, listing_count, median_competitor_price, lowest_competitor_price FROM live_prices
