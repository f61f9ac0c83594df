SELECT item_id, sold_listings, historical_price FROM item_prices
