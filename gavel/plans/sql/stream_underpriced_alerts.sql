SELECT DISTINCT ON (auction_id) auction_id, seen_at, item_id, name, quantity, unit_price, sell_price
FROM underpriced_feed
ORDER BY landed_at, seen_at
