SELECT auction_id, name, unit_price, sell_price, true AS underpriced
FROM underpriced_feed
WHERE seen_at = (SELECT max(seen_at) FROM auction_feed)
