SELECT seen_at, count(*) AS listing_count, count(cheap.auction_id) AS underpriced_count,
    coalesce(sum(vendor_silver * cheap.quantity - cheap.buyout // 100), 0) / 100 AS vendor_profit,
    count(*) FILTER (
        historical_price > 0 AND historical_price - offered.buyout_price > 1 - 1e-9
    ) AS offer_count
FROM buyable_feed AS offered
LEFT JOIN item_prices USING (item_id)
LEFT JOIN underpriced_feed AS cheap USING (auction_id, seen_at)
GROUP BY seen_at
