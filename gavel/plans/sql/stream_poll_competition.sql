SELECT item_id, seen_at, count(*) AS listing_count, median(unit_price) AS median_competitor_price,
    min(unit_price) FILTER (unit_price > 0) AS lowest_competitor_price
FROM buyable_feed
GROUP BY item_id, seen_at
