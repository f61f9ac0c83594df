WITH refreshed AS (
    SELECT item_id, count(*) AS sold_now, median(silver / (quantity::BIGINT * 100)) AS new_price
    FROM merged_history
    WHERE time_left = 'VERY_LONG' AND times_seen <= 12 AND quantity != 0
    GROUP BY item_id
)
SELECT item_id, coalesce(sold_listings, 0) AS old_sold, historical_price AS old_price,
    coalesce(sold_now, 0) AS new_sold, new_price
FROM item_prices FULL JOIN refreshed USING (item_id)
