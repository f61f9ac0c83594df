SELECT *,
    lowest_competitor_price / nullif(median_competitor_price, 0) AS relative_competitor_price,
    lowest_competitor_price / nullif(historical_price, 0) AS relative_historical_price
FROM (
    SELECT item_id, coalesce(COLUMNS('_price$'), 0)
    FROM item_prices RIGHT JOIN live_prices USING (item_id)
)
