SELECT auction_id, item_id, quantity, historical_price, buyout_price,
    historical_price * quantity AS stack_value, stack_value - buyout_price AS price_difference,
    historical_price - buyout_price > 1 - 1e-9 AS is_unit_offer
FROM live JOIN item_prices USING (item_id)
WHERE historical_price > 0 AND price_difference > 1 - 1e-9
