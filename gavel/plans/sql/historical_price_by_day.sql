SELECT DISTINCT item_id, first_seen::DATE AS first_seen_date,
    count(*) OVER that_day AS day_sold, median(unit_price) OVER that_day AS day_price,
    count(*) OVER so_far AS sold_to_date, median(unit_price) OVER so_far AS historical_price
FROM sales
WINDOW that_day AS (PARTITION BY item_id, first_seen::DATE),
    so_far AS (PARTITION BY item_id ORDER BY first_seen::DATE)
