SELECT item_id, date_trunc('hour', first_seen) AS hour_start, count(*) AS listing_count,
    median(unit_price) AS median_competitor_price,
    min(unit_price) FILTER (unit_price > 0) AS lowest_competitor_price
FROM cohort
GROUP BY ALL
