SELECT item_class, quality, count(*) AS listing_count, count(*) FILTER (sold) AS sold_listings,
    100 * sold_listings / listing_count AS sold_percent,
    median(unit_price) FILTER (sold) AS median_sold_price
FROM cohort
WHERE item_class IS NOT NULL
GROUP BY item_class, quality
