SELECT item_id,
    CASE
        WHEN count(*) FILTER (name IS NULL) OVER lower_ids >= 200 THEN 'blocked'
        WHEN name IS NULL THEN 'failed'
        ELSE 'added'
    END AS outcome,
    listing_count
FROM missing_items LEFT JOIN fetchable_items USING (item_id)
WINDOW lower_ids AS (ORDER BY item_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
