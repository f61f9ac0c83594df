WITH categories AS (
    SELECT coalesce(list_sort(list_distinct(list(quality))), []) AS qualities,
        coalesce(list_sort(list_distinct(list(item_class))), []) AS classes
    FROM sales
), requests AS (
    SELECT *, (SELECT qualities FROM categories) AS qualities, (SELECT classes FROM categories) AS classes
    FROM requests_with_signals
    WHERE quantity IS NOT NULL
)
SELECT request_id,
    list_transform(qualities, lambda category: (category IS NOT DISTINCT FROM quality)::DOUBLE)
    || list_transform(classes, lambda category: (category IS NOT DISTINCT FROM item_class)::DOUBLE)
    || [quantity, historical_price, median_competitor_price, lowest_competitor_price] AS features
FROM requests
