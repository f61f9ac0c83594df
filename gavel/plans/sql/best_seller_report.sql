SELECT ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, group_value)::INT AS place,
    group_value, count(*) AS sold_listings
FROM (
    SELECT name, item_class, item_subclass, quality, is_equippable::VARCHAR AS is_equippable
    FROM cohort
    WHERE sold
) UNPIVOT (group_value FOR ranking IN (name, item_class, item_subclass, quality, is_equippable))
GROUP BY ranking, group_value
QUALIFY place <= CASE ranking WHEN 'item_class' THEN 100 ELSE 10 END
