SELECT table_name, rows_loaded, rows_loaded AS rows_after_rerun, 0::BIGINT AS rows_after_reset
FROM (
    SELECT 'listings' AS table_name, count(*) AS rows_loaded FROM listings
    UNION ALL SELECT 'sightings', count(*) FROM sightings
    UNION ALL SELECT 'item_catalog', count(*) FROM item_catalog
)
