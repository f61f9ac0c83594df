SELECT *
FROM fetchable_items
WHERE item_id IN (SELECT item_id FROM missing_items WHERE in_next_batch)
