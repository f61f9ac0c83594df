SELECT *, false AS is_new FROM item_catalog
UNION ALL
SELECT *, true FROM fetchable_items SEMI JOIN listings USING (item_id)
