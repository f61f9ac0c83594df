SELECT fetch_id, item_id,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN name IS NULL THEN 'incomplete'
        ELSE 'valid'
    END AS status,
    valid_documents.* EXCLUDE (fetch_id, fetched_at, item_id)
FROM document_values LEFT JOIN valid_documents USING (fetch_id, item_id)
