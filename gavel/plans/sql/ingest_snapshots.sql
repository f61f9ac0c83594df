WITH stored AS (
    SELECT * FROM listings
    UNION ALL (
        SELECT DISTINCT ON (auction_id) * EXCLUDE (file_name, position, seen_at), seen_at
        FROM snapshot_entries ANTI JOIN listings USING (auction_id)
        ORDER BY seen_at, file_name, position
    )
), logged AS (
    SELECT * FROM sightings
    UNION ALL (SELECT auction_id, seen_at FROM snapshot_entries EXCEPT SELECT * FROM sightings)
)
SELECT stored.*, count(seen_at) AS times_seen
FROM stored LEFT JOIN logged USING (auction_id)
GROUP BY ALL
