WITH poll AS (
    SELECT * REPLACE (TIMESTAMP '2024-01-10 18:30:00' AS seen_at) FROM entries_of_any_file
), stored AS (
    SELECT * FROM listings
    UNION ALL (
        SELECT DISTINCT ON (auction_id) * EXCLUDE (file_name, position, seen_at), seen_at
        FROM poll ANTI JOIN listings USING (auction_id)
        ORDER BY file_name, position
    )
), logged AS (
    SELECT * FROM sightings
    UNION ALL (SELECT auction_id, seen_at FROM poll EXCEPT SELECT * FROM sightings)
)
SELECT *,
    (SELECT count(*) FROM logged WHERE auction_id = stored.auction_id) AS times_seen,
    (SELECT count(*) FROM poll WHERE auction_id = stored.auction_id) AS entries_received
FROM stored
