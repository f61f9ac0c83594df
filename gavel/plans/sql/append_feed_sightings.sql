WITH received AS (
    SELECT seen_at, count(*) AS rows_received,
        count(*) FILTER (
            item_id IS NULL OR bid IS NULL OR buyout IS NULL OR quantity IS NULL OR time_left IS NULL
        ) AS rows_rejected
    FROM auction_feed
    GROUP BY seen_at
), offered AS (
    SELECT seen_at, count(*) AS pairs, count(stored.auction_id) AS known
    FROM usable_feed LEFT JOIN (SELECT DISTINCT * FROM sightings) AS stored USING (auction_id, seen_at)
    GROUP BY seen_at
), logged AS (
    SELECT seen_at, count(*) AS total FROM merged_sightings GROUP BY seen_at
)
SELECT seen_at, rows_received, rows_rejected,
    rows_received - rows_rejected - coalesce(pairs, 0) AS rows_repeated,
    coalesce(known, 0) AS already_stored,
    coalesce(pairs - known, 0) AS sightings_added,
    coalesce(total, 0) AS sightings_after
FROM received LEFT JOIN offered USING (seen_at) LEFT JOIN logged USING (seen_at)
