SELECT auction_id, CASE WHEN earlier.auction_id IS NULL THEN 'insert' ELSE 'update' END AS change,
    later.item_id, later.first_seen, silver / 100 AS buyout_price,
    earlier.times_seen AS old_times_seen, later.times_seen
FROM merged_history AS later LEFT JOIN history AS earlier USING (auction_id)
WHERE earlier.times_seen IS DISTINCT FROM later.times_seen
