SELECT auction_id, seen_at, item_id, quantity, time_left,
    (buyout_gold * 100 + buyout_silver) / 100 AS buyout_price,
    (buyout_gold * 100 + buyout_silver) / (nullif(quantity, 0)::BIGINT * 100) AS unit_price
FROM (
    SELECT DISTINCT ON (auction_id) *
    FROM snapshot_entries
    WHERE seen_at = (SELECT max(seen_at) FROM checked_files WHERE status = 'ok')
    ORDER BY file_name, position
)
WHERE buyout_price > 0
