SELECT auction_id, item_id, times_seen, last_seen_at, gone_at,
    date_diff('hour', first_seen, gone_at) AS hours_until_gone
FROM cohort
ASOF LEFT JOIN (SELECT DISTINCT seen_at AS gone_at FROM sightings) ON last_seen_at < gone_at
WHERE sold AND (gone_at IS NULL OR hours_until_gone > 12)
