SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS row_count,
    count(*) FILTER (
        item_id IS NULL OR bid IS NULL OR buyout IS NULL OR quantity IS NULL OR time_left IS NULL
    ) AS unusable_rows,
    count(*) FILTER (landed_at > seen_at + INTERVAL 1 HOUR) AS late_rows,
    max(date_sub('second', seen_at, landed_at)) AS longest_delay_seconds
FROM auction_feed
GROUP BY ALL
