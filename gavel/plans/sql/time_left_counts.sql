SELECT time_left, count(*) AS listing_count
FROM history
WHERE time_left IS NOT NULL
GROUP BY time_left
