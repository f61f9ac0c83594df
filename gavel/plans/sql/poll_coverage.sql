WITH hourly AS (
    SELECT date_trunc('hour', seen_at) AS hour_start, count(DISTINCT seen_at) AS times, count(*) AS seen
    FROM sightings
    GROUP BY ALL
), appeared AS (
    SELECT date_trunc('hour', first_seen_at) AS hour_start, count(*) AS came
    FROM auction_sightings
    GROUP BY ALL
), vanished AS (
    SELECT date_trunc('hour', last_seen_at) AS hour_start, count(*) AS went
    FROM auction_sightings
    GROUP BY ALL
)
SELECT hour_start, coalesce(times, 0) AS polls, coalesce(seen, 0) AS sighting_count,
    coalesce(came, 0) AS auctions_appeared, coalesce(went, 0) AS auctions_last_seen
FROM (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly
)
LEFT JOIN hourly USING (hour_start)
LEFT JOIN appeared USING (hour_start)
LEFT JOIN vanished USING (hour_start)
