SELECT streamed_listings.*, count(seen_at) AS times_seen
FROM streamed_listings LEFT JOIN merged_sightings USING (auction_id)
GROUP BY ALL
