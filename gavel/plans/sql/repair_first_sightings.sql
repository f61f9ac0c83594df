SELECT earliest.*, listings.first_seen AS old_first_seen
FROM earliest_feed_listings AS earliest JOIN listings USING (auction_id)
WHERE earliest.first_seen < listings.first_seen
