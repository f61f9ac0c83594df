SELECT auction_id, times_seen, first_seen_at, last_seen_at FROM auction_sightings
