SELECT * FROM training_rows ORDER BY auction_id LIMIT 50000
