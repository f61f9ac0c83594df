SELECT * FROM fetchable_items SEMI JOIN streamed_listings USING (item_id)
